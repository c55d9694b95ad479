"""K-th row selection and random sampling without a global sort."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokewise.functions.values import content_hash
from spokewise.operators.reshape import repeat_rows
from spokewise.operators.staging import Lookup, cached

MAX_SORTED_ROWS = 200_000
PIVOT_SAMPLE_ROWS = 20_000


def key_at_rank(keys: DataFrame, size: int, rank: int) -> tuple[Row, int]:
    """Return the row at zero-based ``rank`` when the ``size`` rows are ordered by all columns.

    Also returns the number of strictly smaller rows. The columns must not contain nulls.
    The result is exact: sampling is only used to choose pivots, as in the Floyd-Rivest algorithm.
    """
    if size <= MAX_SORTED_ROWS:
        return _select_by_sorting(keys, rank)
    with cached(keys) as candidates:
        offset = 0
        while size > MAX_SORTED_ROWS:
            low, high = _sample_pivots(candidates, size, rank - offset)
            zone = _pivot_zone(candidates, low, high)
            for zone_id, size in sorted(candidates.groupBy(zone).count().collect()):
                if offset + size > rank:
                    break
                offset += size
            if zone_id % 2:
                return (low if zone_id == 1 else high), offset
            candidates = candidates.where(zone == zone_id)
        key, num_preceding = _select_by_sorting(candidates, rank - offset)
        return key, offset + num_preceding


def _select_by_sorting(keys: DataFrame, rank: int) -> tuple[Row, int]:
    head = keys.orderBy(*keys.columns).limit(rank + 1)
    key_counts = head.groupBy(F.struct(*keys.columns).alias("key")).count()
    key, count = key_counts.orderBy(F.desc("key")).first()
    return key, rank + 1 - count


def _sample_pivots(keys: DataFrame, size: int, rank: int) -> tuple[Row, Row]:
    sample_df = keys.sample(min(1.0, PIVOT_SAMPLE_ROWS / size), seed=size)
    sample = sample_df.orderBy(*keys.columns).take(2 * PIVOT_SAMPLE_ROWS)
    centre = len(sample) * rank // size
    margin = 2 * math.isqrt(len(sample))
    return (
        sample[max(centre - margin, 0)],
        sample[min(centre + margin, len(sample) - 1)],
    )


def _pivot_zone(keys: DataFrame, low: Row, high: Row) -> Column:
    """Classify keys: 0 below ``low``, 1 at it, 2 between the pivots, 3 at ``high``, 4 above it."""

    def to_literal(row: Row) -> Column:
        return F.struct(
            *[F.lit(str(row[c])).cast(dtype).alias(c) for c, dtype in keys.dtypes]
        )

    key = F.struct(*keys.columns)
    low_pivot = to_literal(low)
    high_pivot = to_literal(high)
    return (
        F.when(key < low_pivot, 0)
        .when(key == low_pivot, 1)
        .when(key < high_pivot, 2)
        .when(key == high_pivot, 3)
        .otherwise(4)
    )


def deterministic_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, independently of partitioning.

    Each row is scored by hashing its content and its index among identical rows, so duplicates
    are sampled independently. The lowest scores are selected. Scores far above the expected cutoff
    are filtered out locally, which keeps the final top-k small on any number of partitions.
    Only hashes are shuffled, and the ``size`` selected hashes are broadcast to look up their rows.
    """
    hashed = rows.withColumn("_content", content_hash(*rows.columns))
    hash_counts = hashed.groupBy("_content").agg(F.count("*").alias("_copies"))
    score_threshold = (2 * size + 1000) / max(rows.count(), 1)
    score = F.xxhash64(F.lit(seed), "_content", "copy_no") / 2.0**64 + 0.5
    with cached(hash_counts):
        candidates = repeat_rows(hash_counts, "_copies").where(score <= score_threshold)
        sampled_hashes = candidates.orderBy(score, "_content").limit(size)
        sample_counts = Lookup(
            sampled_hashes.groupBy("_content").agg(F.count("*").alias("_wins"))
        )
    sampled = sample_counts.join(hashed, ["_content"]).dropDuplicates(["_content"])
    return sampled.withColumn("_copy", F.expr("explode(sequence(1, _wins))")).select(
        *rows.columns
    )
