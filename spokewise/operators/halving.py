"""Estimate the sampling noise of PSI and Kolmogorov-Smirnov from random halves of one sample.

Replicating the rows for each split would multiply the shuffle size by the number of repetitions.
Instead, the sample is reduced to value counts and partitioned into ordered blocks once. Each block
is then split repeatedly in its own task, in two passes over the same seeded draws. The first pass
counts the halves to get each block's cumulative offsets, and the second selects the few values
needed to compute the exact metrics.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.divergence import PSI_BINS, SIDES, psi_from_ranked
from spokewise.operators.ranks import ordered_blocks, with_cumulative_weights
from spokewise.operators.staging import cached

_POSITION_COLUMNS = [
    f"{prefix}_{side}" for side in SIDES for prefix in ("before", "through", "total")
]


def compare_halves(
    values: DataFrame,
    keys: Sequence[str],
    repetitions: int,
    seed: int,
    bins: int = PSI_BINS,
) -> DataFrame:
    """Return ``psi``, ``ks``, ``p_value`` and the size of each half per group and ``repetition``.

    The sample is the ``value`` column, weighted by ``ref``. Each observation is assigned to a half
    independently. Draws depend only on the values and the seed, not on row order or partitioning.
    """
    block_keys = [*keys, "block"]

    # These run on the executors. Nested functions are pickled by value, so the executors need
    # numpy but not this package.
    def draw_ref_counts(key: tuple, counts: pd.DataFrame) -> Iterator[np.ndarray]:
        key_bytes = "/".join(map(str, key)).encode()
        rng = np.random.default_rng([seed, int(key[-1]), zlib.crc32(key_bytes)])
        return (rng.binomial(counts["ref"], 0.5) for _ in range(repetitions))

    def count_halves(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        ref = np.array(
            [
                ref_counts.sum()
                for ref_counts in draw_ref_counts(key, counts.sort_values("value"))
            ]
        )
        sizes = {
            "repetition": range(repetitions),
            "ref": ref,
            "act": counts["ref"].sum() - ref,
        }
        return pd.DataFrame(dict(zip(block_keys, key)) | sizes)

    def select_candidates(
        key: tuple, counts: pd.DataFrame, offsets: pd.DataFrame
    ) -> pd.DataFrame:
        counts, rows = counts.sort_values("value"), []
        sorted_values = counts["value"].to_numpy()
        weights = counts["ref"].to_numpy()
        for ref_counts, offset in zip(
            draw_ref_counts(key, counts), offsets.sort_values("repetition").itertuples()
        ):
            if not (offset.total_ref and offset.total_act):
                continue
            cum_ref = np.cumsum(np.append(offset.before_ref, ref_counts))
            cum_act = np.cumsum(np.append(offset.before_act, weights - ref_counts))
            indices = [
                np.abs(
                    cum_ref[1:] / offset.total_ref - cum_act[1:] / offset.total_act
                ).argmax()
            ]
            for scaled_rank in np.arange(1, bins) * (offset.total_ref - 1):
                start = cum_ref[1:].searchsorted(scaled_rank // bins, "right")
                indices += range(
                    start,
                    cum_ref[:-1].searchsorted(
                        (scaled_rank + bins - 1) // bins, "right"
                    ),
                )
            rows += [
                (*key, offset.repetition, sorted_values[i])
                + (
                    cum_ref[i],
                    cum_ref[i + 1],
                    offset.total_ref,
                    cum_act[i],
                    cum_act[i + 1],
                    offset.total_act,
                )
                for i in indices
            ]
        return pd.DataFrame(rows)

    n_partitions = values.sparkSession.sparkContext.defaultParallelism
    with cached(
        ordered_blocks(values, keys, "ref").repartition(n_partitions, *block_keys)
    ) as blocks:

        def build_schema(**dtypes: str):
            extra_cols = [
                F.lit(None).cast(dtype).alias(name) for name, dtype in dtypes.items()
            ]
            return blocks.select(*block_keys, *extra_cols).schema

        half_sizes = blocks.groupBy(*block_keys).applyInPandas(
            count_halves, build_schema(repetition="int", ref="bigint", act="bigint")
        )
        block_window = Window.partitionBy(*keys, "repetition").orderBy("block")
        offsets = with_cumulative_weights(half_sizes, block_window, SIDES)
        candidates = (
            blocks.groupBy(*block_keys)
            .cogroup(offsets.groupBy(*block_keys))
            .applyInPandas(
                select_candidates,
                build_schema(
                    repetition="int",
                    value="double",
                    **dict.fromkeys(_POSITION_COLUMNS, "bigint"),
                ),
            )
        )
        metrics = psi_from_ranked(
            candidates, [*keys, "repetition"], with_ks=True, bins=bins
        )
    return metrics.select(*keys, "repetition", "n_ref", "n_act", "psi", "ks", "p_value")
