"""Intermediate results: materialized summaries, size-checked broadcasts and scoped caches.

All of these tolerate executor loss. Small results are held on the driver, large ones are
written to a table on shared storage, and caches keep their lineage.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spokewise.operators.bloom import BloomFilter
from spokewise.session import preferring, create_scratch_dir
from spokewise.sources.tables import write_table

MAX_SMALL_ROWS = 200_000
MAX_SMALL_BYTES = 32 * 2**20
MAX_PUSHED_KEYS = 200
SALTS = 16
MAX_PARALLEL_JOBS = 8

_ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def stage(df: DataFrame) -> DataFrame:
    """Truncate the lineage by writing the DataFrame to the shared scratch directory."""
    return write_table(df, f"{create_scratch_dir(df.sparkSession, 'stage')}/rows")


def _row_bytes(df: DataFrame) -> Column:
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(df[field.name]))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += F.zeroifnull(F.octet_length(df[field.name].cast("string")))
    return size


def _evaluate(df: DataFrame) -> tuple[DataFrame, pa.Table | None]:
    """Materialize ``df`` and return it, along with its rows as an Arrow table if it is small.

    Row sizes are computed on the executors. A row is collected with its size only if
    ``MAX_SMALL_ROWS`` such rows would fit the byte limit, so most summaries need no second job.
    """
    size = _row_bytes(df)
    schema = df.schema.toNullable()
    narrow_row = F.when(
        size <= MAX_SMALL_BYTES // MAX_SMALL_ROWS, F.struct("*").cast(schema)
    )
    with cached(df):
        head = df.select(size.alias("size"), narrow_row.alias("row")).limit(
            MAX_SMALL_ROWS + 1
        )
        sizes, rows = head.toArrow().columns
        if (
            len(rows) > MAX_SMALL_ROWS
            or pc.sum(sizes, min_count=0).as_py() > MAX_SMALL_BYTES
        ):
            return stage(df), None
        rows = (
            df.select("*").toArrow()
            if rows.null_count
            else pa.table(rows.flatten(), df.columns)
        )
    return df.sparkSession.createDataFrame(rows, schema), rows


def settle(summary: DataFrame) -> DataFrame:
    """Materialize a summary eagerly so that later actions do not recompute it."""
    table, rows = _evaluate(summary)
    return table if rows is None else table.coalesce(1)


class Lookup:
    """A materialized lookup table that chooses its join strategy by size.

    A small table is broadcast. A large one uses a salted sort-merge join, so that a
    skewed key is still spread over several tasks.
    """

    def __init__(self, summary: DataFrame):
        self.table, self.rows = _evaluate(summary)
        self.is_small = self.rows is not None
        self.is_empty = self.is_small and self.rows.num_rows == 0

    def matching(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left_semi"
    ) -> DataFrame:
        """Return the rows whose keys are in the lookup. Small sets of string keys are pushed down
        to the scan; large lookups use a Bloom filter to drop most non-matches before shuffling.
        """
        if not self.is_small:
            cast_keys = [
                F.col(key).cast(self.table.schema[key].dataType) for key in keys
            ]
            rows = rows.where(
                BloomFilter(self.table.select(*keys)).might_contain(*cast_keys)
            )
        elif self.rows.num_rows <= MAX_PUSHED_KEYS:
            for key in keys:
                if (
                    pa.types.is_string(self.rows[key].type)
                    and not self.rows[key].null_count
                ):
                    rows = rows.where(
                        F.col(key).isin(self.rows[key].unique().to_pylist())
                    )
        return self.join(rows, keys, how)

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join the lookup's non-key columns to ``rows`` using null-safe key equality."""
        table, keys = self.table, list(keys)
        if not self.is_small:
            rows = rows.withColumn("_salt", F.spark_partition_id() % SALTS)
            table = table.withColumn(
                "_salt", F.expr(f"explode(sequence(0, {SALTS - 1}))")
            )
            keys.append("_salt")
        aliases = {key: f"_lookup_{key}" for key in keys}
        table = table.withColumnsRenamed(aliases).hint(
            "broadcast" if self.is_small else "merge"
        )
        on = F.expr(
            " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
        )
        joined = rows.join(table, on if where is None else on & where, how)
        return joined.drop("_salt", *aliases.values())


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Materialize or write any result needed after it."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    with preferring(df.sparkSession, _ADAPTIVE_CACHE):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def pin_scan_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's input splits so that generated row IDs are stable across reads."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run independent Spark jobs concurrently. A failure is raised after all jobs finish."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
