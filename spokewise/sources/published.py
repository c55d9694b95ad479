"""The published table of clean trips, where a file's newer version supersedes older ones.

    <root>/loads/load=N/trips        clean rows accepted by run N, partitioned by batch
    <root>/loads/load=N/violations   failed checks for the files rejected by run N
    <root>/ledger                    the validation verdict for each batch and load

Rows become visible once their load is committed to the ledger, which is written last. Readers
therefore never see a partially loaded file, and an interrupted run is safe to retry. Concurrent
writers are not supported.
"""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.values import DIGEST_TYPE
from spokewise.operators.staging import Lookup
from spokewise.schema import TRIP_SCHEMA, Columns, to_ddl
from spokewise.sources import files
from spokewise.sources.tables import KeyedTable, records_to_df

PASSED = "passed"
WITHDRAWN = "withdrawn"
_LOAD_SCHEMA = {"load_no": "int"}
_LEDGER_SCHEMA = {
    "verdict": "string",
    "raw_rows": "bigint",
    "digest": DIGEST_TYPE,
    "gate": "string",
}
# Skip dictionary encoding for high-cardinality columns; Parquet would discard their dictionaries.
_PLAIN_ENCODING_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("ride_id", "started_at", "ended_at", "duracion_min")
}


class PublishedTable:
    """A versioned trips table whose batches are keyed by the columns in ``key_schema``.

    The first key column identifies the file, and any others order its versions. With a single key
    column, every load creates a new version.
    """

    def __init__(self, spark: SparkSession, root: str, key_schema: Columns):
        self.spark = spark
        self.root = root
        self.keys = list(key_schema)
        self.columns = {**TRIP_SCHEMA, **key_schema, "duracion_min": "double"}
        self.ledger = KeyedTable(
            spark, f"{root}/ledger", key_schema | _LOAD_SCHEMA, _LEDGER_SCHEMA
        )

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> Self | None:
        """Open the table at ``root`` with the batch keys from its ledger, or return None."""
        if not files.exists(spark, f"{root}/ledger"):
            return None
        key_dtypes = (
            spark.read.parquet(f"{root}/ledger")
            .drop(*_LEDGER_SCHEMA, *_LOAD_SCHEMA, "revision")
            .dtypes
        )
        return cls(spark, root, dict(key_dtypes))

    def next_load(self) -> int:
        return files.next_partition_number(self.spark, f"{self.root}/loads", "load")

    def load_dir(self, load_no: int) -> str:
        return f"{self.root}/loads/load={load_no}"

    def _folder_name(self) -> Column:
        """Hash the batch keys into a partition value, as file names may contain any character."""
        return F.md5(F.concat_ws(" ", *self.keys)).alias("batch")

    def write_trips(self, load_no: int, trips: DataFrame, batches: DataFrame) -> None:
        """Write the given batches' trips, partitioned by batch. ``batches`` must be distinct."""
        partitions = Lookup(batches.select(*self.keys, self._folder_name()))
        rows = partitions.matching(trips.select(*self.columns), self.keys, "inner")
        rows.write.options(**_PLAIN_ENCODING_OPTIONS).partitionBy("batch").parquet(
            f"{self.load_dir(load_no)}/trips"
        )

    def commit(self, load_no: int, verdicts: DataFrame) -> None:
        self.ledger.upsert(verdicts.withColumn("load_no", F.lit(load_no)), load_no)

    def withdraw(self, batches: DataFrame) -> None:
        """Soft-delete batches by committing an empty load. They are revalidated if redelivered."""
        load_no = self.next_load()
        files.make_folder(self.spark, self.load_dir(load_no))
        self.commit(
            load_no,
            batches.withColumns({"verdict": F.lit(WITHDRAWN), "gate": F.lit("")}),
        )

    def attempts(self) -> DataFrame:
        """Return the latest ledger entry for each batch."""
        latest = F.max(F.struct(*_LOAD_SCHEMA, *_LEDGER_SCHEMA)).alias("latest")
        return (
            self.ledger.read()
            .groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "latest.*")
        )

    def live_batches(self) -> DataFrame:
        """Return each file's latest version that passed validation, with its load number."""
        versions = self.attempts() if self.keys[1:] else self.ledger.read()
        passed = versions.where(F.col("verdict") == PASSED)
        latest = F.max(F.struct(*self.keys, *_LOAD_SCHEMA)).alias("latest")
        return passed.groupBy(self.keys[0]).agg(latest).select("latest.*")

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows, pruning to the batches that match ``predicate`` if given."""
        live = (
            self.live_batches()
            if predicate is None
            else self.live_batches().where(predicate)
        )
        partitions = live.select(*_LOAD_SCHEMA, self._folder_name()).collect()
        if not partitions:
            return records_to_df(self.spark, [], self.columns)
        paths = [
            f"{self.load_dir(load_no)}/trips/batch={name}"
            for load_no, name in sorted(partitions)
        ]
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)
