"""Append-only Parquet table helpers. Existing data is never overwritten or deleted."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokewise import schema
from spokewise.schema import Columns
from spokewise.sources import files

FILES_BETWEEN_SNAPSHOTS = 200


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and validate that it has the required columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    schema.require_columns(df, schema.TABLE_SCHEMAS[name])
    return df


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping], columns: Columns
) -> DataFrame:
    """Convert a few records to a single-partition DataFrame without starting Python workers."""
    spark_schema = StructType.fromDDL(schema.to_ddl(columns))
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def read_or_empty(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return records_to_df(spark, [], columns)
    return spark.read.schema(schema.to_ddl(columns)).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str, columns: Columns) -> None:
    """Cast rows to the table's schema and append them.

    Uses output committer v2 so tasks commit directly to the table. The default stages files until
    job commit, so the next run would commit a killed run's leftover files and duplicate its rows.
    """
    typed = df.selectExpr(
        *[f"cast({name} AS {dtype}) AS {name}" for name, dtype in columns.items()]
    )
    writer = typed.write.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    writer.parquet(path, mode="append")


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read upserts on plain Parquet: reads return the highest revision of each key.

    Rows are appended independently, so an interrupted write is safe to retry. Once enough files
    accumulate, the current rows are compacted into a new directory under ``_snapshots``, which
    receives all subsequent appends. This keeps reads cheap as the table's history grows.
    """

    spark: SparkSession
    path: str
    keys: Columns
    values: Columns

    @property
    def _columns(self) -> Columns:
        return {**self.keys, **self.values, "revision": "bigint"}

    def _current(self) -> tuple[str, int]:
        """Return the latest complete snapshot's path and initial file count, or ``(path, 0)``."""
        version = (
            files.next_partition_number(
                self.spark, f"{self.path}/_snapshots", "complete"
            )
            - 1
        )
        if not version:
            return self.path, 0
        name, file_count = files.read_text(
            self.spark, f"{self.path}/_snapshots/complete={version}"
        ).split()
        return f"{self.path}/_snapshots/{name}", int(file_count)

    def upsert(self, rows: DataFrame, revision: int) -> None:
        current_dir, initial_file_count = self._current()
        append_rows(
            rows.withColumn("revision", F.lit(revision)), current_dir, self._columns
        )
        if (
            len(files.list_file_names(self.spark, current_dir))
            > 2 * initial_file_count + FILES_BETWEEN_SNAPSHOTS
        ):
            self._write_snapshot()

    def _write_snapshot(self) -> None:
        snapshots_dir = f"{self.path}/_snapshots"
        name = f"rows-{uuid.uuid4().hex}"
        self._latest().write.parquet(f"{snapshots_dir}/{name}")
        file_count = len(files.list_file_names(self.spark, f"{snapshots_dir}/{name}"))
        version = files.next_partition_number(self.spark, snapshots_dir, "complete")
        files.write_text(
            self.spark, f"{snapshots_dir}/complete={version}", f"{name} {file_count}"
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().drop("revision")

    def _latest(self) -> DataFrame:
        rows = read_or_empty(self.spark, self._current()[0], self._columns)
        latest = F.max_by(F.struct(*self.values, "revision"), "revision").alias(
            "latest"
        )
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")
