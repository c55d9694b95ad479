"""File stream sources and the two exactly-once sinks shared by the streaming jobs.

With a trigger ``interval`` such as '1 minute', a job runs until stopped. Without one, it processes
all available data and exits, which suits scheduled runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokewise import schema
from spokewise.schema import Columns
from spokewise.session import preferring
from spokewise.sources.tables import KeyedTable, read_or_empty

MAX_BYTES_PER_BATCH = 2**40
_UNLIMITED_FILE_AGE = "36500d"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, regardless of their modification time."""
    reader = spark.readStream.schema(schema.to_ddl(columns)).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table. The path is a glob so it can match a single file or a directory."""
    return read_stream(
        spark, f"{data_dir}/{{{name}.parquet}}", schema.TABLE_SCHEMAS[name]
    )


def start(
    writer: DataStreamWriter, out_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_to_tables(
    rows: DataFrame, out_dir: str, interval: str | None
) -> StreamingQuery:
    """Append each row to the table named in its ``table`` column.

    The tables share the file sink's commit log, so each micro-batch commits atomically across them.
    """
    writer = rows.writeStream.format("parquet").partitionBy("table")
    return start(writer.option("path", f"{out_dir}/tables"), out_dir, interval)


def read_sink_table(
    spark: SparkSession, out_dir: str, table: str, columns: Columns
) -> DataFrame:
    """Read the committed rows of a table written by ``append_to_tables``."""
    rows = read_or_empty(spark, f"{out_dir}/tables", {**columns, "table": "string"})
    return rows.where(F.col("table") == table).drop("table")


def stream_sink_table(
    spark: SparkSession, out_dir: str, table: str, columns: Columns
) -> DataFrame:
    """Stream a sink table. Rows committed together arrive in the same micro-batch."""
    reader = spark.readStream.schema(schema.to_ddl({**columns, "table": "string"}))
    rows = reader.option("maxFileAge", _UNLIMITED_FILE_AGE).parquet(f"{out_dir}/tables")
    return rows.where(F.col("table") == table).drop("table")


def upsert_into(
    table: KeyedTable,
    aggregates: DataFrame,
    out_dir: str,
    interval: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Upsert the aggregates updated by each micro-batch. Replaying a batch is idempotent."""
    writer = aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
    with preferring(
        aggregates.sparkSession, _ROCKSDB_STATE_SETTINGS if large_state else {}
    ):
        return start(writer, out_dir, interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as one fails."""
    while not all([query.awaitTermination(1) for query in queries]):
        pass
