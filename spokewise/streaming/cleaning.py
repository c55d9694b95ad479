"""Clean trips as their files arrive. File-level data contracts do not apply to streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.schema import RIDES_SCHEMA
from spokewise.streaming.runtime import append_to_tables, read_sink_table
from spokewise.trips.cleaning import KEPT, with_outcome

_OUTPUT_SCHEMA = RIDES_SCHEMA | {"duracion_min": "double", "outcome": "string"}


def start_cleaning(
    rides: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row exactly once to ``clean``, or to ``dropped`` with the rule it violated."""
    target = F.when(F.col("outcome") == KEPT, "clean").otherwise("dropped")
    return append_to_tables(
        with_outcome(rides).withColumn("table", target), out_dir, interval
    )


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_sink_table(spark, out_dir, "clean", _OUTPUT_SCHEMA)


def read_dropped(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_sink_table(spark, out_dir, "dropped", _OUTPUT_SCHEMA)


def summarize_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the row count and total minutes written so far, per source file and outcome."""
    processed = read_clean(spark, out_dir).unionByName(read_dropped(spark, out_dir))
    return processed.groupBy("source_file", "outcome").agg(
        F.count("*").alias("viajes"),
        F.zeroifnull(F.sum("duracion_min")).alias("total_minutes"),
    )
