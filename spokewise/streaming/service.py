"""Streaming metrics over the serving log, which contains late and duplicate entries.

To count each entry exactly once, however late it or its duplicates arrive, the jobs retain all log
IDs in a RocksDB state store.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import window_start
from spokewise.functions.values import is_finite
from spokewise.plans import service
from spokewise.sources.tables import KeyedTable
from spokewise.streaming.runtime import upsert_into

HEALTH_WINDOW_MINUTES = 5
SKETCH_ACCURACY = 1000

_WINDOW_KEY_SCHEMA = {"window_start": "timestamp_ntz"}


def get_health_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    count_schema = dict.fromkeys(["calls", "predictions", "errors"], "bigint")
    rate_schema = dict.fromkeys(["per_second", "error_ratio"], "double")
    return KeyedTable(
        spark, f"{out_dir}/windows", _WINDOW_KEY_SCHEMA, count_schema | rate_schema
    )


def get_percentile_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    value_schema = {"n": "bigint", "p50": "double", "p_high": "double"}
    return KeyedTable(
        spark,
        f"{out_dir}/hours",
        {"measure": "string"} | _WINDOW_KEY_SCHEMA,
        value_schema,
    )


def _deduplicate_entries(serving_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate log entries by ``log_id``.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated entry would skew
    a single task. To avoid this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["log_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    entries = serving_log.select("log_id", "served_at", *columns)
    return entries.mapInArrow(deduplicate_batches, entries.schema).dropDuplicates(
        ["log_id"]
    )


def start_health(
    serving_log: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain throughput and error ratio over five-minute windows that slide every minute."""
    window = F.window("served_at", f"{HEALTH_WINDOW_MINUTES} minutes", "1 minute")
    health_metrics = (
        _deduplicate_entries(serving_log, "resultado", "n_viajes")
        .groupBy(window["start"].alias("window_start"))
        .agg(*service.call_totals(), service.count_predictions("error").alias("errors"))
        .withColumns(service.per_second_rates(60 * HEALTH_WINDOW_MINUTES))
    )
    table = get_health_table(serving_log.sparkSession, out_dir)
    return upsert_into(table, health_metrics, out_dir, interval, large_state=True)


def start_percentiles(
    serving_log: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly percentiles of latency (p50, p95) and predicted minutes (p50, p90).

    Each hour uses a mergeable sketch whose rank error stays within 0.1% regardless of batching.
    """
    unpivot_sql = (
        "stack(2, 'latencia_s', array(latencia_s), 'duracion_min', predicted_minutes)"
    )
    hourly_percentiles = (
        _deduplicate_entries(
            service.successful_calls(serving_log), "latencia_s", "predicted_minutes"
        )
        .select(
            window_start("served_at", 60).alias("window_start"), F.expr(unpivot_sql)
        )
        .toDF("window_start", "measure", "values")
        .withColumn("value", F.explode("values"))
        .where(is_finite("value"))
        .groupBy("measure", "window_start")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", [0.5, 0.9, 0.95], SKETCH_ACCURACY).alias("at"),
        )
        .withColumn("p50", F.expr("at[0]"))
        .withColumn("p_high", F.expr("if(measure = 'latencia_s', at[2], at[1])"))
    )
    table = get_percentile_table(serving_log.sparkSession, out_dir)
    return upsert_into(table, hourly_percentiles, out_dir, interval, large_state=True)
