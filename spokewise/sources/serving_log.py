"""The log of calls that reached a model, written by scoring and read by monitoring."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import moment
from spokewise.schema import SERVING_LOG_SCHEMA
from spokewise.sources.tables import append_rows, read_or_empty


@dataclass(frozen=True)
class ServingLog:
    """An append-only Parquet table. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, SERVING_LOG_SCHEMA)

    def record(self, predictions: DataFrame) -> None:
        """Append one entry per call in the saved predictions, skipping calls already logged.

        A call with any null prediction is logged as an 'error' with no predicted minutes. Calls
        are scored in bulk, so per-call latency is null.
        """
        time_range = predictions.agg(F.min("received_at"), F.max("received_at")).first()
        existing = self.read().where(
            F.col("served_at").between(*map(moment, time_range))
        )
        sorted_predictions = F.sort_array(
            F.collect_list(F.struct("trip_index", "duracion_min"))
        )
        succeeded = F.every(F.isnotnull("duracion_min"))
        entries = predictions.groupBy(
            F.col("call_id").alias("log_id"),
            F.col("received_at").alias("served_at"),
            F.col("modelo").alias("model_name"),
            F.col("version").alias("model_version"),
        ).agg(
            F.when(succeeded, "ok").otherwise("error").alias("resultado"),
            F.count("*").alias("n_viajes"),
            F.when(succeeded, sorted_predictions["duracion_min"]).alias(
                "predicted_minutes"
            ),
            F.localtimestamp().alias("shipped_at"),
            F.lit(os.getpid()).alias("process_id"),
            F.lit(None).alias("latencia_s"),
        )
        append_rows(
            entries.join(existing, "log_id", "left_anti"), self.path, SERVING_LOG_SCHEMA
        )
