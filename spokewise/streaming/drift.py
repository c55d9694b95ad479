"""Monitor streaming trips for weekly drift against a fixed reference.

State is only ten bin counts per week and column, so late data can be accepted indefinitely.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import week_start
from spokewise.functions.values import count_edges_below, typed_literal
from spokewise.operators import divergence
from spokewise.plans import drift
from spokewise.sources import files
from spokewise.sources.tables import KeyedTable
from spokewise.streaming.runtime import upsert_into
from spokewise.trips.features import prepare_modelling_trips


def get_weekly_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    key_schema = {"week_start": "date", "column_name": "string"}
    value_schema = {"n_actual": "bigint", "psi": "double", "status": "int"}
    return KeyedTable(spark, f"{out_dir}/weeks", key_schema, value_schema)


def _get_or_create_reference_profile(reference: DataFrame, out_dir: str) -> list[dict]:
    """Return the reference deciles and bin counts, saved on the first run and never updated."""
    spark = reference.sparkSession
    path = f"{out_dir}/reference.json"
    if not files.exists(spark, path):
        self_comparison = reference.withColumns(
            dict.fromkeys(divergence.SIDES, F.lit(1))
        )
        unpivoted = drift.unpivot_numeric_columns(self_comparison)
        bins = divergence.population_stability(unpivoted, ["column_name"])
        profile = bins.select("column_name", "n_ref", "edges", "ref_bins").collect()
        if not profile:
            raise ValueError("the reference holds no trips")
        files.write_text(
            spark, path, json.dumps([row.asDict() for row in sorted(profile)])
        )
    return json.loads(files.read_text(spark, path))


def start_drift_monitor(
    rides: DataFrame, reference: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the weekly PSI of duration and distance against the ``reference`` trips."""
    profile = {
        column["column_name"]: column
        for column in _get_or_create_reference_profile(reference, out_dir)
    }
    bins = [
        count_edges_below(c, profile[c]["edges"], inclusive=True).alias(c)
        for c in profile
    ]
    bin_counts = [
        F.count_if(F.col("bin") == index) for index in range(divergence.PSI_BINS)
    ]
    profile_map = typed_literal(
        profile, "map<string,struct<n_ref:bigint,ref_bins:array<bigint>>>"
    )
    weekly_counts = (
        prepare_modelling_trips(rides)
        .select(week_start("started_at").alias("week_start"), *bins)
        .unpivot("week_start", list(profile), "column_name", "bin")
        .groupBy("week_start", "column_name")
        .agg(F.count("*").alias("n_act"), F.array(*bin_counts).alias("act_bins"))
        .withColumn("known", profile_map[F.col("column_name")])
        .select("*", "known.*")
    )
    psi = divergence.psi_from_bins(
        *map(F.col, ["ref_bins", "act_bins", "n_ref", "n_act"])
    )
    weekly_psi = weekly_counts.withColumn("psi", psi).select(
        "*",
        F.col("n_act").alias("n_actual"),
        drift.status_column(F.col("psi") >= drift.EFFECT_THRESHOLD),
    )
    return upsert_into(
        get_weekly_table(rides.sparkSession, out_dir), weekly_psi, out_dir, interval
    )
