"""Run the full drift check and write its reports and metric history.

<out>/checks/check=N/drift.json   machine-readable report
<out>/checks/check=N/drift.html   human-readable report
<out>/history                     one row per check and metric, for trend analysis
"""

import json
import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spokewise.models.registry import DEFAULT_MODEL
from spokewise.operators.reshape import join_summaries
from spokewise.operators.staging import cached, run_in_parallel, settle, stage
from spokewise.plans import drift
from spokewise.plans.drift import DEFAULT_DRIFT_CONFIG, Comparison, Status, DriftConfig
from spokewise.plans.drift_page import write_page
from spokewise.schema import DRIFT_LOG_SCHEMA
from spokewise.sources import files
from spokewise.sources.tables import append_rows, records_to_df

log = logging.getLogger(__name__)

FRACTION_METRIC = "fraccion_columnas_con_drift"

# Result fields reported for each column; null when the check is not evaluable.
_RESULT_TYPES = {
    "effect": "double",
    "p_value": "double",
    "noise_p99": "double",
    "threshold": "double",
    "drift": "boolean",
    "p_flags": "boolean",
}
_DETAIL_TYPES = dict.fromkeys(
    ["ks", "jensen_shannon", "mediana_referencia", "mediana_actual"], "double"
)
_RESULT_COLUMNS = [
    "column_name",
    "tipo",
    *_RESULT_TYPES,
    "n_referencia",
    "n_actual",
    "fraccion",
    "status",
]


@dataclass(frozen=True)
class DriftCheck:
    """A check's result. ``columns`` has a row per monitored column; ``comparison`` is None if skipped."""

    status: Status
    columns: DataFrame
    comparison: Comparison | None

    @property
    def verdict(self) -> DataFrame:
        return self.columns.select(
            *[name for name in _RESULT_COLUMNS if name in self.columns.columns]
        )


def check_drift(
    sides: DataFrame,
    min_trips: int = drift.MIN_TRIPS,
    watchlist: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DriftCheck:
    """Check monitored columns for drift, calibrating PSI thresholds on reference sampling noise.

    Numeric value counts are computed once and reused for all metrics. ``sides`` should be cached.
    """
    sample_sizes = drift.count_sample_sizes(sides)
    column_stats = drift.describe_monitored_columns(sides, *sample_sizes, watchlist)
    if min(sample_sizes) < min_trips:
        return DriftCheck(Status.NOT_EVALUABLE, _mark_not_evaluable(column_stats), None)
    counts = stage(drift.value_counts(sides, watchlist))
    jobs = [
        partial(drift.noise_baseline, sides, watchlist=watchlist, counts=counts),
        partial(drift.compare, sides, ks=True, watchlist=watchlist, counts=counts),
        lambda: settle(drift.jensen_shannon(sides, watchlist, counts)),
    ]
    baseline, comparison, divergences = run_in_parallel(sides.sparkSession, jobs)

    baseline = baseline.select("column_name", "psi_p99", "umbral_psi")
    column_stats = join_summaries(
        ["column_name"], column_stats, comparison.effects(), baseline, divergences
    )
    column_stats = column_stats.withColumns(
        {
            "noise_p99": F.col("psi_p99"),
            "threshold": F.coalesce("umbral_psi", F.lit(drift.EFFECT_THRESHOLD)),
            "mediana_referencia": F.col("median_ref"),
            "mediana_actual": F.col("median_act"),
        }
    )
    results = drift.with_drift_status(column_stats, min_trips).select(
        *_RESULT_COLUMNS, *_DETAIL_TYPES, "place"
    )
    return DriftCheck(Status(results.first().status), results, comparison)


def _mark_not_evaluable(column_stats: DataFrame) -> DataFrame:
    null_fields = {**_RESULT_TYPES, **_DETAIL_TYPES, "fraccion": "double"}
    return (
        column_stats.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in null_fields.items()}
        )
        .withColumn("status", F.lit(Status.NOT_EVALUABLE.value))
        .withColumnsRenamed({"n_ref": "n_referencia", "n_act": "n_actual"})
        .select(*_RESULT_COLUMNS, *_DETAIL_TYPES, "place")
    )


def _effect_metric_name(row: Row) -> str:
    return "psi" if row.tipo == drift.NUMERIC_KIND else "cramers_v"


def _as_json(results: list[Row], checked_at: datetime) -> str:
    def serialize_result(row: Row) -> dict:
        fields = row.asDict()
        non_null_fields = {
            n: fields[n]
            for n in [*_RESULT_TYPES, *_DETAIL_TYPES]
            if fields.get(n) is not None
        }
        return {
            "tipo": row.tipo,
            "measure": _effect_metric_name(row),
            **non_null_fields,
        }

    first_row = results[0]
    report = {
        "checked_at": checked_at.isoformat(timespec="seconds"),
        "n_referencia": first_row.n_referencia,
        "n_actual": first_row.n_actual,
        "columns": {row.column_name: serialize_result(row) for row in results},
        "drifted_columns": [row.column_name for row in results if row.drift],
        "flagged_by_p_value": [row.column_name for row in results if row.p_flags],
        FRACTION_METRIC: first_row.fraccion,
        "alert_from": drift.ALERT_SHARE,
        "alert": first_row.status == Status.ALERT,
    }
    return json.dumps(report, indent=2)


def record_check(
    spark: SparkSession, check: DriftCheck, out_dir: str, model_name: str
) -> str:
    """Write an evaluable check's reports, append it to the history and return its directory."""
    check_id = files.next_partition_number(spark, f"{out_dir}/checks", "check")
    checked_at = datetime.now()
    report_dir = f"{out_dir}/checks/check={check_id}"
    results = sorted(check.columns.collect(), key=lambda row: row.place)
    files.write_text(spark, f"{report_dir}/drift.json", _as_json(results, checked_at))

    metrics = {
        FRACTION_METRIC: results[0].fraccion,
        "n_actual": float(results[0].n_actual),
    }
    metrics |= {
        f"{_effect_metric_name(row)}_{row.column_name}": row.effect for row in results
    }
    metadata = {
        "check_id": check_id,
        "model_name": model_name,
        "checked_at": checked_at,
    }
    history = [
        {**metadata, "metric": name, "reading": value}
        for name, value in metrics.items()
    ]
    append_rows(
        records_to_df(spark, history, DRIFT_LOG_SCHEMA),
        f"{out_dir}/history",
        DRIFT_LOG_SCHEMA,
    )

    write_page(check.columns, check.comparison, f"{report_dir}/drift.html")
    return report_dir


def run_drift_check(
    sides: DataFrame,
    out_dir: str,
    model_name: str = DEFAULT_MODEL,
    min_trips: int = drift.MIN_TRIPS,
    watchlist: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DriftCheck:
    """Run a drift check and record the result. Nothing is written if it is not evaluable."""
    return _record_if_evaluable(
        check_drift(sides, min_trips, watchlist), out_dir, model_name
    )


def check_incoming_drift(
    reference: DataFrame,
    incoming: DataFrame,
    out_dir: str,
    model_name: str = DEFAULT_MODEL,
    watchlist: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DriftCheck:
    """Run and record a drift check at the conventional thresholds before a table is accepted.

    Monitored columns missing from either table are skipped. With too few trips the metrics are
    still returned, but the check is not evaluable and nothing is written.
    """
    with cached(drift.samples_from_tables(reference, incoming, watchlist)) as sides:
        base_results, comparison = drift.run_uncalibrated_check(sides, watchlist)
        results = settle(
            base_results.join(
                drift.jensen_shannon(sides, watchlist), "column_name", "left"
            )
        )
    check = DriftCheck(Status(results.first().status), results, comparison)
    return _record_if_evaluable(check, out_dir, model_name)


def _record_if_evaluable(
    check: DriftCheck, out_dir: str, model_name: str
) -> DriftCheck:
    if check.status == Status.NOT_EVALUABLE:
        log.warning("drift is not evaluable: a side has too few trips")
    else:
        report_dir = record_check(
            check.columns.sparkSession, check, out_dir, model_name
        )
        log.info(
            "drift check ended %s; reports are in %s", check.status.name, report_dir
        )
    return check


def write_visual_report(sides: DataFrame, out_dir: str) -> DataFrame:
    """Write only the HTML report, without calibration, and return the plotted distributions."""
    results, comparison = drift.run_uncalibrated_check(sides)
    write_page(results, comparison, f"{out_dir}/drift.html")
    effects = results.select("column_name", "tipo", "effect", "drift")
    return comparison.distributions().join(effects, "column_name")
