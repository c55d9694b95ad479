"""Schemas of the tables that the jobs read and write, as column name -> Spark type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

# The columns of the provider's trip files, in their usual order.
TRIP_SCHEMA = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}
TIMESTAMP_COLUMNS = ["started_at", "ended_at"]
COORDINATE_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]
DESTINATION_COLUMNS = ["end_station_id", "end_station_name", "end_lat", "end_lng"]

# Known values of the two categorical columns.
RIDER_TYPES = ("member", "casual")
BIKE_TYPES = ("classic_bike", "electric_bike")

# A delivery is one arrival of one file; a file may arrive more than once.
DELIVERY_SCHEMA = {"source_file": "string", "delivered_at": "timestamp_ntz"}

RIDES_SCHEMA = TRIP_SCHEMA | DELIVERY_SCHEMA

CSV_LINES_SCHEMA = {"file_name": "string", "line_no": "bigint", "raw_line": "string"}

PREDICT_CALLS_SCHEMA = {
    "call_id": "bigint",
    "received_at": "timestamp_ntz",
    "model_name": "string",
    "endpoint": "string",
    "body": "string",
}

SERVING_LOG_SCHEMA = {
    "log_id": "bigint",
    "served_at": "timestamp_ntz",
    "shipped_at": "timestamp_ntz",
    "process_id": "bigint",
    "model_name": "string",
    "model_version": "bigint",
    "resultado": "string",
    "n_viajes": "int",
    "latencia_s": "double",
    "predicted_minutes": "array<double>",
}

METRIC_SAMPLES_SCHEMA = {
    "instance_name": "string",
    "scraped_at": "timestamp_ntz",
    "metric": "string",
    "label": "string",
    "reading": "bigint",
}

MODEL_RUNS_SCHEMA = {
    "model_version": "bigint",
    "model_name": "string",
    "search_group": "string",
    "trial": "int",
    "model_family": "string",
    "params": "struct<strategy:string,alpha:double,max_iter:int,learning_rate:double>",
    "mae_min": "double",
    "rmse_min": "double",
    "mediana_error_min": "double",
    "r2_log": "double",
    "corte_temporal": "timestamp_ntz",
    "n_train": "bigint",
    "n_test": "bigint",
    "registered_at": "timestamp_ntz",
}

ALIAS_MOVES_SCHEMA = {
    "move_id": "bigint",
    "model_name": "string",
    "alias_name": "string",
    "model_version": "bigint",
    "moved_at": "timestamp_ntz",
}

MODEL_TERMS_SCHEMA = {
    "model_version": "bigint",
    "term_no": "int",
    "member_casual": "string",
    "rideable_type": "string",
    "hora": "int",
    "dia_semana": "int",
    "km_above": "double",
    "km_upto": "double",
    "weight": "double",
    "per_km": "double",
}

DRIFT_LOG_SCHEMA = {
    "check_id": "bigint",
    "model_name": "string",
    "checked_at": "timestamp_ntz",
    "metric": "string",
    "reading": "double",
}

TABLE_SCHEMAS = {
    "rides": RIDES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "predict_calls": PREDICT_CALLS_SCHEMA,
    "serving_log": SERVING_LOG_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "alias_moves": ALIAS_MOVES_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "drift_log": DRIFT_LOG_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when required columns are missing or have the wrong type."""


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` listing any missing columns. Extra columns are allowed."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(
            f"missing columns: {', '.join(missing)}; found: {', '.join(df.columns)}"
        )


def require_types(df: DataFrame, schema: Columns) -> None:
    """Run ``require_columns``, then raise ``SchemaError`` listing any type mismatches."""
    require_columns(df, schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{c} is {actual_types[c]}, not {dtype}"
        for c, dtype in schema.items()
        if actual_types[c] != dtype
    ]
    if mismatches:
        raise SchemaError(f"wrong column types: {'; '.join(mismatches)}")
