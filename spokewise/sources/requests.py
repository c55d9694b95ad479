"""Parse prediction requests as strict JSON and validate them against a closed schema.

Each call is validated within its row, so rejecting a batch for one invalid trip needs no shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import parse_timestamp
from spokewise.functions.geo import BoundingBox
from spokewise.schema import BIKE_TYPES, COORDINATE_COLUMNS, RIDER_TYPES, TRIP_SCHEMA
from spokewise.sources.unusual_json import LONG_KEY_PREFIX, NUMBER_PATTERN, restated

BATCH_ENDPOINT = "/predict/batch"
BATCH_KEY = "viajes"
MAX_BATCH_TRIPS = 1000
ACCEPTED = "accepted"
# Rules are evaluated in order; the first match becomes the call's verdict.
REJECTION_RULES = {
    "bad_json": "NOT is_json",
    "bad_shape": "trips IS NULL",
    "bad_size": f"n_trips < 1 OR n_trips > {MAX_BATCH_TRIPS}",
    "bad_trip": "bad_trips > 0",
}

# Narrower than the service area: the model should only predict where it has ample training data.
REQUEST_AREA = BoundingBox(latitudes=(40.65, 40.80), longitudes=(-74.12, -73.95))

REQUEST_FIELDS = ["started_at", *COORDINATE_COLUMNS, "member_casual", "rideable_type"]

_ALLOWED_VALUES = {"member_casual": RIDER_TYPES, "rideable_type": BIKE_TYPES}
_JSON_NUMBER_PATTERN = rf"\A{NUMBER_PATTERN}\z"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)\z"
_RAW_TRIP_TYPE = "map<string,string>"
_IS_BATCH = f"endpoint = '{BATCH_ENDPOINT}'"


def _with_parsed_json(calls: DataFrame, body_col: str, output_col: str) -> DataFrame:
    """Add a variant array whose first element is the parsed body, or null if parsing fails.

    Spark's parser ignores trailing content after the first value. To detect it, the body's hash is
    appended as a sentinel, and the body is valid only if that hash is the second element.
    """
    parse_sql = f"try_parse_json(concat('[', {body_col}, ',', string(xxhash64({body_col})), ']'))"
    verify_sql = f"if(try_variant_get({output_col}, '$[1]', 'bigint') = xxhash64({body_col}), {output_col}, NULL)"
    return calls.withColumn(output_col, F.expr(parse_sql)).withColumn(
        output_col, F.expr(verify_sql)
    )


def _parse_bodies(calls: DataFrame) -> DataFrame:
    """Parse request bodies into the ``document``, ``is_json`` and ``trips`` columns.

    ``trips`` holds field values as strings and is null if the request envelope is malformed. Only
    bodies that the JVM parser rejects fall back to the Python parser.
    """
    calls = _with_parsed_json(calls, "body", "document")
    calls = calls.withColumn(
        "restated", restated(F.when(F.isnull("document"), F.col("body")))
    )
    wrapper_sql = (
        f"try_variant_get(document, '$[0]', 'map<string,array<{_RAW_TRIP_TYPE}>>')"
    )
    batch_sql = f"if(size(wrapper) = 1, try_element_at(wrapper, '{BATCH_KEY}'), NULL)"
    single_sql = f"array(try_variant_get(document, '$[0]', '{_RAW_TRIP_TYPE}'))"
    return (
        _with_parsed_json(calls, "restated", "retried")
        .withColumn("document", F.coalesce("document", "retried"))
        .withColumn("is_json", F.isnotnull("document"))
        .withColumn("wrapper", F.expr(f"if({_IS_BATCH}, {wrapper_sql}, NULL)"))
        .withColumn(
            "trips",
            F.expr(f"if(is_json, if({_IS_BATCH}, {batch_sql}, {single_sql}), NULL)"),
        )
        .drop("wrapper", "restated", "retried")
    )


def _field_error(name: str, value: Column) -> Column:
    """Return the error code for a trip field's string value, or null if it is valid."""
    error = F.when(value.isNull(), "missing")
    if name in _ALLOWED_VALUES:
        return error.when(~value.isin(*_ALLOWED_VALUES[name]), "not_allowed")
    if name in COORDINATE_COLUMNS:
        in_range = value.try_cast("double").between(*REQUEST_AREA.bounds(name))
        return error.when(~value.rlike(_JSON_NUMBER_PATTERN), "not_number").when(
            ~in_range, "out_of_range"
        )
    has_timezone = parse_timestamp(
        F.regexp_replace(value, _TIMEZONE_PATTERN, "")
    ).isNotNull()
    return error.when(
        parse_timestamp(value).isNull(),
        F.when(has_timezone, "zoned").otherwise("bad_time"),
    )


def _is_valid_trip(trip: Column) -> Column:
    field_checks = (_field_error(name, trip[name]).isNull() for name in REQUEST_FIELDS)
    return reduce(and_, field_checks, F.size(trip) == len(REQUEST_FIELDS))


def validate_calls(calls: DataFrame) -> DataFrame:
    """Validate each call, adding ``verdict``, ``n_trips`` and ``bad_trips``.

    Accepted calls retain ``trips`` and rejected calls retain ``body``. Cache the result before
    filtering it, or Spark repeats the parsing inside the filter.
    """
    n_trips = F.array_size("trips")
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    verdict = F.expr(f"CASE {cases} ELSE '{ACCEPTED}' END")
    is_accepted = F.col("verdict") == ACCEPTED
    casts = ", ".join(
        f"cast(trip['{name}'] AS {TRIP_SCHEMA[name]}) AS {name}"
        for name in REQUEST_FIELDS
    )
    return (
        _parse_bodies(calls)
        .withColumn("n_trips", n_trips)
        .withColumn(
            "bad_trips", n_trips - F.array_size(F.filter("trips", _is_valid_trip))
        )
        .withColumn("verdict", verdict)
        .withColumn(
            "trips",
            F.when(is_accepted, F.expr(f"transform(trips, trip -> struct({casts}))")),
        )
        .withColumn("body", F.when(~is_accepted, F.col("body")))
        .drop("document", "is_json")
    )


def explode_trips(validated_calls: DataFrame) -> DataFrame:
    """Explode calls to one row per trip, with ``trip_index``. Calls without trips keep one row."""
    exploded = validated_calls.select(
        "*", F.posexplode_outer("trips").alias("trip_index", "trip")
    )
    return exploded.select("*", "trip.*").drop("trips", "trip")


def get_accepted_trips(validated_calls: DataFrame) -> DataFrame:
    return explode_trips(validated_calls).where("trip_index IS NOT NULL")


def get_rejected_calls(validated_calls: DataFrame) -> DataFrame:
    """Return rejected calls with their rejection reason and request body."""
    return validated_calls.where(F.col("verdict") != ACCEPTED).drop("trips")


def get_field_errors(calls: DataFrame) -> DataFrame:
    """Return one row per invalid trip field, for calls with a valid envelope and batch size."""
    batch_items = F.try_variant_get("document", f"$[0].{BATCH_KEY}", "array<variant>")
    single_item = F.array(F.try_variant_get("document", "$[0]", "variant"))
    items = F.when(F.expr(_IS_BATCH), batch_items).otherwise(single_item)
    n_trips = F.array_size("trips")
    n_valid = F.array_size(F.filter("trips", _is_valid_trip))
    items_to_check = F.when(
        n_trips.between(1, MAX_BATCH_TRIPS) & (n_valid < n_trips), items
    )
    trips = (
        _parse_bodies(calls)
        .select("call_id", F.posexplode(items_to_check).alias("trip_index", "item"))
        .withColumn("trip", F.try_variant_get("item", "$", _RAW_TRIP_TYPE))
    )
    trip = F.col("trip")

    def build_error(name: Column, error: Column) -> Column:
        return F.struct(name.alias("field_name"), error.alias("error"))

    def get_error_code(name: str) -> Column:
        error = _field_error(name, trip[name])
        if name not in COORDINATE_COLUMNS:
            return error
        # Cast to string, an overflowed double is indistinguishable from the string "Infinity".
        variant_type = F.schema_of_variant(
            F.try_variant_get("item", f"$.{name}", "variant")
        )
        is_overflow = trip[name].endswith("Infinity") & (variant_type == "DOUBLE")
        return F.when(is_overflow, "out_of_range").otherwise(error)

    known_field_errors = F.array(
        *[build_error(F.lit(name), get_error_code(name)) for name in REQUEST_FIELDS]
    )
    unknown_field_errors = F.transform(
        F.array_except(F.map_keys(trip), F.lit(REQUEST_FIELDS)),
        lambda key: build_error(
            F.when(key.startswith(LONG_KEY_PREFIX), trip[key]).otherwise(key),
            F.lit("unknown_field"),
        ),
    )
    not_object_error = F.array(build_error(F.lit(""), F.lit("not_object")))
    errors = F.when(trip.isNull(), not_object_error).otherwise(
        F.concat(known_field_errors, unknown_field_errors)
    )
    return trips.select("call_id", "trip_index", F.inline(errors)).where(
        "error IS NOT NULL"
    )
