"""Trip cleaning rules. Invalid rows are dropped; values are never corrected or imputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import minutes_between

KEPT = "kept"

# A trip longer than a day indicates an unreturned bike.
MAX_MINUTES = 1440
# A same-station trip shorter than this is a false start: the rider tried the bike and returned it.
FALSE_TRIP_MINUTES = 2


def build_cleaning_rules(
    max_minutes: float = MAX_MINUTES, false_trip_minutes: float = FALSE_TRIP_MINUTES
) -> dict[str, str]:
    """Return the ordered rules as SQL predicates that are true on violation and never null.

    A row violates a rule if it is missing the values needed to show that it passes.
    """
    return {
        "no_destination": (
            "end_station_id IS NULL OR end_station_name IS NULL"
            " OR end_lat IS NULL OR isnan(end_lat) OR end_lng IS NULL OR isnan(end_lng)"
        ),
        "too_long": f"coalesce(duracion_min > {float(max_minutes)}D, true)",
        "false_trip": (
            "coalesce(start_station_name = end_station_name, true)"
            f" AND coalesce(duracion_min < {float(false_trip_minutes)}D, false)"
        ),
    }


CLEANING_RULES = build_cleaning_rules()


def with_duration(rides: DataFrame) -> DataFrame:
    """Add ``duracion_min``, the trip's wall-clock duration in fractional minutes."""
    return rides.withColumn("duracion_min", minutes_between("started_at", "ended_at"))


def with_outcome(rides: DataFrame, rules: dict[str, str] = CLEANING_RULES) -> DataFrame:
    """Add the duration and ``outcome``: the first rule the row violates, or 'kept'."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return with_duration(rides).withColumn(
        "outcome", F.expr(f"CASE {cases} ELSE '{KEPT}' END")
    )


def clean(rides: DataFrame, rules: dict[str, str] = CLEANING_RULES) -> DataFrame:
    """Return the rows that pass all rules, with their duration added."""
    return with_duration(rides).where(
        " AND ".join(f"NOT ({condition})" for condition in rules.values())
    )
