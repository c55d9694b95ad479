"""Helpers for timezone-naive timestamps. Results do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, a space or T separator, and a time with up to six fractional-second digits.
LOCAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def moment(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` as a timestamp; null if it has a time zone, wrong format or invalid date."""
    return F.when(text.rlike(LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the fractional minutes between two timestamp columns, with microsecond precision."""
    return F.expr(f"double(cast({end_col} - {start_col} AS decimal(19, 6))) / 60")


def window_start(time_col: str, minutes: int) -> Column:
    """Return the start of the timestamp's tumbling window; ``minutes`` must divide 60."""
    if 60 % minutes:
        raise ValueError(f"windows of {minutes} minutes do not align to the hour")
    start_minute = (
        f"minute({time_col}) - minute({time_col}) % {minutes}" if minutes < 60 else "0"
    )
    midnight = f"cast(date({time_col}) AS timestamp_ntz)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({time_col}), {start_minute})")


def week_start(time_col: str) -> Column:
    """Return the first day of the week (Monday) as a date."""
    return F.date_sub(F.col(time_col).cast("date"), F.weekday(time_col))


def month_start(time_col: str) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(F.col(time_col).cast("date"), "month")
