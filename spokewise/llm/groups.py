"""Salted joins that add group aggregates to rows without shuffling a large group to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def salt(*spread_by: Column | str) -> Column:
    """Return a ``salt`` column that distributes the rows of a group across many tasks."""
    return F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS)).cast("short").alias("salt")


def totals_per_salt(rows: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Aggregate by ``key`` and replicate each result for the salt values present in its group.

    Joining on key and salt then spreads a hot key across tasks, while a single-row group costs
    only one row.
    """
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    aggregated = rows.groupBy(key).agg(*agg_exprs, F.collect_set("salt").alias("salt"))
    return aggregated.withColumn("salt", F.explode("salt"))


def with_salted_totals(
    rows: DataFrame, key: str, spread_by: Column | str, **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by ``key``.

    ``key`` must be non-null. Scans ``rows`` twice.
    """
    salted = rows.select("*", salt(spread_by))
    return salted.join(totals_per_salt(salted, key, **totals), [key, "salt"]).drop(
        "salt"
    )
