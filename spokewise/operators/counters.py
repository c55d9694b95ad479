"""Compute increases of scraped counters, which reset to zero when their process restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import window_start

SLICE_MINUTES = 15


def with_increases(
    samples: DataFrame, series_keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Deduplicate samples and add ``increase``, ``dropped`` (counter reset) and ``next_time``.

    After a reset the increase is the counter value itself; for a series' first sample it is 0.
    To avoid sorting a whole series, each time slice is sorted separately, padded with two boundary
    samples: the last of the previous slice and the first of the next.
    """
    slice_keys = [*series_keys, "_slice"]
    sliced = samples.select(*series_keys, time_col, value_col)
    sliced = sliced.withColumn("_slice", window_start(time_col, SLICE_MINUTES))

    series_window = Window.partitionBy(*series_keys).orderBy("_slice")
    neighbours = F.array(
        F.lag("closing").over(series_window), F.lead("opening").over(series_window)
    )
    first_sample = F.struct(
        F.min(time_col).alias(time_col), F.min_by(value_col, time_col).alias(value_col)
    )
    last_sample = F.struct(
        F.max(time_col).alias(time_col), F.max_by(value_col, time_col).alias(value_col)
    )
    boundary_samples = (
        sliced.groupBy(*slice_keys)
        .agg(first_sample.alias("opening"), last_sample.alias("closing"))
        .withColumn("neighbours", neighbours)
        .select(*slice_keys, F.inline("neighbours"), F.lit(False).alias("_own"))
    )

    slice_window = Window.partitionBy(*slice_keys).orderBy(time_col)
    delta = F.zeroifnull(F.col(value_col) - F.lag(value_col).over(slice_window))
    return (
        sliced.distinct()
        .withColumn("_own", F.lit(True))
        .unionByName(boundary_samples)
        .withColumns({"_step": delta, "next_time": F.lead(time_col).over(slice_window)})
        .where("_own")
        .selectExpr(
            *series_keys,
            time_col,
            value_col,
            f"if(_step < 0, {value_col}, _step) AS increase",
            "_step < 0 AS dropped",
            "next_time",
        )
    )
