"""Helpers for spans: half-open intervals of document offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(ranges: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) rows into sorted ``spans`` per ``key``."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        ranges.select(
            key, "start", "end", (F.col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(key, "run")
        .agg(span.alias("span"))
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans"))
    )


def spans_or_empty(spans: str) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of the spans, which must be disjoint."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
