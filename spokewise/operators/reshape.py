"""Join, aggregate and expand summary tables without moving them to a single partition."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Full outer join summaries that have one row per key, using a single shuffle.

    Key matching is null-safe. With no keys, the result is a single row.
    """
    unioned = union_by_name(summaries)
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[F.expr(f"any_value({c}, true) AS {c}") for c in value_cols]
    )


def with_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates over each row's group, or over the whole table if there are no keys."""
    if not keys:
        return df.withColumns(
            {name: df.agg(total).scalar() for name, total in totals.items()}
        )
    key_aliases = {key: f"_group_{key}" for key in keys}
    totals_df = df.groupBy(*keys).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    on = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(totals_df.withColumnsRenamed(key_aliases), on).drop(
        *key_aliases.values()
    )


def with_running_total(
    df: DataFrame, time_col: str, amount_col: str, name: str
) -> DataFrame:
    """Add the running total of ``amount_col`` up to and including each row's timestamp.

    The window is partitioned by day; only the daily totals need a global sort.
    """
    dated = df.withColumn("_day", F.col(time_col).cast("date"))
    daily_df = dated.groupBy(F.col("_day").alias("_date")).agg(
        F.sum(amount_col).alias("_amount")
    )
    prior_days_total = F.sum("_amount").over(Window.orderBy("_date")) - F.col("_amount")
    daily_offsets = daily_df.select("_date", prior_days_total.alias("_opening"))
    intraday_total = F.sum(amount_col).over(
        Window.partitionBy("_day").orderBy(time_col)
    )
    return (
        dated.join(daily_offsets, F.expr("_day <=> _date"))
        .withColumn(name, F.col("_opening") + intraday_total)
        .drop("_day", "_date", "_opening")
    )


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in its ``copies`` column, numbering from 1 in ``copy_no``.

    To avoid skew, rows with large counts are split into chunks and repartitioned before exploding.
    """
    chunks = df.withColumn("_first", F.lit(1).cast("long"))
    small = chunks.where(F.col(copies) <= COPIES_PER_CHUNK)
    large = (
        chunks.where(F.col(copies) > COPIES_PER_CHUNK)
        .withColumn(
            "_first", F.expr(f"explode(sequence(1L, {copies}, {COPIES_PER_CHUNK}L))")
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_first")
    )
    copy_no = (
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, {copies})))"
    )
    return (
        small.unionByName(large)
        .withColumn("copy_no", F.expr(copy_no))
        .drop("_first", copies)
    )
