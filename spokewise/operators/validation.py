"""Declarative data contracts that report every violation, not just the first.

Checks are Spark SQL strings, so a contract is plain data that needs no SparkSession.
NaN is treated as null throughout.
"""

from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.values import typed_literal
from spokewise.operators.quantiles import quantiles
from spokewise.operators.reshape import repeat_rows, union_by_name
from spokewise.operators.staging import Lookup, cached, run_in_parallel, settle
from spokewise.schema import Columns, to_ddl, require_types

_LISTED = {
    "contract": "string",
    "check_name": "string",
    "column_name": "string",
    "none": "double",
}


@dataclass(frozen=True)
class RowCheck:
    """No row may satisfy ``fails``. ``bad_text`` and ``bad_number`` give the value to report."""

    name: str
    column: str
    fails: str
    bad_text: str = "NULL"
    bad_number: str = "NULL"
    passes = "= 0"
    without_rows = 0


@dataclass(frozen=True)
class AggregateCheck:
    """The aggregate ``observed`` must satisfy the comparison ``passes``, such as ``>= 10``."""

    name: str
    column: str
    observed: str
    passes: str
    without_rows: float | None = None


@dataclass(frozen=True)
class UniqueCheck:
    """Non-null values must be unique. Every row with a duplicated value fails."""

    column: str
    name = "unique"
    passes = "= 0"
    without_rows = 0


@dataclass(frozen=True)
class MedianCheck:
    """The exact median must lie in an inclusive range."""

    column: str
    low: float
    high: float
    name = "median"
    without_rows = None

    @property
    def passes(self) -> str:
        return f"BETWEEN {self.low}D AND {self.high}D"


Check = RowCheck | AggregateCheck | UniqueCheck | MedianCheck


@dataclass(frozen=True)
class Contract:
    """Required columns and their types, plus checks on the rows that satisfy ``scope``."""

    name: str
    columns: Columns
    checks: Sequence[Check]
    scope: str = "true"


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, f"{column} IS NULL")


def in_set(column: str, allowed: Sequence[str]) -> RowCheck:
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in allowed)
    allowed_sql = ", ".join(f"'{value}'" for value in escaped)
    return RowCheck(
        "in_set", column, f"{column} NOT IN ({allowed_sql})", bad_text=column
    )


def in_range(column: str, low: float, high: float) -> RowCheck:
    out_of_range = f"{column} < {low}D OR {column} > {high}D"
    return RowCheck("in_range", column, out_of_range, bad_number=column)


def min_rows(least: int) -> AggregateCheck:
    return AggregateCheck("min_rows", "*", "count(*)", f">= {least}", without_rows=0)


def missing_share(column: str, below: float) -> AggregateCheck:
    return AggregateCheck(
        "missing_share", column, f"avg(int({column} IS NULL))", f"< {below}D"
    )


def nan_as_null(rows: DataFrame) -> DataFrame:
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("double", "float")]
    return rows.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in float_cols}
    )


def evaluate(
    rows: DataFrame,
    contracts: Sequence[Contract],
    keys: Sequence[str] = (),
    groups: DataFrame | None = None,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Validate each group independently, returning one row per group, contract and check.

    ``groups`` lists keys to report even if they have no rows. All row and aggregate checks share
    one aggregation, which can be passed precomputed as ``tallies``. All contracts share one
    column-pruned shuffle per column checked for uniqueness.
    """
    for contract in contracts:
        require_types(rows, contract.columns)
    checks = [(contract, check) for contract in contracts for check in contract.checks]
    summaries = _compute_check_metrics(nan_as_null(rows), checks, keys, tallies)
    if groups is not None:
        summaries.append(groups.select(*keys))
    metrics_sql = "map_from_entries(collect_list(if(slot IS NULL, NULL, struct(slot, observed)))) AS seen"
    metadata = [
        (contract.name, c.name, c.column, c.without_rows) for contract, c in checks
    ]
    metadata_lit = typed_literal(
        [dict(zip(_LISTED, row)) for row in metadata],
        f"array<struct<{to_ddl(_LISTED)}>>",
    )
    cases = " ".join(
        f"WHEN {slot} THEN observed {c.passes}" for slot, (_, c) in enumerate(checks)
    )
    return (
        union_by_name(summaries)
        .groupBy(*keys)
        .agg(F.expr(metrics_sql))
        .select("*", F.posexplode(metadata_lit).alias("slot", "listed"))
        .withColumn("observed", F.expr("coalesce(seen[slot], listed.none)"))
        .selectExpr(
            *keys,
            "listed.*",
            "observed",
            f"coalesce(CASE slot {cases} END, false) passed",
        )
        .drop("none")
    )


def tally(
    contracts: Sequence[Contract], rows: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    """Compute ``totals`` and the precheck metrics for ``violations`` per group, in one scan."""
    metrics = [
        _scoped_aggregate_sql(_to_precheck(check), c.scope)
        for c in contracts
        for check in c.checks
    ]
    return (
        nan_as_null(rows)
        .groupBy(*keys)
        .agg(*totals, *_slot_columns(dict(enumerate(metrics))))
    )


def violations(
    rows: DataFrame,
    contracts: Sequence[Contract],
    keys: Sequence[str],
    groups: DataFrame | None = None,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Return the failed checks of ``evaluate``, materialized, using half as many scans.

    A median is in range if most values are, which the shared aggregation can check, and values are
    unique if their hashes are. Exact medians and duplicates are only computed for the few groups,
    if any, that fail these prechecks. Pass a materialized ``tally`` to skip the shared aggregation.
    """
    prechecks = [
        replace(c, checks=[_to_precheck(check) for check in c.checks])
        for c in contracts
    ]
    unique_cols = sorted(
        {
            check.column
            for c in _filter_checks_by_type(UniqueCheck, contracts)
            for check in c.checks
        }
    )
    scans = [evaluate(rows, prechecks, keys, groups, tallies)]
    scans += [
        _find_duplicate_group_hashes(rows, keys, column) for column in unique_cols
    ]
    prechecked, *duplicates = run_in_parallel(
        rows.sparkSession, [partial(settle, scan) for scan in scans]
    )
    failed = prechecked.where("NOT passed")
    is_median = F.col("check_name") == MedianCheck.name
    candidates = {MedianCheck: failed.where(is_median)}
    if duplicates:
        has_duplicates = _group_hash(keys) == F.col("_group")
        candidates[UniqueCheck] = prechecked.join(
            union_by_name(duplicates), has_duplicates, "semi"
        )
    failures = [failed.where(~is_median)]
    with ExitStack() as cache_stack:
        for check_type, candidate_groups in candidates.items():
            rechecks = _filter_checks_by_type(check_type, contracts)
            if not keys:
                if not candidate_groups.isEmpty():
                    failures.append(evaluate(rows, rechecks).where("NOT passed"))
                continue
            lookup = Lookup(candidate_groups.select(*keys).distinct())
            if not lookup.is_empty:
                recheck_df = lookup.matching(rows, keys)
                if check_type is MedianCheck:
                    # Cache the input because an exact median scans it at least twice.
                    recheck_df, rechecks = _select_checked_columns(
                        recheck_df, rechecks, keys
                    )
                    cache_stack.enter_context(cached(recheck_df))
                failures.append(
                    evaluate(recheck_df, rechecks, keys, lookup.table).where(
                        "NOT passed"
                    )
                )
        return settle(union_by_name(failures).drop("passed"))


def _select_checked_columns(
    rows: DataFrame, contracts: Sequence[Contract], keys: Sequence[str]
) -> tuple[DataFrame, list[Contract]]:
    """Select the keys, checked columns and a flag per scope, and rewrite the contracts to match."""
    scopes = {
        f"_scope{n}": F.expr(contract.scope) for n, contract in enumerate(contracts)
    }
    columns = dict.fromkeys(
        [*keys, *(check.column for c in contracts for check in c.checks)]
    )
    projected = nan_as_null(rows).withColumns(scopes).select(*columns, *scopes)
    return projected, [
        replace(c, columns={}, scope=flag) for c, flag in zip(contracts, scopes)
    ]


def _filter_checks_by_type(kind: type, contracts: Sequence[Contract]) -> list[Contract]:
    return [
        replace(c, checks=[k for k in c.checks if isinstance(k, kind)])
        for c in contracts
    ]


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.struct(*keys))


def _find_duplicate_group_hashes(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the key hash, as ``_group``, of each group with duplicate hashes of ``column``."""
    non_null = rows.where(F.col(column).isNotNull())
    hash_counts = non_null.groupBy(
        _group_hash(keys).alias("_group"), F.xxhash64(column)
    ).count()
    return hash_counts.where("count > 1").select("_group").distinct()


def _to_precheck(check: Check) -> Check:
    if isinstance(check, UniqueCheck):
        return RowCheck(check.name, check.column, fails="false")
    if not isinstance(check, MedianCheck):
        return check
    share_in_range = f"avg(int({check.column} {check.passes}))"
    return AggregateCheck(check.name, check.column, share_in_range, "> 0.5")


def _scoped_aggregate_sql(check: RowCheck | AggregateCheck, scope: str) -> str:
    if isinstance(check, RowCheck):
        return f"count_if(({scope}) AND ({check.fails}))"
    return f"{check.observed} FILTER (WHERE {scope})"


def _slot_columns(aggregates: dict[int, str]) -> list[Column]:
    return [F.expr(f"double({sql}) AS _slot{slot}") for slot, sql in aggregates.items()]


def _compute_check_metrics(
    rows: DataFrame,
    checks: Sequence[tuple[Contract, Check]],
    keys: Sequence[str],
    tallies: DataFrame | None,
) -> list[DataFrame]:
    """Return DataFrames of the ``observed`` metric per group and check index (``slot``)."""

    def unpivot(summary: DataFrame, slots: Iterable[int]) -> DataFrame:
        pairs = ", ".join(f"{slot}, _slot{slot}" for slot in slots)
        return summary.selectExpr(*keys, f"explode(map({pairs})) AS (slot, observed)")

    summaries, aggregates, unique_scopes = [], {}, {}
    for slot, (contract, check) in enumerate(checks):
        scope = contract.scope
        match check:
            case RowCheck() | AggregateCheck():
                aggregates[slot] = _scoped_aggregate_sql(check, scope)
            case UniqueCheck():
                unique_scopes.setdefault(check.column, {})[slot] = scope
            case MedianCheck():
                medians = quantiles(
                    rows.where(scope), keys, check.column, {"observed": 0.5}
                )
                summaries.append(medians.withColumn("slot", F.lit(slot)))
    if aggregates:
        totals = (
            rows.groupBy(*keys).agg(*_slot_columns(aggregates))
            if tallies is None
            else tallies
        )
        summaries.append(unpivot(totals, aggregates))
    for column, scopes in unique_scopes.items():
        counts = [
            F.expr(f"count_if({scope}) AS _n{slot}") for slot, scope in scopes.items()
        ]
        dup_aggs = {slot: f"sum(if(_n{slot} > 1, _n{slot}, 0))" for slot in scopes}
        per_value = (
            rows.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(*counts)
        )
        summaries.append(
            unpivot(per_value.groupBy(*keys).agg(*_slot_columns(dup_aggs)), dup_aggs)
        )
    return summaries


def failure_cases(
    rows: DataFrame, contract: Contract, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row per input row and failed row or uniqueness check, with the invalid value.

    Each failure includes its ``id_col`` value, except uniqueness failures on other columns.
    """
    require_types(rows, contract.columns)
    rows = nan_as_null(rows).where(contract.scope)
    row_checks = [check for check in contract.checks if isinstance(check, RowCheck)]
    failures_sql = ", ".join(
        f"if({c.fails}, struct('{c.name}' AS check_name, '{c.column}' AS column_name,"
        f" string({c.bad_text}) AS bad_text, double({c.bad_number}) AS bad_number), NULL)"
        for c in row_checks
    )
    cases = []
    if row_checks:
        invalid_df = rows.where(" OR ".join(f"({check.fails})" for check in row_checks))
        exploded = invalid_df.selectExpr(
            *keys, id_col, f"inline(array({failures_sql}))"
        )
        cases.append(exploded.where("check_name IS NOT NULL"))
    for check in contract.checks:
        if isinstance(check, UniqueCheck):
            cases.append(_duplicate_failure_cases(rows, keys, check, id_col))
    return union_by_name(cases)


def _duplicate_failure_cases(
    rows: DataFrame, keys: Sequence[str], check: UniqueCheck, id_col: str
):
    """Rebuild the duplicate rows from their counts to avoid a skewed join on hot values."""
    non_null = rows.where(F.col(check.column).isNotNull())
    value_counts = non_null.groupBy(*keys, check.column).agg(
        F.count("*").alias("_copies")
    )
    return repeat_rows(value_counts.where("_copies > 1"), "_copies").selectExpr(
        *keys,
        *([id_col] if id_col == check.column else []),
        f"'{check.name}' AS check_name",
        f"'{check.column}' AS column_name",
        f"string({check.column}) AS bad_text",
    )
