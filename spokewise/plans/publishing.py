"""Validate raw files and publish only those that pass both data contracts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.fingerprints import code_of, fingerprint
from spokewise.functions.clock import moment
from spokewise.operators.reshape import join_summaries
from spokewise.operators.staging import Lookup, cached, run_in_parallel, settle
from spokewise.operators.validation import tally, violations
from spokewise.schema import DELIVERY_SCHEMA, RIDES_SCHEMA, require_types
from spokewise.sources import csv_files
from spokewise.sources.inventory import get_current_deliveries, measure_deliveries
from spokewise.sources.published import PASSED, PublishedTable
from spokewise.sources.tables import write_table
from spokewise.trips import cleaning
from spokewise.trips.contracts import KEPT_ROWS_CONTRACT, RAW_CONTRACT

_CONTRACTS = [RAW_CONTRACT, KEPT_ROWS_CONTRACT]
# A rejected batch gets the verdict of the first contract it fails, in this order.
_VERDICTS = {
    "header": "missing_columns",
    "lines": "unreadable",
    "raw": "raw_failed",
    "clean": "clean_failed",
}
# Source files that determine what is published; part of the validation fingerprint.
_GATE_CODE = ["functions/clock.py", "operators/validation.py", "plans/publishing.py"]
_GATE_CODE += ["sources/csv_files.py", "trips/cleaning.py"]


@dataclass(frozen=True)
class Judged:
    """Validation result: raw rows, plus materialized batch verdicts and failed checks."""

    rows: DataFrame
    verdicts: DataFrame
    failures: DataFrame

    def where(self, condition: Column) -> "Judged":
        """Filter the result by a condition on the batch keys."""
        return Judged(
            *(df.where(condition) for df in (self.rows, self.verdicts, self.failures))
        )


def validation_fingerprint(rules: Mapping[str, str]) -> str:
    """Hash everything validation depends on besides the data: rules, contracts and code."""
    return fingerprint(
        dict(rules), RAW_CONTRACT, KEPT_ROWS_CONTRACT, code_of(*_GATE_CODE)
    )


def _find_pending_batches(table: PublishedTable, batches: DataFrame) -> Lookup:
    """Find batches that are new or differ from their latest ledger entry in any given column."""
    return Lookup(batches.join(table.attempts(), batches.columns, "left_anti"))


def _find_violations(
    rows: DataFrame,
    keys: list[str],
    rules: Mapping[str, str],
    file_checks: DataFrame | None,
    tallies: DataFrame | None,
) -> DataFrame:
    tagged = cleaning.with_outcome(rows, rules)
    failures = violations(tagged, _CONTRACTS, keys, file_checks, tallies)
    if file_checks is None:
        return failures
    return failures.unionByName(file_checks.where("observed > 0"))


def _validate_batches(
    rows: DataFrame,
    keys: list[str],
    measure: Callable[[], DataFrame],
    rules: Mapping[str, str],
    file_checks: DataFrame | None = None,
    tallies: DataFrame | None = None,
) -> Judged:
    """Validate each batch's rows against the contracts.

    ``measure`` materializes the batch metadata for the ledger. It runs in parallel with validation.
    """
    tasks = [
        partial(_find_violations, rows, keys, rules, file_checks, tallies),
        measure,
    ]
    failures, batches = run_in_parallel(rows.sparkSession, tasks)

    failed_contracts = failures.groupBy(*keys).agg(
        F.collect_set("contract").alias("failed")
    )
    when_clauses = " ".join(
        f"WHEN array_contains(failed, '{c}') THEN '{v}'" for c, v in _VERDICTS.items()
    )
    verdict = F.expr(f"CASE {when_clauses} ELSE '{PASSED}' END")
    verdicts = settle(
        join_summaries(keys, batches, failed_contracts).withColumn("verdict", verdict)
    )
    return Judged(rows, verdicts, failures)


def _publish(
    table: PublishedTable, load_no: int, judged: Judged, rules: Mapping[str, str]
) -> None:
    """Write the cleaned rows of valid batches and any violations, then commit the load."""
    valid_batches = judged.verdicts.where(F.col("verdict") == PASSED)
    writes = [
        partial(
            table.write_trips,
            load_no,
            cleaning.clean(judged.rows, rules),
            valid_batches,
        ),
        partial(write_table, judged.failures, f"{table.load_dir(load_no)}/violations"),
    ]
    run_in_parallel(table.spark, writes)
    table.commit(load_no, judged.verdicts)


def _with_live_totals(table: PublishedTable) -> DataFrame:
    """Return each batch's latest verdict with its published row count and total minutes."""
    totals = (
        table.read()
        .groupBy(*table.keys)
        .agg(F.count("*").alias("rows"), F.sum("duracion_min").alias("minutes"))
    )
    return join_summaries(table.keys, table.attempts(), totals).fillna(
        0, ["rows", "minutes"]
    )


def _filter_rides_by_delivery(deliveries: Lookup, rides: DataFrame) -> DataFrame:
    """Select the deliveries' rides. The ``delivered_at`` filter lets scans skip old row groups."""
    min_delivered_at = (
        deliveries.table.coalesce(1).agg(F.min("delivered_at")).first()[0]
    )
    recent_rides = rides.where(F.col("delivered_at") >= moment(min_delivered_at))
    return deliveries.matching(recent_rides, list(DELIVERY_SCHEMA))


def build_inventory(rides: DataFrame, table_dir: str) -> DataFrame:
    """Materialize each delivery's row count and digest for reuse across rechecks of these rides."""
    require_types(rides, RIDES_SCHEMA)
    return Lookup(get_current_deliveries(rides, f"{table_dir}/inventory")).table


def validate_deliveries(
    rides: DataFrame,
    table: PublishedTable,
    recheck: bool = False,
    rules: Mapping[str, str] = cleaning.CLEANING_RULES,
    inventory: DataFrame | None = None,
) -> Judged | None:
    """Validate any deliveries that ``publish_deliveries`` would process, without publishing."""
    require_types(rides, RIDES_SCHEMA)
    fingerprint_col = F.lit(validation_fingerprint(rules))

    def get_inventory() -> DataFrame:
        if inventory is not None:
            return inventory.withColumn("gate", fingerprint_col)
        return get_current_deliveries(rides, f"{table.root}/inventory").withColumn(
            "gate", fingerprint_col
        )

    def validate(rows: DataFrame, get_batches: Callable[[], DataFrame]) -> Judged:
        if recheck:
            return _validate_batches(
                rows, table.keys, lambda: settle(get_batches()), rules
            )
        # Without an inventory, compute row counts and digests in the same scan as the checks.
        tagged = cleaning.with_outcome(rows, rules)
        tallies = settle(
            measure_deliveries(tagged, aggregate=partial(tally, _CONTRACTS))
        )
        batches = tallies.select(*DELIVERY_SCHEMA, "raw_rows", "digest").withColumn(
            "gate", fingerprint_col
        )
        return _validate_batches(
            rows, table.keys, lambda: batches, rules, tallies=tallies
        )

    if table.next_load() == 1:
        # On the initial load every delivery is new, so skip the pending lookup and its filter.
        if rides.isEmpty():
            return None
        return validate(rides.where(F.col("delivered_at").isNotNull()), get_inventory)
    pending = _find_pending_batches(
        table, get_inventory() if recheck else rides.select(*DELIVERY_SCHEMA).distinct()
    )
    if pending.is_empty:
        return None
    return validate(_filter_rides_by_delivery(pending, rides), lambda: pending.table)


def publish_deliveries(
    rides: DataFrame,
    table_dir: str,
    recheck: bool = False,
    rules: Mapping[str, str] = cleaning.CLEANING_RULES,
    inventory: DataFrame | None = None,
    judged: Judged | None = None,
) -> PublishedTable:
    """Load incrementally: valid deliveries replace their file's rows, and failures are recorded.

    Previously processed deliveries are skipped. With ``recheck``, which requires ``rides`` to be
    the full history, they are revalidated if their rows, the rules, the contracts or the validation
    code changed. Deliveries that passed under an older fingerprint and are no longer in ``rides``
    are withdrawn. Passing the ``inventory`` of these rides lets a recheck detect changes without
    scanning them. Passing ``judged``, a result for the same table and rules, skips validation.
    """
    table = PublishedTable(rides.sparkSession, table_dir, DELIVERY_SCHEMA)
    load_no = table.next_load()
    judged = judged or validate_deliveries(rides, table, recheck, rules, inventory)
    if judged:
        _publish(table, load_no, judged, rules)
    if recheck and load_no > 1:
        current_fingerprint = validation_fingerprint(rules)
        outdated = Lookup(
            table.attempts().where(
                (F.col("gate") != current_fingerprint) & (F.col("verdict") == PASSED)
            )
        )
        if not outdated.is_empty:
            table.withdraw(outdated.table)
    return table


def delivery_statuses(table: PublishedTable) -> DataFrame:
    """Return each delivery's status: rejected, replaced by a later delivery, or live."""
    return _with_live_totals(table).selectExpr(
        *DELIVERY_SCHEMA,
        f"if(verdict != '{PASSED}', verdict, if(rows > 0, 'live', 'replaced')) AS status",
        "raw_rows",
        "rows AS live_rows",
        "minutes AS live_minutes",
    )


def load_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse CSV lines and return typed trips, without validating them against the contracts.

    Writes the tables ``trips``, ``quarantine`` and ``files`` (the schema report).
    """
    headers = csv_files.read_headers(lines)
    csv_files.log_schema_drift(headers)
    with cached(csv_files.parse_lines(lines, headers)) as parsed:
        trips = write_table(csv_files.get_valid_trips(parsed), f"{out_dir}/trips")
        writes = [
            partial(
                write_table,
                csv_files.get_quarantined_lines(parsed),
                f"{out_dir}/quarantine",
            ),
            partial(
                write_table,
                csv_files.build_schema_report(parsed, headers),
                f"{out_dir}/files",
            ),
        ]
        run_in_parallel(lines.sparkSession, writes)
    return trips


def _file_checks(schema_report: DataFrame) -> DataFrame:
    """Convert the schema report into contract checks that fail when ``observed`` is positive."""
    parse_checks = [
        f"('lines', '{name}', '*', double({name}))"
        for name in ("malformed_lines", "bad_times", "bad_coordinates")
    ]
    missing_count_sql = "size(array_remove(split(missing_columns, ','), ''))"
    checks = [
        f"('header', 'missing_columns', missing_columns, double({missing_count_sql}))",
        *parse_checks,
    ]
    check_schema = (
        "struct<contract:string,check_name:string,column_name:string,observed:double>"
    )
    checks_sql = ", ".join(f"cast({check} AS {check_schema})" for check in checks)
    return schema_report.selectExpr("file_name", f"inline(array({checks_sql}))")


def ingest_lines(
    lines: DataFrame, table_dir: str, rules: Mapping[str, str] = cleaning.CLEANING_RULES
) -> DataFrame:
    """Parse, validate, clean and publish each CSV file independently, and return its status.

    On a rerun, unchanged files are skipped and a changed file replaces its previous rows if valid.
    If it is rejected, the previous rows remain and the report shows the rejection with zero rows.
    Each load stores the schema report and quarantined lines of the files it validated.
    """
    table = PublishedTable(lines.sparkSession, table_dir, {"file_name": "string"})
    headers = csv_files.read_headers(lines)
    csv_files.log_schema_drift(headers)
    with cached(csv_files.parse_lines(lines, headers)) as parsed:
        digests = csv_files.compute_file_digests(parsed, headers)
        schema_report = settle(
            join_summaries(
                table.keys, csv_files.build_schema_report(parsed, headers), digests
            )
        )
        batches = schema_report.selectExpr(
            "file_name", "data_lines AS raw_rows", "digest"
        )
        pending = _find_pending_batches(
            table, batches.withColumn("gate", F.lit(validation_fingerprint(rules)))
        )
        if not pending.is_empty:
            filter_pending = partial(pending.matching, keys=table.keys)
            load_no = table.next_load()
            audit_tables = {
                "files": schema_report,
                "quarantine": csv_files.get_quarantined_lines(parsed),
            }
            for name, rows in audit_tables.items():
                write_table(filter_pending(rows), f"{table.load_dir(load_no)}/{name}")
            trips, checks = map(
                filter_pending,
                (csv_files.get_valid_trips(parsed), _file_checks(schema_report)),
            )
            judged = _validate_batches(
                trips, table.keys, partial(settle, pending.table), rules, checks
            )
            _publish(table, load_no, judged, rules)
    return _with_live_totals(table).selectExpr(
        "file_name",
        f"if(verdict = '{PASSED}', 'published', verdict) AS status",
        "raw_rows AS data_lines",
        f"if(verdict = '{PASSED}', rows, 0) AS published_rows",
        f"if(verdict = '{PASSED}', minutes, 0) AS published_minutes",
    )


def ingest_folder(spark: SparkSession, csv_dir: str, table_dir: str) -> DataFrame:
    """Run ``ingest_lines`` on the CSV files in a directory."""
    return ingest_lines(csv_files.read_lines(spark, csv_dir), table_dir)
