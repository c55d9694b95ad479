"""CLI entry point: ``python -m spokewise <job> ...``, or ``spark-submit`` on ``__main__.py``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import schema
from spokewise.models.registry import DEFAULT_MODEL, Registry
from spokewise.models.serving import RegistryChampions
from spokewise.operators.staging import cached
from spokewise.plans import (
    drift,
    exploration,
    flow,
    history,
    promotion,
    publishing,
    quality,
    retraining,
    scoring,
    search,
)
from spokewise.plans.drift_check import run_drift_check, check_incoming_drift
from spokewise.queries.catalog import all_queries
from spokewise.session import build_session
from spokewise.sources import files
from spokewise.sources.inventory import with_input_file
from spokewise.sources.published import PublishedTable
from spokewise.sources.tables import write_table
from spokewise.streaming.cleaning import start_cleaning
from spokewise.streaming.drift import start_drift_monitor
from spokewise.streaming.runtime import await_all, read_stream
from spokewise.streaming.scoring import serve
from spokewise.streaming.service import start_health, start_percentiles
from spokewise.trips.cleaning import (
    FALSE_TRIP_MINUTES,
    MAX_MINUTES,
    build_cleaning_rules,
)
from spokewise.trips.features import prepare_modelling_trips
from spokewise.trips.split import held_split

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 40
# Exit codes 0-2 report drift check and promotion gate results, so a crash needs a separate code.
CRASH_EXIT_CODE = 3


def _read_table(spark: SparkSession, path: str, columns: schema.Columns) -> DataFrame:
    published_table = PublishedTable.find(spark, path)
    df = published_table.read() if published_table else spark.read.parquet(path)
    schema.require_columns(df, columns)
    return df


def _read_trips(spark: SparkSession, path: str) -> DataFrame:
    return prepare_modelling_trips(_read_table(spark, path, schema.TRIP_SCHEMA))


def _read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return with_input_file(spark.read.parquet(path))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _resolve_run_folder(args: argparse.Namespace) -> str:
    folder = files.new_run_path(args.out)
    log.info("writing to %s", folder)
    return folder


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Type, check, clean and publish a folder of CSV trip files."""
    _show(publishing.ingest_folder(spark, args.csv, args.table).orderBy("file_name"))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the deliveries that have not been handled yet."""
    rides = _read_deliveries(spark, args.rides)
    table = publishing.publish_deliveries(rides, args.table, args.recheck)
    _show(publishing.delivery_statuses(table).orderBy(F.desc("delivered_at")))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the current rows of a published table into a plain Parquet table for other tools."""
    write_table(
        _read_table(spark, args.table, schema.TRIP_SCHEMA), _resolve_run_folder(args)
    )


def _quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the data-quality report of raw rides."""
    _show(
        quality.write_quality_report(
            _read_table(spark, args.rides, schema.RIDES_SCHEMA),
            _resolve_run_folder(args),
        )
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the tables of the exploratory report."""
    _show(
        exploration.write_exploration_report(
            _read_trips(spark, args.trips), _resolve_run_folder(args)
        )
    )


def _build_watchlist(args: argparse.Namespace) -> drift.DriftConfig:
    return drift.DriftConfig(
        args.numeric, args.categorical, args.psi_bins, args.js_bins
    )


def _drift(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check for drift. Exits with 0 (steady), 1 (alert) or 2 (too few trips)."""
    trips = _read_trips(spark, args.trips)
    config = _build_watchlist(args)
    if args.actual:
        cache_ctx = cached(
            drift.samples_from_tables(trips, _read_trips(spark, args.actual), config)
        )
    else:
        cache_ctx = held_split(
            trips, [name for name in config.columns if name in trips.columns]
        )
    with cache_ctx as df:
        samples = df if args.actual else drift.samples_from_split(df)
        result = run_drift_check(samples, args.out, args.model, watchlist=config)
    _show(result.verdict)
    return result.status


def _screen(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check incoming trips against known ones, without calibration. Exits as the drift job does."""
    reference = _read_trips(spark, args.trips)
    incoming = _read_trips(spark, args.incoming)
    result = check_incoming_drift(
        reference, incoming, args.out, args.model, _build_watchlist(args)
    )
    _show(result.verdict)
    return result.status


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and register the twenty configurations, and mark the best as candidate."""
    resume_kwargs = {"group": args.resume} if args.resume else {}
    model_search = search.Search(
        Registry(spark, args.registry), args.model, **resume_kwargs
    )
    log.info("search group %s", model_search.group)
    _show(
        search.train_and_register(_read_trips(spark, args.trips), model_search).orderBy(
            "mae_min"
        )
    )


def _flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the nightly flow from raw deliveries to a marked candidate."""
    rules = build_cleaning_rules(args.max_minutes, args.false_trip_minutes)
    _show(
        flow.run_flow(
            _read_deliveries(spark, args.rides), args.out, args.model, rules=rules
        )
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each month's new deliveries, retrain on them and run the promotion gate."""
    cycles = retraining.run_cycles(spark.read.parquet(args.rides), args.out, args.model)
    _show(cycles.orderBy(F.desc("cycle_month")))


def _promote(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the promotion gate. Exits with 0 (promoted), 1 (champion kept) or 2 (undecidable)."""
    decisions = promotion.promote(
        Registry(spark, args.registry), args.model, dry_run=args.dry_run
    )
    _show(decisions)
    decision = decisions.first()
    return decision.status if decision else promotion.GateStatus.UNDECIDABLE


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Point a model's champion alias back at its previous version, or at a chosen one."""
    _show(promotion.roll_back(Registry(spark, args.registry), args.model, args.version))


def _cards(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the model cards' comparison tables. Exits with 1 if no model has a champion."""
    registry = Registry(spark, args.registry)
    cards = history.write_model_cards(
        registry.runs(), registry.moves(), _resolve_run_folder(args)
    )
    _show(cards)
    return int(cards.isEmpty())


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate prediction requests, score each with its model's champion and log the answers."""
    requests = _read_table(spark, args.calls, schema.PREDICT_CALLS_SCHEMA)
    champions = RegistryChampions(Registry(spark, args.registry))
    _show(
        scoring.serve_and_monitor(requests, champions, args.out).orderBy(
            F.desc("window_start")
        )
    )


def _stream_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean rides as their files land."""
    rides = read_stream(spark, args.inbox, schema.RIDES_SCHEMA)
    start_cleaning(rides, args.out, args.every).awaitTermination()


def _stream_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score and log prediction requests as they land, each with its model's champion."""
    requests = read_stream(spark, args.inbox, schema.PREDICT_CALLS_SCHEMA)
    serve(
        requests,
        RegistryChampions(Registry(spark, args.registry)),
        args.out,
        args.every,
    )


def _stream_service(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep throughput, error ratio and percentiles up to date from the serving log."""
    serving_log = read_stream(spark, args.inbox, schema.SERVING_LOG_SCHEMA)
    health_query = start_health(serving_log, f"{args.out}/health", args.every)
    await_all(
        [
            health_query,
            start_percentiles(serving_log, f"{args.out}/percentiles", args.every),
        ]
    )


def _stream_drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare each week of arriving rides with fixed reference trips."""
    rides = read_stream(spark, args.inbox, schema.TRIP_SCHEMA)
    reference = _read_trips(spark, args.trips)
    start_drift_monitor(rides, reference, args.out, args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = all_queries()[args.name](spark, args.data)
    _show(write_table(result, args.save) if args.save else result)


_DEFAULT_WATCHLIST = drift.DEFAULT_DRIFT_CONFIG
_WATCHLIST_OPTIONS = ["--numeric", "--categorical", "--psi-bins", "--js-bins"]

_ARGUMENTS = {
    "csv": {"help": "folder of CSV trip files"},
    "rides": {"help": "Parquet table of raw rides with source_file and delivered_at"},
    "trips": {"help": "published table, or any Parquet table with the 13 trip columns"},
    "incoming": {"help": "Parquet table of trips that are yet to be accepted"},
    "calls": {"help": "Parquet table of prediction requests"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "table": {"help": "folder of the published table"},
    "registry": {"help": "folder of the model registry"},
    "out": {"help": "folder for the job's output; earlier output is kept"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder that holds the tables as <name>.parquet"},
    "--model": {
        "default": DEFAULT_MODEL,
        "help": "name of the model (default: %(default)s)",
    },
    "--actual": {
        "help": "compare these trips with all of the first; default is its 80/20 split"
    },
    "--recheck": {
        "action": "store_true",
        "help": "judge handled deliveries again if changed",
    },
    "--resume": {"metavar": "GROUP", "help": "finish the search with this group"},
    "--dry-run": {"action": "store_true", "help": "decide, but write nothing"},
    "--version": {"type": int, "help": "the version to make champion"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute', say",
    },
    "--numeric": {
        "nargs": "*",
        "default": _DEFAULT_WATCHLIST.numeric,
        "help": "columns watched as numbers",
    },
    "--categorical": {
        "nargs": "*",
        "default": _DEFAULT_WATCHLIST.categorical,
        "help": "watched as categories",
    },
    "--psi-bins": {
        "type": int,
        "default": _DEFAULT_WATCHLIST.psi_bins,
        "help": "quantile bins of the PSI",
    },
    "--js-bins": {
        "type": int,
        "default": _DEFAULT_WATCHLIST.jensen_shannon_bins,
        "help": "equal bins of the Jensen-Shannon divergence",
    },
    "--max-minutes": {
        "type": float,
        "default": MAX_MINUTES,
        "help": "drop longer trips",
    },
    "--false-trip-minutes": {
        "type": float,
        "default": FALSE_TRIP_MINUTES,
        "help": "drop shorter trips that end where they began",
    },
    "--save": {
        "metavar": "PATH",
        "help": "also write the result to this new Parquet table",
    },
}

_JOBS = {
    "ingest": (_ingest, ["csv", "table"]),
    "publish": (_publish, ["rides", "table", "--recheck"]),
    "export": (_export, ["table", "out"]),
    "quality": (_quality, ["rides", "out"]),
    "explore": (_explore, ["trips", "out"]),
    "drift": (_drift, ["trips", "out", "--actual", "--model", *_WATCHLIST_OPTIONS]),
    "screen": (_screen, ["trips", "incoming", "out", "--model", *_WATCHLIST_OPTIONS]),
    "train": (_train, ["trips", "registry", "--model", "--resume"]),
    "flow": (
        _flow,
        ["rides", "out", "--model", "--max-minutes", "--false-trip-minutes"],
    ),
    "retrain": (_retrain, ["rides", "out", "--model"]),
    "promote": (_promote, ["registry", "--model", "--dry-run"]),
    "rollback": (_rollback, ["registry", "--model", "--version"]),
    "cards": (_cards, ["registry", "out"]),
    "score": (_score, ["calls", "registry", "out"]),
    "stream-clean": (_stream_clean, ["inbox", "out", "--every"]),
    "stream-score": (_stream_score, ["inbox", "registry", "out", "--every"]),
    "stream-service": (_stream_service, ["inbox", "out", "--every"]),
    "stream-drift": (_stream_drift, ["inbox", "trips", "out", "--every"]),
    "query": (_query, ["name", "data", "--save"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokewise", description="Trip-duration jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, arguments) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for argument in arguments:
            job_parser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokewise").setLevel(logging.INFO)
    try:
        return int(
            args.run(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except Exception:
        log.exception("the job failed")
        return CRASH_EXIT_CODE
