"""Incremental row counts and content digests per delivery.

The inventory stores each input file's contribution to each delivery, keyed by path, size and
modification time. Digests are additive, so only new or modified files need to be read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.values import DIGEST_TYPE, content_digest, content_hash
from spokewise.operators.staging import Lookup, settle
from spokewise.schema import DELIVERY_SCHEMA, TRIP_SCHEMA, to_ddl
from spokewise.sources.files import exists
from spokewise.sources.tables import KeyedTable

INPUT_FILE = "input_file"
_FILE = ["file_changed", "file_size", "file_path"]
_PART = DELIVERY_SCHEMA | {"raw_rows": "bigint", "digest": DIGEST_TYPE}


def with_input_file(scan: DataFrame) -> DataFrame:
    """Add the input file's modification time, size and path to each row of an unfiltered scan."""
    modified_at = F.unix_micros("_metadata.file_modification_time").alias(
        "file_changed"
    )
    file_metadata = F.struct(modified_at, "_metadata.file_size", "_metadata.file_path")
    return scan.withColumn(INPUT_FILE, file_metadata)


def _with_file_key(files: DataFrame) -> DataFrame:
    """Add the inventory's string key. Apply only after aggregating rows to file level."""
    modified_at = F.lpad(F.col("file_changed").cast("string"), 19, "0")
    return files.withColumn(
        INPUT_FILE, F.concat_ws(" ", modified_at, "file_size", "file_path")
    )


def _aggregate(rows: DataFrame, keys: Sequence[str], *totals: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(*totals)


def measure_deliveries(
    rides: DataFrame, *keys: str, aggregate: Callable = _aggregate
) -> DataFrame:
    """Compute each delivery's row count and digest.

    Pass a custom ``aggregate`` to compute additional totals in the same scan.
    """
    hashed = rides.withColumn("_hash", content_hash(*TRIP_SCHEMA))
    totals = [
        F.count("*").alias("raw_rows"),
        content_digest(F.col("_hash")).alias("digest"),
    ]
    return aggregate(hashed, [*keys, *DELIVERY_SCHEMA], *totals)


def _update_inventory(inventory: KeyedTable, new_rides: DataFrame) -> None:
    file_stats = _with_file_key(measure_deliveries(new_rides, *_FILE))
    parts = F.collect_list(F.struct(*_PART)).alias("parts")
    inventory.upsert(file_stats.groupBy(INPUT_FILE).agg(parts), revision=0)


def _entries_of(inventory: KeyedTable, rides: DataFrame) -> DataFrame:
    """Return the inventory entries for the rides' input files, creating any that are missing."""
    if not exists(inventory.spark, inventory.path):
        _update_inventory(inventory, rides)
        return inventory.read()
    current_files = settle(_with_file_key(rides.select(*_FILE).distinct()))
    new_files = Lookup(current_files.join(inventory.read(), INPUT_FILE, "left_anti"))
    if not new_files.is_empty:
        min_modified_at = new_files.table.agg(F.min("file_changed")).first()[0]
        recent_rides = rides.where(F.col("file_changed") >= min_modified_at)
        _update_inventory(inventory, new_files.matching(recent_rides, ["file_path"]))
    return inventory.read().join(current_files, INPUT_FILE)


def get_current_deliveries(rides: DataFrame, path: str) -> DataFrame:
    """Return each delivery's row count and digest, as ``measure_deliveries`` does.

    Uses and updates the inventory at ``path`` if ``rides`` has input file metadata.
    """
    if INPUT_FILE not in rides.columns:
        return measure_deliveries(rides)
    value_schema = {"parts": f"array<struct<{to_ddl(_PART)}>>"}
    inventory = KeyedTable(
        rides.sparkSession, path, {INPUT_FILE: "string"}, value_schema
    )
    return (
        _entries_of(
            inventory, rides.select(*TRIP_SCHEMA, *DELIVERY_SCHEMA, f"{INPUT_FILE}.*")
        )
        .select(F.inline("parts"))
        .groupBy(*DELIVERY_SCHEMA)
        .agg(F.sum("raw_rows").alias("raw_rows"), F.sum("digest").alias("digest"))
    )
