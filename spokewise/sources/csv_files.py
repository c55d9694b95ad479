"""Parse the provider's CSV trip files and validate them against the trip schema.

Spark's CSV reader matches columns by position and tolerates malformed quoting. These files vary
in column order and need strict validation, so they are read as text and split with column
expressions. Parsing a line only requires its file's header, so a large file is parsed in parallel.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import parse_timestamp
from spokewise.functions.values import content_digest, typed_literal
from spokewise.operators.reshape import join_summaries
from spokewise.operators.staging import (
    Lookup,
    pin_scan_splits,
    settle,
    ensure_parallelism,
)
from spokewise.schema import (
    COORDINATE_COLUMNS,
    CSV_LINES_SCHEMA,
    TIMESTAMP_COLUMNS,
    TRIP_SCHEMA,
)
from spokewise.sources import files
from spokewise.sources.tables import records_to_df

log = logging.getLogger(__name__)

# Strings that represent a missing value in the source files.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN"]

CSV_SUFFIXES = (".csv", ".csv.gz")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's CSV files as rows of ``file_name``, 1-based ``line_no`` and ``raw_line``.

    Suffixes are case-insensitive and empty files yield one empty line, so every file is validated.
    """
    file_names = [
        name
        for name in files.list_file_names(spark, input_dir)
        if name.lower().endswith(CSV_SUFFIXES)
    ]
    suffix_globs = (
        "".join(f"[{c}{c.upper()}]" for c in suffix) for suffix in CSV_SUFFIXES
    )
    text = spark.read.option("pathGlobFilter", f"*{{{','.join(suffix_globs)}}}").text(
        input_dir
    )
    lines = pin_scan_splits(
        text.select(
            F.url_decode(F.expr("replace(_metadata.file_name, '+', '%2B')")).alias(
                "file_name"
            ),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("order"),
            F.col("value").alias("raw_line"),
        )
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("order").alias("first"), F.count("*").alias("size")
    )
    preceding_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("size")
    offsets = Lookup(
        blocks.select(
            "file_name", "block", (preceding_lines - F.col("first")).alias("shift")
        )
    )
    placeholder_lines = records_to_df(
        spark,
        [{"file_name": n, "line_no": 1, "raw_line": ""} for n in file_names],
        CSV_LINES_SCHEMA,
    )
    return (
        offsets.join(lines, ["file_name", "block"])
        .selectExpr("file_name", "order + shift + 1 AS line_no", "raw_line")
        .union(settle(placeholder_lines.join(offsets.table, "file_name", "left_anti")))
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(is_well_formed, F.transform(raw_fields, _unquote))


def _replace_null_tokens(fields: Column) -> Column:
    """Replace null tokens with nulls. Most lines have none and skip the slow ``transform``."""
    with_nulls = F.transform(
        fields, lambda field: F.when(~field.isin(NULL_TOKENS), field)
    )
    return F.when(F.arrays_overlap(fields, F.lit(NULL_TOKENS)), with_nulls).otherwise(
        fields
    )


def read_headers(lines: DataFrame) -> Lookup:
    """Parse each file's header to find trip column positions and any missing or extra columns."""
    expected_columns = typed_literal(list(TRIP_SCHEMA), "array<string>")
    header_line_numbers = Lookup(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    candidates = lines.where(
        F.col("line_no") <= header_line_numbers.table.agg(F.max("line_no")).scalar()
    )
    header_lines = header_line_numbers.join(
        candidates, ["file_name", "line_no"]
    ).withColumnsRenamed({"line_no": "header_line", "raw_line": "header"})
    parsed_headers = header_lines.withColumn(
        "names", F.coalesce(_split_fields(F.col("header")), F.array())
    )
    positions = F.transform(
        expected_columns, lambda name: F.array_position("names", name).cast("int") - 1
    )
    missing = F.filter(expected_columns, lambda name: ~F.array_contains("names", name))
    extra = F.filter("names", lambda name: ~F.array_contains(expected_columns, name))
    return Lookup(
        parsed_headers.select(
            "file_name",
            "header_line",
            F.xxhash64("header").alias("header_hash"),
            F.size("names").alias("width"),
            positions.alias("places"),
            F.array_join(missing, ",").alias("missing_columns"),
            F.array_join(extra, ",").alias("extra_columns"),
        )
    )


def parse_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Parse each non-empty data line into typed columns, recording any error in ``problem``.

    Cache the result before filtering it, or Spark repeats the parsing inside the filter.
    """
    lines_with_headers = headers.join(
        ensure_parallelism(lines.where("raw_line != ''")), ["file_name"]
    )
    is_well_formed = F.array_size("fields") == F.col("width")
    raw_records = (
        lines_with_headers.where("line_no > header_line")
        .withColumn("fields", _split_fields(F.col("raw_line")))
        .withColumn(
            "cells", F.when(is_well_formed, _replace_null_tokens(F.col("fields")))
        )
        .withColumn("malformed", F.isnull("cells"))
        .withColumns(
            {
                name: F.expr(f"get(cells, get(places, {i}))")
                for i, name in enumerate(TRIP_SCHEMA)
            }
        )
    )

    typed_columns = {
        name: parse_timestamp(F.col(name)) for name in TIMESTAMP_COLUMNS
    } | {
        name: F.when(F.col(name).rlike(_NUMBER_PATTERN), F.col(name).try_cast("double"))
        for name in COORDINATE_COLUMNS
    }

    def count_parse_errors(names: list[str]) -> Column:
        return F.expr(
            " + ".join(f"int({c} IS NOT NULL AND typed_{c} IS NULL)" for c in names)
        )

    problem = F.expr(
        "CASE WHEN malformed THEN 'malformed' WHEN bad_times > 0 THEN 'bad_time'"
        " WHEN bad_coordinates > 0 THEN 'bad_coordinate' END"
    )
    return (
        raw_records.withColumns(
            {f"typed_{name}": value for name, value in typed_columns.items()}
        )
        .withColumns(
            {
                "bad_times": count_parse_errors(TIMESTAMP_COLUMNS),
                "bad_coordinates": count_parse_errors(COORDINATE_COLUMNS),
            }
        )
        .withColumn("problem", problem)
        .selectExpr(
            "file_name",
            "line_no",
            *[
                f"typed_{name} AS {name}" if name in typed_columns else name
                for name in TRIP_SCHEMA
            ],
            "missing_columns = '' AS has_all_columns",
            "bad_times",
            "bad_coordinates",
            "problem",
            "xxhash64(line_no, raw_line) AS line_hash",
            "if(problem IS NULL, NULL, raw_line) AS raw_line",
        )
    )


def get_valid_trips(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows from files that have all trip columns."""
    return parsed.where("has_all_columns AND problem IS NULL").select(
        "file_name", *TRIP_SCHEMA
    )


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("problem IS NOT NULL").select(
        "file_name", "line_no", "problem", "raw_line"
    )


def build_schema_report(parsed: DataFrame, headers: Lookup) -> DataFrame:
    """Report each file's schema drift, parse error counts and whether it can be loaded."""
    count_exprs = {
        "data_lines": "count(*)",
        "malformed_lines": "count_if(problem = 'malformed')",
        "bad_times": "sum(bad_times)",
        "bad_coordinates": "sum(bad_coordinates)",
    }
    counts = parsed.groupBy("file_name").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()]
    )
    schema_drift = headers.table.select("file_name", "missing_columns", "extra_columns")
    is_loadable = (
        "missing_columns = '' AND malformed_lines + bad_times + bad_coordinates = 0"
    )
    report = join_summaries(["file_name"], schema_drift, counts).fillna(
        0, list(count_exprs)
    )
    return report.withColumn("loadable", F.expr(is_loadable))


def compute_file_digests(parsed: DataFrame, headers: Lookup) -> DataFrame:
    """Compute each file's content ``digest`` from the line hashes generated during parsing."""
    hashes = parsed.select("file_name", "line_hash")
    hashes = hashes.union(headers.table.select("file_name", "header_hash"))
    return hashes.groupBy("file_name").agg(
        content_digest(F.col("line_hash")).alias("digest")
    )


def log_schema_drift(headers: Lookup) -> None:
    drifted_files = headers.table.where("missing_columns != '' OR extra_columns != ''")
    for row in drifted_files.select(
        "file_name", "missing_columns", "extra_columns"
    ).collect():
        if row.missing_columns:
            log.warning(
                "%s is refused, it lacks: %s", row.file_name, row.missing_columns
            )
        if row.extra_columns:
            log.info("%s has extra columns: %s", row.file_name, row.extra_columns)
