import gzip
from datetime import timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from spokewise.functions.values import content_digest
from spokewise.operators import staging, validation
from spokewise.plans import publishing
from spokewise.sources import csv_files, inventory
from spokewise.sources.published import PublishedTable
from tests.compare import assert_same_rows
from tests.samples import (
    DELIVERED_AT,
    NAN,
    csv_lines,
    format_csv_rows,
    make_delivery,
    make_ride,
    write_rows,
)

FIRST_DELIVERY = make_delivery("a.csv", 1100)
OTHER_FILE_DELIVERY = make_delivery("../A b=c.csv", 1050, seed=2)
INVALID_DELIVERY = make_delivery(
    "a.csv", 10, delivered_at=DELIVERED_AT + timedelta(days=1)
)
NEWER_DELIVERY = make_delivery(
    "a.csv", 1200, seed=3, delivered_at=DELIVERED_AT + timedelta(days=2)
)


def read_published_ids(table: PublishedTable) -> list[str]:
    return sorted(row.ride_id for row in table.read().select("ride_id").collect())


def ids(*deliveries: list[dict]) -> list[str]:
    return sorted(row["ride_id"] for rows in deliveries for row in rows)


def test_publishing_is_independent_of_batching_and_arrival_order(table, tmp_path):
    def publish(rides, name):
        return publishing.publish_deliveries(
            table("rides", rides), str(tmp_path / name)
        )

    assert read_published_ids(
        publish(FIRST_DELIVERY + OTHER_FILE_DELIVERY, "steps")
    ) == ids(FIRST_DELIVERY, OTHER_FILE_DELIVERY)
    assert read_published_ids(publish(INVALID_DELIVERY, "steps")) == ids(
        FIRST_DELIVERY, OTHER_FILE_DELIVERY
    )
    in_order = publish(
        FIRST_DELIVERY + OTHER_FILE_DELIVERY + INVALID_DELIVERY + NEWER_DELIVERY,
        "steps",
    )
    assert read_published_ids(in_order) == ids(NEWER_DELIVERY, OTHER_FILE_DELIVERY)

    publish(NEWER_DELIVERY + OTHER_FILE_DELIVERY, "late")
    out_of_order = publish(FIRST_DELIVERY + INVALID_DELIVERY, "late")
    assert_same_rows(
        publishing.delivery_statuses(out_of_order),
        publishing.delivery_statuses(in_order),
    )


def test_processed_deliveries_are_skipped_unless_rechecked_and_changed(table, tmp_path):
    def publish(rides, **options):
        return publishing.publish_deliveries(
            table("rides", rides), str(tmp_path), **options
        )

    publish(FIRST_DELIVERY)
    assert publish(FIRST_DELIVERY[::-1], recheck=True).next_load() == 2
    assert read_published_ids(publish(FIRST_DELIVERY[1:])) == ids(FIRST_DELIVERY)
    assert read_published_ids(publish(FIRST_DELIVERY[1:], recheck=True)) == ids(
        FIRST_DELIVERY[1:]
    )


def test_uncommitted_load_is_not_visible(table, tmp_path, monkeypatch):
    published = publishing.publish_deliveries(
        table("rides", FIRST_DELIVERY), str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PublishedTable, "commit", lambda *_: 1 / 0)
        publishing.publish_deliveries(table("rides", NEWER_DELIVERY), str(tmp_path))
    assert read_published_ids(published) == ids(FIRST_DELIVERY)
    publishing.publish_deliveries(table("rides", NEWER_DELIVERY), str(tmp_path))
    assert read_published_ids(published) == ids(NEWER_DELIVERY)


def test_ingest_folder_loads_csv_files_and_replaces_changed_files_on_rerun(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "table")
    input_dir.mkdir()
    (input_dir / "march 1+2.csv").write_text(
        "\r\n".join(format_csv_rows(FIRST_DELIVERY))
    )
    (input_dir / "april.csv.gz").write_bytes(
        gzip.compress("\n".join(format_csv_rows(OTHER_FILE_DELIVERY)).encode())
    )
    # A synthetic file that fails several validation checks.
    invalid_lines = format_csv_rows(
        [make_ride(), make_ride(start_lat=1.0), make_ride(ended_at="later")]
    )
    (input_dir / "faulty.csv").write_text("\n".join(invalid_lines))

    report = publishing.ingest_folder(spark, str(input_dir), output_dir)
    assert sorted(row[:4] for row in report.collect()) == [
        ("april.csv.gz", "published", 1050, 1050),
        ("faulty.csv", "unreadable", 3, 0),
        ("march 1+2.csv", "published", 1100, 1100),
    ]
    violations = spark.read.parquet(f"{output_dir}/loads/load=1/violations").collect()
    assert {row.check_name for row in violations} == {
        "bad_times",
        "in_range",
        "unique",
        "min_rows",
    }
    quarantined = spark.read.parquet(f"{output_dir}/loads/load=1/quarantine").collect()
    assert list(map(tuple, quarantined)) == [
        ("faulty.csv", 4, "bad_time", invalid_lines[3])
    ]

    (input_dir / "march 1+2.csv").write_text("\n".join(format_csv_rows(NEWER_DELIVERY)))
    publishing.ingest_folder(spark, str(input_dir), output_dir)
    assert read_published_ids(PublishedTable.find(spark, output_dir)) == ids(
        NEWER_DELIVERY, OTHER_FILE_DELIVERY
    )
    assert spark.read.parquet(f"{output_dir}/loads/load=2/trips").count() == len(
        NEWER_DELIVERY
    )


def test_rejected_reload_keeps_existing_rows_and_every_csv_is_validated(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "table")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("\n".join(format_csv_rows(FIRST_DELIVERY)))
    publishing.ingest_folder(spark, str(input_dir), output_dir)

    (input_dir / "a.csv").write_text("\n".join(format_csv_rows(FIRST_DELIVERY[:500])))
    (input_dir / "B.CSV").write_text(
        "\n".join(f"{line},note" for line in format_csv_rows(OTHER_FILE_DELIVERY))
    )
    (input_dir / "empty.csv").touch()
    (input_dir / "readme.txt").write_text("no trips")
    assert sorted(
        row[:4]
        for row in publishing.ingest_folder(spark, str(input_dir), output_dir).collect()
    ) == [
        ("B.CSV", "published", 1050, 1050),
        ("a.csv", "raw_failed", 500, 0),
        ("empty.csv", "missing_columns", 0, 0),
    ]
    assert read_published_ids(PublishedTable.find(spark, output_dir)) == ids(
        FIRST_DELIVERY, OTHER_FILE_DELIVERY
    )
    report = spark.read.parquet(f"{output_dir}/loads/load=2/files").select(
        "file_name", "extra_columns"
    )
    assert dict(report.collect()) == {"B.CSV": "note", "a.csv": "", "empty.csv": ""}


def test_read_skips_superseded_data_files(table, tmp_path):
    publishing.publish_deliveries(
        table("rides", FIRST_DELIVERY + OTHER_FILE_DELIVERY), str(tmp_path)
    )
    input_files = (
        publishing.publish_deliveries(table("rides", NEWER_DELIVERY), str(tmp_path))
        .read()
        .inputFiles()
    )
    assert sum(pq.read_metadata(path).num_rows for path in input_files) == len(
        NEWER_DELIVERY + OTHER_FILE_DELIVERY
    )


def test_recheck_detects_value_shifted_to_adjacent_column(table, tmp_path):
    def publish_and_count(name, station_id):
        overrides = {
            "start_station_name": name,
            "start_station_id": station_id,
            "source_file": "a.csv",
        }
        rides = table(
            "rides",
            FIRST_DELIVERY + [make_ride(f"S{n}", 1.5, **overrides) for n in range(50)],
        )
        return (
            publishing.publish_deliveries(rides, str(tmp_path), recheck=True)
            .read()
            .count()
        )

    assert [publish_and_count(None, "Quay"), publish_and_count("Quay", None)] == [
        1100,
        1150,
    ]


def test_recheck_reads_only_new_and_changed_input_files(spark, tmp_path, monkeypatch):
    def publish():
        rides = inventory.with_input_file(spark.read.parquet(str(tmp_path / "in")))
        return read_published_ids(
            publishing.publish_deliveries(rides, str(tmp_path / "out"), True)
        )

    def count_rows_and_measure(rides, *keys, measure=inventory.measure_deliveries):
        rows_read.append(rides.count())
        return measure(rides, *keys)

    rows_read = []
    monkeypatch.setattr(inventory, "measure_deliveries", count_rows_and_measure)
    write_rows(
        tmp_path / "in/1.parquet", "rides", FIRST_DELIVERY[:1000] + OTHER_FILE_DELIVERY
    )
    write_rows(tmp_path / "in/2.parquet", "rides", FIRST_DELIVERY[1000:])
    assert publish() == publish() == ids(FIRST_DELIVERY, OTHER_FILE_DELIVERY)
    write_rows(tmp_path / "in/2.parquet", "rides", FIRST_DELIVERY[1000:1070])
    assert publish() == ids(FIRST_DELIVERY[:1070], OTHER_FILE_DELIVERY)
    assert rows_read == [2150, 70]


def test_initial_load_skips_change_detection(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inventory, "Lookup", Mock(wraps=inventory.Lookup))
    monkeypatch.setattr(publishing, "Lookup", inventory.Lookup)
    write_rows(
        tmp_path / "in/1.parquet",
        "rides",
        FIRST_DELIVERY + OTHER_FILE_DELIVERY + INVALID_DELIVERY,
    )
    rides = inventory.with_input_file(spark.read.parquet(str(tmp_path / "in")))
    published = publishing.publish_deliveries(
        rides, str(tmp_path / "out"), recheck=True
    )
    assert read_published_ids(published) == ids(FIRST_DELIVERY, OTHER_FILE_DELIVERY)
    assert not inventory.Lookup.called
    assert (
        publishing.publish_deliveries(rides, published.root, recheck=True).next_load()
        == 2
    )


def test_delivery_stats_and_prechecks_share_one_scan(spark, tmp_path, monkeypatch):
    def capture_plan_and_evaluate(summary, evaluate=staging._evaluate):
        plans.append(summary._jdf.queryExecution().optimizedPlan().toString())
        return evaluate(summary)

    # Synthetic bad data: a NaN, a null ride ID, and a null file name with every row duplicated.
    delivery_with_nan = FIRST_DELIVERY + [
        make_ride("lost", end_lat=NAN, source_file="a.csv")
    ]
    rows = (
        delivery_with_nan
        + [make_ride(None)]
        + 2 * make_delivery("c", 600, source_file=None)
    )
    plans = []
    rides = spark.read.parquet(write_rows(tmp_path / "in.parquet", "rides", rows))
    monkeypatch.setattr(staging, "_evaluate", capture_plan_and_evaluate)
    attempts = publishing.publish_deliveries(rides, str(tmp_path / "out")).attempts()

    # The other two scans find and count duplicate IDs.
    assert sum("] parquet" in plan for plan in plans) == 3
    verdicts = dict(attempts.select("source_file", "verdict").collect())
    assert verdicts == {"a.csv": "passed", "odd.csv": "raw_failed", None: "raw_failed"}
    expected_stats = inventory.measure_deliveries(rides)
    assert set(attempts.select(*expected_stats.columns).collect()) == set(
        expected_stats.collect()
    )


def test_exact_median_reads_input_once(spark):
    def count_read(row):
        rows_read.add(1)
        return row

    values = [
        (None, 1.0, True),
        (None, 2.0, True),
        (None, NAN, True),
        (None, 9.0, None),
    ]
    sc = spark.sparkContext
    median_check = validation.MedianCheck("x", 3, 15)
    rows_read = sc.accumulator(0)
    df = (
        sc.parallelize(values, 1)
        .map(count_read)
        .toDF("key string, x double, kept boolean")
    )
    contract = validation.Contract(
        "shape", {"x": "double"}, [median_check], scope="kept"
    )
    violations = validation.violations(df, [contract], ["key"])
    assert [(row.key, row.observed) for row in violations.collect()] == [(None, 1.5)]
    # One scan to precheck the group and one to compute its median.
    assert rows_read.value == 2 * len(values)


@pytest.mark.parametrize(
    "hashes", [[2**63 - 1] * 3 + [2**44, 2**22], [-(2**63)] * 3 + [-1, 5]]
)
def test_content_digest_is_exact_sum_of_hashes(spark, hashes):
    df = spark.createDataFrame([(hash_value,) for hash_value in hashes], "hashed long")
    assert df.agg(content_digest(df.hashed)).first()[0] == sum(hashes)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = format_csv_rows(FIRST_DELIVERY)
    (tmp_path / "a.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    lines_df = csv_files.read_lines(session, str(tmp_path)).select(
        "line_no", "raw_line"
    )
    assert sorted(map(tuple, lines_df.collect())) == list(enumerate(lines, start=1))


def test_load_lines_logs_missing_and_extra_columns(table, tmp_path, caplog):
    header, line = format_csv_rows(
        [make_ride(start_station_name='"Quay, ""North"""', end_lat="NA")]
    )
    lines = csv_lines(
        wide=[header + ",note", line + ",x"], narrow=[header[8:], line[2:]]
    )
    with caplog.at_level("INFO", "spokewise"):
        (trip,) = publishing.load_lines(
            table("csv_lines", lines), str(tmp_path)
        ).collect()
    assert (trip.start_station_name, trip.start_station_id) == ('Quay, "North"', "007")
    assert trip.end_lat is None
    assert "narrow is refused, it lacks: ride_id" in caplog.text
    assert "wide has extra columns: note" in caplog.text
