"""Tests for reports and approximate results that have no exact SQL equivalent."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from spokewise.plans import exploration, quality
from spokewise.plans.shift_alarm import shift_alarm
from spokewise.queries import exploration as queries
from spokewise.queries import exploration_sql, quality_sql
from spokewise.queries.inputs import read_rides, read_trips
from tests import brute_force, samples
from tests.compare import assert_same_rows, run_sql


def test_quality_report_contains_all_sections(spark, odd_dir, tmp_path):
    metrics = quality.write_quality_report(
        read_rides(spark, odd_dir), str(tmp_path)
    ).collect()
    values = {row[:3]: row[3:] for row in metrics}
    assert len(values) == len(metrics)
    assert {row.section for row in metrics} == {
        section.name for section in quality.REPORT
    }
    assert values["fact_sheet", "", "n_rows"] == (len(samples.edge_case_rides()), None)
    assert values["fact_sheet", "", "first_start"] == (
        None,
        "1969-12-31 23:59:59.999999",
    )
    written_df = spark.read.parquet(str(tmp_path / "cleaning_report"))
    assert_same_rows(written_df, run_sql(quality_sql.CLEANING_REPORT, odd_dir))


def test_exploration_report_contains_all_sections(spark, odd_dir, odd_trips, tmp_path):
    metrics = exploration.write_exploration_report(
        read_trips(spark, odd_dir), str(tmp_path)
    )
    metrics = metrics.toPandas()
    assert set(metrics.section) == {section.name for section in exploration.REPORT}
    hourly = metrics.query("section == 'hourly_profile' and figure == 'viajes'")
    assert hourly.value.sum() == len(odd_trips)
    written_df = spark.read.parquet(str(tmp_path / "correlation_matrix"))
    assert_same_rows(written_df, run_sql(exploration_sql.CORRELATION_MATRIX, odd_dir))


def test_scatter_sample_matches_trip_distribution(spark, data_dir):
    trips = brute_force.read_trips(data_dir).query("distancia_km > 0")
    sample = queries.scatter_sample(spark, data_dir).toPandas()
    assert len(sample) == 5000 and Counter(sample.ride_id) <= Counter(trips.ride_id)
    for column in ("started_at", "duracion_min", "distancia_km"):
        assert (
            brute_force.ks(trips[column].to_numpy(), sample[column].to_numpy()) < 0.03
        )


def test_approx_percentiles_are_within_rank_error(spark, odd_dir, odd_trips):
    groups = odd_trips.groupby(["member_casual", "rideable_type"]).duracion_min
    rows = queries.approx_duration_percentiles(spark, odd_dir).collect()
    assert len(rows) == 7 * len(groups)
    for row in rows:
        minutes = groups.get_group(row[:2])
        assert row.viajes == len(minutes)
        assert brute_force.within_rank_error(
            row.duracion_min, minutes, row.per_mille / 1000, 0.001
        )


@pytest.mark.parametrize("factor", [1.3, 0.7])
def test_alarm_fires_and_stays_active_only_for_sustained_shift(table, factor):
    rng, log = random.Random(3), []
    for hour in range(72):
        scale, size = factor if hour in (30, 31) or hour >= 48 else 1, (
            3 if hour == 49 else 300
        )
        minutes = [scale * rng.uniform(5, 15) for _ in range(size)]
        log += [
            samples.make_log_entry(hour, samples.MARCH + timedelta(hours=hour), minutes)
        ] * 5
    windows = shift_alarm(table("serving_log", log)).orderBy("window_start").collect()
    assert [row.state for row in windows] == [
        *["no_history"] * 23,
        *["usual"] * 28,
        *["alarm"] * 21,
    ]


def test_low_volume_hours_are_pooled_to_detect_shift(table):
    rng, log = random.Random(4), []
    for hour in range(260):
        minutes = [(1.5 if hour >= 200 else 1) * rng.uniform(5, 15) for _ in range(3)]
        log.append(
            samples.make_log_entry(hour, samples.MARCH + timedelta(hours=hour), minutes)
        )
    windows = shift_alarm(table("serving_log", log)).orderBy("window_start").collect()
    assert not any(row.alarm for row in windows[:200])
    assert all(row.alarm for row in windows[213:243])
    # By hour 243, the trailing week has enough shifted data to widen the median's baseline range.
    assert [row.state for row in windows[243:]] == ["warning"] * 17
