"""The physical plans have the shape on which the jobs' scaling rests."""

import re

import pytest

from spokewise.operators import staging
from spokewise.plans import scoring
from spokewise.queries import drift, exploration, preparation, quality
from spokewise.queries.inputs import read_calls, read_split


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_and_features_are_one_scan_without_a_shuffle(spark, data_dir, plan_of):
    for query in (preparation.clean_trips, preparation.build_trip_features):
        plan = plan_of(query(spark, data_dir))
        assert plan.count("ReadSchema") == 1 and "Exchange" not in plan
        assert "IsNotNull(end_station_id)" in plan


def test_a_side_of_the_split_is_a_filter_that_reaches_the_scan(
    spark, data_dir, plan_of
):
    plan = plan_of(read_split(spark, data_dir).test)
    assert re.search(r"PushedFilters: .*GreaterThan\(started_at,2025", plan)
    assert "Exchange" not in plan and "Window" not in plan


def test_only_the_needed_columns_are_read(spark, data_dir, plan_of):
    plan = plan_of(quality.duration_percentile_ladder(spark, data_dir))
    assert "ReadSchema: struct<started_at:timestamp_ntz,ended_at:timestamp_ntz>" in plan


def test_all_seventeen_raw_checks_take_two_scans(spark, data_dir, plan_of):
    assert (
        plan_of(quality.raw_contract_report(spark, data_dir)).count("ReadSchema") == 2
    )


def test_lines_are_parsed_once_and_without_python(spark, data_dir, plan_of):
    plan = plan_of(preparation.file_schema_report(spark, data_dir))
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Pandas|InArrow", plan
    )


def test_python_sees_only_the_bodies_that_the_jvm_refuses(spark, data_dir, plan_of):
    plan = plan_of(scoring.requested_trips(read_calls(spark, data_dir)))
    assert plan.count("parseJson") == 2
    (argument,) = re.findall(r"restate_all\((.*)", plan)
    assert re.search(r"CASE WHEN isnull\(document#\d+\) THEN body", argument)


@pytest.fixture
def evaluated(monkeypatch, plan_of):
    """The plans of the summaries that are evaluated on the way to a result."""
    plans, evaluate = [], staging._evaluate

    def recording(summary):
        plans.append(plan_of(summary))
        return evaluate(summary)

    monkeypatch.setattr(staging, "_evaluate", recording)
    return plans


def test_headers_are_found_without_sorting_the_lines(spark, data_dir, evaluated):
    preparation.file_schema_report(spark, data_dir)
    assert evaluated and "Sort" not in "".join(evaluated)


def test_whole_rows_are_shuffled_only_behind_the_filter_of_repeated_ids(
    spark, data_dir, plan_of
):
    for query in (quality.raw_fact_sheet, quality.repeated_ride_ids):
        assert re.search(
            r"Condition : .*Subquery.*xxhash64\(ride_id",
            plan_of(query(spark, data_dir)),
        )


def test_a_sample_shuffles_nothing_but_hashes(spark, data_dir, evaluated, plan_of):
    assert "BroadcastHashJoin" in plan_of(exploration.scatter_sample(spark, data_dir))
    keys = re.findall(
        r"hashpartitioning\((\w+)#\d+L, \d+\)|hashpartitioning", "".join(evaluated)
    )
    assert set(keys) == {"_content", "_first"}


def test_quick_scores_take_far_fewer_jobs_than_exact_ones(spark, data_dir):
    def jobs_of(query) -> int:
        spark.sparkContext.setJobGroup(query.__name__, "")
        query(spark, data_dir).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.__name__))

    assert 2 * jobs_of(drift.approx_drift_scores) < jobs_of(drift.drift_psi)
