import re

import pytest

from spokewise.llm import queries, queries_sql, runtime
from tests.llm.corpus import sort_rows, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION,
            id="contamination",
        ),
        pytest.param(
            queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP, id="archives"
        ),
        pytest.param(
            queries.exact_duplicates, queries_sql.EXACT_DUPLICATES, id="copies"
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    actual = query(spark, data_dir)
    expected = run_sql(statement, data_dir)
    assert actual.columns == expected.columns
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.secret_findings]
)
def test_native_plans_have_no_python_udfs_or_cross_joins(
    spark, data_dir, capsys, monkeypatch, query
):
    def explain_and_stage(df, original_stage=runtime.stage):
        df.explain()
        return original_stage(df)

    monkeypatch.setattr(runtime, "stage", explain_and_stage)
    query(spark, data_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
