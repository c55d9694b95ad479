"""Tests for request validation and scoring, using synthetic valid and malformed bodies."""

import json
import random

import pytest

from spokewise.models.registry import Registry
from spokewise.models.serving import RegistryChampions, StoredChampions
from spokewise.plans import scoring
from spokewise.queries.inputs import read_calls, read_champions
from spokewise.sources import requests
from tests.samples import calls, make_trip_request

GOOD = json.dumps(make_trip_request())
BATCH = requests.BATCH_ENDPOINT


def with_first_field(field: str) -> str:
    return f"{{{field}, {GOOD[1:]}"


@pytest.mark.parametrize(
    "endpoint, verdict, bodies",
    [
        (
            "/predict",
            "accepted",
            [f"\n {GOOD}\t", GOOD.replace('"member"', r'"member"')],
        ),
        (
            "/other",
            "accepted",
            [with_first_field('"start_lat": null'), GOOD.replace("72", "65")],
        ),
        (
            "/predict",
            "accepted",
            [GOOD.replace("40.72", text) for text in ("4072e-2", '"4.07E1"')],
        ),
        (
            "/predict",
            "bad_json",
            [None, "", " ", GOOD[:-1], GOOD + "x", GOOD + GOOD, GOOD + ",1"],
        ),
        (
            "/predict",
            "bad_json",
            [GOOD + "]", GOOD + ",0]", GOOD[:-1] + ",}", GOOD + "//", "[1"],
        ),
        (
            "/predict",
            "bad_json",
            [GOOD.replace("40.72", n) for n in ("NaN", "040.7", "+4", "4.")],
        ),
        ("/predict", "bad_json", [GOOD.replace('"', "'"), GOOD.replace("T08", "\t08")]),
        ("/predict", "bad_trip", ["null", "7", json.dumps(GOOD), f"[{GOOD}]", "{}"]),
        (
            "/predict",
            "bad_trip",
            [GOOD[:-1] + ', "end_lat": null}', with_first_field('"": null')],
        ),
        (BATCH, "accepted", [f'{{"viajes": 1, "viajes": [{GOOD}, {GOOD}]}}']),
        (
            BATCH,
            "bad_shape",
            ["null", "{}", f"[{GOOD}]", '{"viajes": null}', '{"viajes": "[]"}'],
        ),
        (
            BATCH,
            "bad_shape",
            [f'{{"Viajes": [{GOOD}]}}', f'{{"viajes": [{GOOD}], "x": null}}'],
        ),
        (BATCH, "bad_size", ['{"viajes": []}', {"viajes": [None] * 1001}]),
        (BATCH, "bad_trip", [f'{{"viajes": [{GOOD}, null]}}', {"viajes": [GOOD]}]),
    ],
)
def test_validate_calls_returns_expected_verdict(table, endpoint, verdict, bodies):
    validated_df = requests.validate_calls(
        table("predict_calls", calls(bodies, endpoint))
    )
    assert [row.verdict for row in validated_df.collect()] == [verdict] * len(bodies)


def test_value_size_does_not_affect_validation(table):
    long_number = "40.72" + "0" * 1200
    long_key = "k" * 60_000
    nested = "[" * 50_000 + "]" * 50_000
    cases = [
        ("accepted", GOOD.replace("40.72", long_number)),
        (
            "accepted",
            GOOD.replace("40.72", long_number).replace("40.73", f'"{long_number}"'),
        ),
        ("accepted", with_first_field(f'"start_lat": {nested}')),
        ("bad_trip", with_first_field(f'"{long_key}": 1')),
        ("bad_trip", with_first_field(f'"nested": {nested}')),
        ("bad_trip", GOOD.replace("40.72", "9" * 5000)),
        ("bad_json", with_first_field(f'"nested": {nested.replace("[]", "[,]")}')),
        ("bad_json", GOOD.replace("40.72", long_number)[:-1]),
    ]
    calls_df = table("predict_calls", calls([body for _, body in cases]))
    validated = requests.validate_calls(calls_df).collect()
    assert [row.verdict for row in validated] == [verdict for verdict, _ in cases]
    assert validated[1].trips[0].start_lat == validated[1].trips[0].end_lat == 40.72
    assert sorted(
        (row.call_id, *row[2:]) for row in requests.get_field_errors(calls_df).collect()
    ) == [
        (3, long_key, "unknown_field"),
        (4, "nested", "unknown_field"),
        (5, "start_lat", "out_of_range"),
    ]


def test_validation_leaves_session_config_unchanged(spark, table):
    before = spark.conf.getAll
    requests.validate_calls(table("predict_calls", calls([GOOD]))).collect()
    assert (
        spark.conf.getAll == before
        and "spark.sql.variant.allowDuplicateKeys" not in before
    )


def is_strict_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_json_validation_matches_python_parser_on_fuzzed_bodies(table):
    rng, bodies = random.Random(7), []
    tokens = [*"{}[]\",:\\/ \n\t\x0b\x00.-+eE01'#\xa0\ufeff"]
    tokens += ["", "\\u00e9", "\\ud800", "null", "NaN"]
    for _ in range(4000):
        text = rng.choice(
            [GOOD, '{"a":[1,-2.5e3,{"b":null}],"c":"\\n"}', "[0]", "10", "true"]
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randint(0, 1) :]
            )
        bodies.append(text)
    rows = (
        requests.validate_calls(table("predict_calls", calls(bodies)))
        .select("verdict")
        .collect()
    )
    is_json = {
        body: row.verdict != "bad_json" for body, row in zip(bodies, rows, strict=True)
    }
    assert [body for body in bodies if is_json[body] != is_strict_json(body)] == []


def test_field_errors(table):
    cases = [
        ("started_at", '"2025-09-18T08:30:00.25+02:00"', "zoned"),
        ("started_at", '"2025-02-30T08:30:00Z"', "bad_time"),
        ("started_at", '"2025-09-18T08:30:00\\n"', "bad_time"),
        ("started_at", "1758270600", "bad_time"),
        ("start_lat", "null", "missing"),
        ("start_lat", "true", "not_number"),
        ("start_lat", "[40.7]", "not_number"),
        ("start_lat", '" 40.7"', "not_number"),
        ("start_lat", '"Infinity"', "not_number"),
        ("start_lat", "1e999", "out_of_range"),
        ("start_lng", "-1e999", "out_of_range"),
        ("start_lat", '"1e999"', "out_of_range"),
        ("end_lng", "-73.9499999", "out_of_range"),
        ("member_casual", '["member"]', "not_allowed"),
        ("End_Lat", "40.7", "unknown_field"),
    ]
    bodies = [f'{GOOD[:-1]}, "{field}": {value}}}' for field, value, _ in cases]
    errors_df = requests.get_field_errors(table("predict_calls", calls(bodies)))
    expected = [
        (call_id, 0, field, error) for call_id, (field, _, error) in enumerate(cases)
    ]
    assert sorted(map(tuple, errors_df.collect())) == expected


def read_call_ids(spark, path) -> list[int]:
    return sorted({row.call_id for row in spark.read.parquet(str(path)).collect()})


def test_each_call_is_written_to_exactly_one_table(spark, odd_dir, tmp_path):
    calls_df = read_calls(spark, odd_dir)
    scoring.score_calls(
        calls_df, StoredChampions(read_champions(spark, odd_dir)), str(tmp_path)
    )
    call_ids = {
        n: read_call_ids(spark, tmp_path / n)
        for n in ("predictions", "rejected", "unserved")
    }
    assert sorted(sum(call_ids.values(), [])) == sorted(
        row.call_id for row in calls_df.collect()
    )
    assert sorted(call_ids["unserved"]) == [200, 400]
    rejected = (
        spark.read.parquet(str(tmp_path / "rejected")).where("call_id = 6").first()
    )
    assert (rejected.verdict, rejected.body) == ("bad_json", "{")


def test_valid_calls_are_unserved_without_champion(spark, table, tmp_path):
    calls_df = table("predict_calls", calls([GOOD, "{"]))
    registry = Registry(spark, str(tmp_path))
    assert scoring.score_calls(
        calls_df, RegistryChampions(registry), str(tmp_path)
    ).isEmpty()
    assert read_call_ids(spark, tmp_path / "unserved") == [0]
