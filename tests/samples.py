"""Small input tables. All trips, stations, requests and damaged texts are made up for the tests."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokewise.schema import TABLE_SCHEMAS, TRIP_SCHEMA

NAN, INF = float("nan"), float("inf")
MARCH = datetime(2025, 3, 1)
DELIVERED_AT = datetime(2025, 6, 5, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    TABLE_SCHEMAS["model_runs"]["params"]: pa.struct(
        {
            "strategy": pa.string(),
            "alpha": pa.float64(),
            "max_iter": pa.int32(),
            "learning_rate": pa.float64(),
        }
    ),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> str:
    schema = pa.schema(
        {name: _ARROW_TYPES[kind] for name, kind in TABLE_SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Each table as a folder of three files, so that it is read in several partitions."""
    for name, rows in tables.items():
        for part in range(3):
            write_rows(
                folder / f"{name}.parquet" / f"part-{part}.parquet", name, rows[part::3]
            )
    return str(folder)


def make_ride(
    ride_id="R", minutes=10.0, start=datetime(2025, 3, 3, 8), **changes
) -> dict:
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": start,
        "ended_at": start + timedelta(minutes=minutes),
        "start_station_name": "Alder Quay",
        "start_station_id": "007",
        "end_station_name": "Birch Yard",
        "end_station_id": "7",
        "start_lat": 40.72,
        "start_lng": -74.04,
        "end_lat": 40.73,
        "end_lng": -74.03,
        "member_casual": "member",
        "source_file": "odd.csv",
        "delivered_at": DELIVERED_AT,
    } | changes


def make_delivery(
    file: str, size=1200, seed=1, month=MARCH, slowdown=1.0, **changes
) -> list[dict]:
    """Four weeks of trips that pass both contracts. Their minutes grow with distance."""
    rng, rides = random.Random(seed), []
    places = [
        (40.70 + 0.0031 * (n % 7) ** 1.5, -74.06 + 0.0047 * (n // 7)) for n in range(28)
    ]
    for number in range(size):
        origin = 0 if number % 3 == 0 else rng.randrange(28)
        goal = rng.randrange(28)
        bike = rng.choice(["classic_bike", "electric_bike"])
        km = 100 * math.dist(places[origin], places[goal])
        typical = 1.5 + km * (4 if bike == "classic_bike" else 2.5) if km else 20
        start = month + timedelta(
            days=rng.randrange(28), hours=rng.triangular(0, 24, 15)
        )
        details = {
            "rideable_type": bike,
            "member_casual": "member" if rng.random() < 0.7 else "casual",
            "source_file": file,
        }
        for end, station in (("start", origin), ("end", goal)):
            details[f"{end}_station_name"] = f"Dock {station}"
            details[f"{end}_station_id"] = f"0{station}"
            details[f"{end}_lat"], details[f"{end}_lng"] = places[station]
        minutes = slowdown * max(2.0, typical * rng.lognormvariate(0, 0.25))
        rides.append(
            make_ride(f"{file}-{seed}-{number}", minutes, start, **(details | changes))
        )
    return rides


def edge_case_rides() -> list[dict]:
    skipped_hour = datetime(2025, 3, 9, 2, 30)
    later = DELIVERED_AT + timedelta(days=1)
    first = make_delivery("a.csv")
    oddities = [
        *[make_ride(f"null-{name}") | {name: None} for name in TRIP_SCHEMA],
        *[
            make_ride(f"nan-{name}", **{name: NAN})
            for name in TRIP_SCHEMA
            if TRIP_SCHEMA[name] == "double"
        ],
        *[
            make_ride(f"lasts-{m}", m)
            for m in (-5, 0, 0.5, 1, 1.5, 2, 60, 60.001, 1440, 1440.001)
        ],
        *[
            make_ride(f"loop-{m}", m, end_station_name="Alder Quay")
            for m in (-1, 1.5, 2, 25)
        ],
        make_ride("nameless", 1.5, start_station_name=None),
        make_ride("shouted", 1.5, end_station_name="ALDER QUAY"),
        make_ride("", end_station_id="", start_station_id="", member_casual=""),
        make_ride("twin", end_lat=NAN),
        make_ride("twin", end_lat=None),
        make_ride(None, 11),
        make_ride("far", start_lat=0.0, start_lng=-0.0, end_lng=INF),
        make_ride(
            "corner", start_lat=40.60, start_lng=-74.20, end_lat=40.85, end_lng=-73.90
        ),
        make_ride(
            "reversed", start_lat=40.73, start_lng=-74.03, end_lat=40.72, end_lng=-74.04
        ),
        make_ride("clock-change", 45, skipped_hour),
        make_ride("over-clock-change", 120, skipped_hour - timedelta(hours=1)),
        make_ride("ancient", 7, datetime(1969, 12, 31, 23, 59, 59, 999999)),
        make_ride(
            "new-kind",
            9,
            datetime(2025, 5, 20),
            rideable_type="cargo 'é'",
            member_casual="*",
        ),
        make_ride("timeless", source_file="Timeless.csv", started_at=None),
        first[0] | {"source_file": "odd.csv", "member_casual": "Member"},
    ]
    return [
        *first,
        *[row | {"delivered_at": later} for row in first[:50]],
        *make_delivery("b.csv", seed=2, month=datetime(2025, 4, 1)),
        *make_delivery("b.csv", seed=3, month=datetime(2025, 4, 1), delivered_at=later),
        *make_delivery("slow.csv", seed=4, month=datetime(2025, 5, 1), slowdown=4),
        *oddities,
        # A third of the table is one trip, on which the 80/20 cut falls.
        *[make_ride("flood", 6.5, datetime(2025, 5, 3, 9), source_file="flood.csv")]
        * 2400,
    ]


def format_csv_rows(rides: list[dict], columns=tuple(TRIP_SCHEMA)) -> list[str]:
    rows = [
        ["" if row.get(name) is None else str(row[name]) for name in columns]
        for row in rides
    ]
    return [",".join(fields) for fields in [columns, *rows]]


def csv_lines(**texts: list[str]) -> list[dict]:
    return [
        {"file_name": name, "line_no": number, "raw_line": line}
        for name, lines in texts.items()
        for number, line in enumerate(lines, start=len(name))
    ]


def edge_case_csv_lines() -> list[dict]:
    header, line = format_csv_rows([make_ride()])
    odd_values = [
        make_ride(
            start_station_name='"Quay, ""North"""',
            start_station_id='"NA"',
            end_station_id='""',
        ),
        make_ride(
            " padded ",
            end_lat="NaN",
            end_lng="null",
            start_lat="+4.072e1",
            start_lng="-.74E2",
        ),
        make_ride(
            start_station_name='"' + 'long "" ' * 3000 + '"', end_station_name="na"
        ),
        make_ride(started_at="2025-03-09T02:30:00.000001"),
        make_ride(started_at="2025-02-30 08:00:00", ended_at="2025-03-03 24:00:00"),
        make_ride(
            started_at="2025-03-03 08:00:00Z", ended_at="2025-03-03 08:00:00.1234567"
        ),
        make_ride(
            start_lat="40.7d", start_lng=" -74", end_lat="Infinity", end_lng="0x1p3"
        ),
        make_ride(start_station_name='Qu"ay'),
        make_ride(start_station_name='"Quay"x'),
        make_ride(member_casual='"member'),
    ]
    return csv_lines(
        good=[
            *format_csv_rows(make_delivery("good"), ["note", *reversed(TRIP_SCHEMA)]),
            "",
        ],
        slow=format_csv_rows(make_delivery("slow", slowdown=4)),
        short=format_csv_rows(make_delivery("short", 20)),
        values=[
            *format_csv_rows(odd_values),
            "",
            " ",
            header,
            line,
            line,
            line + ",",
            line[:30],
        ],
        renamed=[
            header.replace("ride_id", "Ride_ID"),
            line,
            line.replace("40.72", "north"),
        ],
        doubled=[f'{header},"a,b",ride_id,"a,b"', f"{line},1,other,2"],
        broken_header=['"' + header, line],
        header_only=[header],
        blank_header=["", line],
    )


def make_trip_request(**changes) -> dict:
    return {
        "started_at": "2025-09-18T08:30:00",
        "start_lat": 40.72,
        "start_lng": -74.04,
        "end_lat": 40.73,
        "end_lng": -74.03,
        "member_casual": "member",
        "rideable_type": "classic_bike",
    } | changes


def calls(bodies: list, endpoint="/predict", model="main", first_id=0) -> list[dict]:
    """A body that is not text or None is sent as its JSON."""
    return [
        {
            "call_id": call_id,
            "received_at": DELIVERED_AT,
            "model_name": model,
            "endpoint": endpoint,
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for call_id, body in enumerate(bodies, start=first_id)
    ]


def edge_case_calls() -> list[dict]:
    good = make_trip_request()
    bad = make_trip_request(start_lat=6.24, extra=None, member_casual=7)
    night = make_trip_request(
        started_at="2025-03-09 02:30:00.5", end_lat="40.72", end_lng=-74.04
    )
    far = make_trip_request(
        member_casual="casual", start_lat=40.65, end_lat=40.80, end_lng=-73.95
    )
    singles = [
        good,
        night,
        far,
        bad,
        None,
        "",
        "{",
        [good],
        {},
        make_trip_request(started_at="soon"),
    ]
    lists = [
        [good, night, far, good],
        [],
        [good] * 1000,
        [good] * 1001,
        [good, bad, 7],
        good,
    ]
    batches = [
        *({"viajes": trips} for trips in lists),
        {"viajes": [good], "more": 1},
        good,
    ]
    return [
        *calls(singles),
        *calls(batches, "/predict/batch", first_id=100),
        *calls([good, bad], model="Main", first_id=200),
        *calls([good, far], model="narrow", first_id=300),
        *calls([good], model="unstored", first_id=400),
    ]


def make_log_entry(
    log_id: int, served_at: datetime, minutes: list | None, **changes
) -> dict:
    return {
        "log_id": log_id,
        "served_at": served_at,
        "shipped_at": served_at,
        "process_id": log_id % 3,
        "model_name": "main",
        "model_version": 2,
        "resultado": "ok",
        "n_viajes": len(minutes or [0]),
        "latencia_s": 0.001 * (log_id % 97),
        "predicted_minutes": minutes,
    } | changes


def edge_case_serving_log() -> list[dict]:
    rng = random.Random(5)
    start = datetime(2025, 3, 8, 22)
    usual = [
        make_log_entry(
            n,
            start + timedelta(seconds=45 * n),
            [rng.uniform(1, 130) for _ in range(n % 9)],
        )
        for n in range(500)
    ]
    return [
        *usual,
        *[usual[7]] * 300,
        make_log_entry(
            600, start, [NAN, None, INF, -INF, 5.0, 5.0, -1.0], latencia_s=NAN
        ),
        make_log_entry(
            601, start, None, resultado="error", latencia_s=None, n_viajes=40
        ),
        make_log_entry(
            602, start, [3.0], resultado="OK", model_name="silent", latencia_s=INF
        ),
        make_log_entry(603, start + timedelta(days=2), [], n_viajes=0, model_version=1),
    ]


def edge_case_metric_samples() -> list[dict]:
    rng = random.Random(6)
    start = datetime(2025, 3, 9)
    rows = []
    series = [("predicciones_total", label, 9) for label in ("ok", "error", "other")]
    series += [
        ("duracion_min_bucket", bound, 5) for bound in ("2", "10", "10.0", "1e3", "-1")
    ]
    series += [
        ("duracion_min_bucket", "+Inf", 11),
        ("latencia_segundos_bucket", "+Inf", 1),
    ]
    for instance in ("one", "two"):
        for metric, label, pace in series:
            reading = 100
            for minute in [*range(0, 200, 4), 420, 480]:
                reading = rng.randint(0, pace) + (
                    0 if minute in (60, 136, 420) else reading
                )
                sample = {"instance_name": instance, "metric": metric, "label": label}
                sample |= {
                    "scraped_at": start + timedelta(minutes=minute),
                    "reading": reading,
                }
                rows += [sample] * rng.choice([0, 1, 1, 1, 1, 2])
    return rows


def run(
    version: int, model: str, mae: float | None, group="first", trial=0, **changes
) -> dict:
    return {
        "model_version": version,
        "model_name": model,
        "search_group": group,
        "trial": trial,
        "model_family": "ridge",
        "params": {"alpha": 1.0},
        "mae_min": mae,
        "rmse_min": 9.0,
        "mediana_error_min": 2.0,
        "r2_log": 0.3,
        "corte_temporal": MARCH,
        "n_train": 80,
        "n_test": 20,
        "registered_at": MARCH + timedelta(days=version),
    } | changes


def make_alias_move(
    move_id: int, model: str, alias: str, version: int, moved_at=MARCH
) -> dict:
    names = TABLE_SCHEMAS["alias_moves"]
    return dict(zip(names, (move_id, model, alias, version, moved_at)))


def edge_case_registry() -> dict[str, list[dict]]:
    switch = datetime(2025, 3, 9, 1)
    runs = [
        run(1, "main", 4.0, trial=None),
        run(2, "main", 4.0, trial=3, rmse_min=NAN, r2_log=-INF),
        run(3, "main", 3.95, "second", model_family="", params=None),
        run(4, "main", 3.9, "third", model_family="baseline_mediana"),
        run(5, "main", NAN, "fourth"),
        run(6, "main", 0.1, None, model_family=None),
        run(7, "narrow", 0.0, registered_at=DELIVERED_AT),
        run(8, "narrow", 0.0, ""),
        run(9, "unstored", -1.0),
        run(10, "unmarked", 5.0),
    ]
    moves = [
        make_alias_move(1, "main", "champion", 1, switch - timedelta(hours=2)),
        make_alias_move(2, "main", "champion", 99, switch),
        make_alias_move(3, "main", "champion", 2, switch),
        make_alias_move(9, "main", "champion", 2, switch - timedelta(hours=1)),
        make_alias_move(4, "main", "candidate", 4),
        make_alias_move(5, "narrow", "champion", 7),
        make_alias_move(6, "narrow", "candidate", 8, datetime(2999, 1, 1)),
        make_alias_move(7, "unstored", "champion", 9),
        make_alias_move(8, "gone", "candidate", 98),
        make_alias_move(10, "gone", "shadow", 1),
    ]
    terms = [
        {"model_version": 2, "term_no": 0, "weight": 1.5, "per_km": 0.2},
        {
            "model_version": 2,
            "term_no": 1,
            "weight": 0.7,
            "per_km": 0.0,
            "km_upto": 0.0,
        },
        {
            "model_version": 2,
            "term_no": 2,
            "weight": 0.3,
            "per_km": -0.1,
            "km_above": 2.0,
        },
        {
            "model_version": 2,
            "term_no": 3,
            "weight": 0.1,
            "per_km": 0,
            "hora": 2,
            "dia_semana": 6,
        },
        {
            "model_version": 7,
            "term_no": 0,
            "weight": 2.0,
            "per_km": 0.0,
            "member_casual": "casual",
        },
    ]
    fraction = "fraccion_columnas_con_drift"
    checks = [
        (1, "main", MARCH, fraction, 0.0),
        (2, "main", DELIVERED_AT, fraction, 0.1),
        *[(3, "main", DELIVERED_AT, fraction, 0.3)] * 2,
        (4, "main", DELIVERED_AT + timedelta(days=1), fraction, NAN),
        (5, "narrow", DELIVERED_AT, fraction, 0.5),
        (5, "narrow", DELIVERED_AT, "n_actual", None),
    ]
    return {
        "model_runs": runs,
        "alias_moves": moves,
        "model_terms": terms,
        "drift_log": [dict(zip(TABLE_SCHEMAS["drift_log"], check)) for check in checks],
    }


def edge_case_tables() -> dict[str, list[dict]]:
    return {
        "rides": edge_case_rides(),
        "csv_lines": edge_case_csv_lines(),
        "predict_calls": edge_case_calls(),
        "serving_log": edge_case_serving_log(),
        "metric_samples": edge_case_metric_samples(),
        **edge_case_registry(),
    }


def constant_tables() -> dict[str, list[dict]]:
    """Trips that differ only in their id, and nothing in any other table."""
    return {name: [] for name in TABLE_SCHEMAS} | {
        "rides": [make_ride(f"R{number}") for number in range(40)]
    }
