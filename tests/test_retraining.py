from datetime import date, datetime
from unittest.mock import Mock

import pytest

from spokewise.models.registry import Registry
from spokewise.plans import publishing, retraining
from spokewise.sources.tables import KeyedTable
from tests import brute_force, samples

APRIL_DELIVERY = samples.make_delivery(
    "a.csv", slowdown=1.5, delivered_at=datetime(2025, 4, 30, 23, 59)
)
MAY_DELIVERY = samples.make_delivery("short.csv", 30, delivered_at=datetime(2025, 5, 1))
JUNE_DELIVERY = samples.make_delivery(
    "a.csv", seed=2, delivered_at=datetime(2025, 6, 2)
)
JULY_DELIVERY = samples.make_delivery(
    "b.csv", seed=3, slowdown=1.2, delivered_at=datetime(2025, 7, 2)
)


def test_training_and_promotion_gate_run_once_per_month(
    spark, table, tmp_path, monkeypatch
):
    def run_retraining(rides):
        cycles_df = retraining.run_cycles(table("rides", rides), str(tmp_path / "work"))
        return sorted(map(tuple, cycles_df.collect()))

    def mae(train_rides, test_rides):
        data_dirs = (tmp_path / f"{id(rides)}" for rides in (train_rides, test_rides))
        (train, _), (_, test) = (
            brute_force.split_train_test(
                brute_force.read_trips(samples.write_tables(path, rides=rides))
            )
            for path, rides in zip(data_dirs, (train_rides, test_rides))
        )
        predicted = brute_force.Ridge(train).predict(test)
        return pytest.approx(
            brute_force.compute_metrics(test.duracion_min, predicted)["mae_min"]
        )

    def fail_on_cycles_upsert(keyed_table, rows, revision, upsert=KeyedTable.upsert):
        if keyed_table.path.endswith("cycles"):
            raise InterruptedError
        upsert(keyed_table, rows, revision)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_cycles_upsert)
        run_retraining(APRIL_DELIVERY)

    expected = [
        (
            date(2025, 4, 1),
            960,
            240,
            1,
            mae(APRIL_DELIVERY, APRIL_DELIVERY),
            None,
            None,
            "no_champion",
            1,
        ),
        (date(2025, 5, 1), 0, 0, None, None, None, None, "no_new_data", 1),
        (
            date(2025, 6, 1),
            960,
            240,
            2,
            mae(JUNE_DELIVERY, JUNE_DELIVERY),
            mae(APRIL_DELIVERY, APRIL_DELIVERY),
            mae(APRIL_DELIVERY, JUNE_DELIVERY),
        )
        + ("improved", 2),
        (
            date(2025, 7, 1),
            960,
            240,
            3,
            mae(JULY_DELIVERY, JULY_DELIVERY),
            mae(JUNE_DELIVERY, JUNE_DELIVERY),
            mae(JUNE_DELIVERY, JULY_DELIVERY),
        )
        + ("worse", 2),
    ]
    assert (
        run_retraining(JULY_DELIVERY + JUNE_DELIVERY + MAY_DELIVERY + APRIL_DELIVERY)
        == expected
    )
    assert run_retraining(JUNE_DELIVERY + JULY_DELIVERY) == expected
    assert Registry(spark, str(tmp_path / "work/registry")).runs().count() == 3
    decisions = spark.read.parquet(str(tmp_path / "work/registry/decisions")).collect()
    assert [(row.trigger, bool(row.reason)) for row in decisions] == [
        ("new_file", True)
    ] * 3


def test_months_are_validated_together_and_published_in_order(
    spark, table, tmp_path, monkeypatch
):
    def run_retraining(rides):
        return retraining.run_cycles(table("rides", rides), str(tmp_path))

    def fake_run_cycle(published, month, *_):
        cycle_calls.append(
            (
                month.month,
                sorted(row.raw_rows for row in published.attempts().collect()),
            )
        )
        if len(cycle_calls) == 2:
            raise InterruptedError
        return {}

    # Inject synthetic faults: a delivery with every row duplicated and a trip with a null ID.
    rides = (
        APRIL_DELIVERY
        + MAY_DELIVERY
        + MAY_DELIVERY
        + [MAY_DELIVERY[0] | {"ride_id": None}]
    )
    cycle_calls = []
    monkeypatch.setattr(publishing, "violations", Mock(wraps=publishing.violations))
    monkeypatch.setattr(retraining, "_run_cycle", fake_run_cycle)
    with pytest.raises(InterruptedError):
        run_retraining(rides)
    assert run_retraining([]).count() == 1
    assert run_retraining(rides).count() == 2
    assert cycle_calls == [(4, [1200]), (5, [61, 1200]), (5, [61, 1200])]
    assert publishing.violations.call_count == 1
    april_violations, may_violations = (
        spark.read.parquet(f"{tmp_path}/published/loads/load={n}/violations")
        for n in (1, 2)
    )
    assert april_violations.isEmpty()
    assert {row.check_name for row in may_violations.collect()} == {
        "min_rows",
        "not_null",
        "unique",
    }
