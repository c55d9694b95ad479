import pytest

from spokewise.models.registry import CHAMPION, Registry
from spokewise.plans import history, promotion
from tests.samples import NAN, make_alias_move, edge_case_registry, run


@pytest.fixture
def registry(spark, table, tmp_path):
    registry = Registry(spark, str(tmp_path))
    rows = edge_case_registry()
    registry.import_history(
        *(table(name, rows[name]) for name in ("model_runs", "alias_moves"))
    )
    return registry


def test_all_promotion_outcomes(table):
    cases = {
        "no_candidate": (None, 4.0, 2),
        "no_metric": (NAN, 4.0, 2),
        "no_champion": (4.0, None, 0),
        "unbeatable": (0.0, 0.0, 1),
        "improved": (49.0, 50.0, 0),
        "below_margin": (3.98, 4.0, 1),
        "tie": (4.0 + 1e-10, 4.0, 1),
        "worse": (4.5, 4.0, 1),
    }
    runs, moves = [], []
    for model, (*mae_values, _) in cases.items():
        for alias, mae in zip(("candidate", "champion"), mae_values):
            if mae is not None:
                runs.append(run(len(runs) + 1, model, mae))
                moves.append(make_alias_move(len(runs), model, alias, len(runs)))
    decisions = promotion.decide_promotions(
        table("model_runs", runs), table("alias_moves", moves)
    ).collect()
    actual = {row.model_name: (row.outcome, row.status) for row in decisions}
    assert actual == {name: (name, status) for name, (*_, status) in cases.items()}


def test_dry_run_has_no_side_effects_and_rerun_does_not_promote(
    spark, registry, tmp_path
):
    assert (
        promotion.promote(registry, "main", dry_run=True).first().outcome == "improved"
    )
    assert (
        registry.resolve("main", CHAMPION) == 2
        and not (tmp_path / "decisions").exists()
    )

    assert promotion.promote(registry, "main").first().champion_after == 4
    assert promotion.promote(registry).where("status = 0").isEmpty()
    assert registry.moves().count() == len(edge_case_registry()["alias_moves"]) + 1
    decisions = spark.read.parquet(str(tmp_path / "decisions")).where(
        "model_name = 'main'"
    )
    assert [row.outcome for row in decisions.orderBy("decided_at").collect()] == [
        "improved",
        "tie",
    ]


def test_mark_candidates_overrides_future_dated_alias_move_and_is_idempotent(registry):
    changed = promotion.mark_candidates(registry).where("changed").collect()
    assert sorted(map(tuple, changed)) == [
        ("narrow", "candidate", 7, 8, True),
        ("unmarked", "candidate", 10, None, True),
    ]
    assert promotion.mark_candidates(registry).where("changed").isEmpty()
    assert sorted(row.move_id for row in registry.moves().collect()) == list(
        range(1, 13)
    )


def test_rollback_skips_deleted_versions_and_accepts_explicit_version(registry):
    assert promotion.roll_back(registry, "main").first() == ("main", 2, 1, True, 1)
    assert promotion.roll_back(registry, "main", version=3).first() == (
        "main",
        1,
        3,
        True,
        3,
    )
    assert registry.moves().count() == len(edge_case_registry()["alias_moves"]) + 2
    with pytest.raises(ValueError, match="no version 7"):
        promotion.roll_back(registry, "main", version=7)


def test_import_history_is_idempotent(registry, table):
    rows = edge_case_registry()
    registry.import_history(
        *(table(name, rows[name]) for name in ("model_runs", "alias_moves"))
    )
    assert registry.runs().count() == len(rows["model_runs"])
    assert registry.moves().count() == len(rows["alias_moves"])


def test_skipped_model_cards_are_reported(spark, registry, tmp_path, caplog):
    history.write_model_cards(registry.runs(), registry.moves(), str(tmp_path))
    skipped = spark.read.parquet(str(tmp_path / "skipped"))
    assert sorted(row.model_name for row in skipped.collect()) == ["gone", "unmarked"]
    assert "gone, unmarked" in caplog.text
