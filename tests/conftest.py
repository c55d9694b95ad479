import os
from pathlib import Path

import pytest

from spokewise.operators import ranks, reshape, selection, staging
from spokewise.schema import TABLE_SCHEMAS
from spokewise.session import CHECKPOINT_DIR_KEY, build_session
from spokewise.sources.tables import records_to_df
from tests import brute_force, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def odd_trips(odd_dir):
    return brute_force.read_trips(odd_dir)


def shrink_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(ranks, "MAX_CELL_ROWS", 10)
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", 100)
    monkeypatch.setattr(staging, "MAX_SMALL_ROWS", 3)
    monkeypatch.setattr(reshape, "COPIES_PER_CHUNK", 7)


@pytest.fixture
def tiny_limits(monkeypatch):
    shrink_limits(monkeypatch)


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request, monkeypatch):
    if request.param == "tiny limits":
        shrink_limits(monkeypatch)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows, using the named input table's schema."""
    return lambda name, rows: records_to_df(spark, rows, TABLE_SCHEMAS[name])
