"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from slipbook.plans.ledger import read_ledger
from slipbook.scratch import materialize
from slipbook.session import build_session
from tests import made_up


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries a failed task once, to mimic cluster retries."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override the session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("worked"), **made_up.make_example_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def large_ledger(spark):
    """Load a ledger with enough condominiums that a few chronic debtors don't skew model scores."""
    return materialize(read_ledger(spark, sample_dir("sf0.1")))
