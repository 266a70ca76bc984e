from __future__ import annotations

import os

import pytest

from emberline.session import build_session
from emberline.sources import files
from emberline.sources.table import Table
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a trace dataset with more than 1,000 functions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return the path to a small trace with nulls, ties, duplicates and other edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens a fresh handle to a named test table, as a new job would."""
    return lambda name="table": Table(spark, str(tmp_path / name))


class SimulatedJobFailure(RuntimeError):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that injects a failure into the nth commit from now.

    The commit fails after its rows are written: before it is published by default, or just
    afterwards if `after` is set.
    """
    original_publish = files.publish

    def inject_failure(n: int = 1, after: bool = False) -> None:
        countdown = iter(range(n - 1, -1, -1))

        def failing_publish(*args):
            should_fail = next(countdown, None) == 0
            if after or not should_fail:
                original_publish(*args)
            if should_fail:
                raise SimulatedJobFailure("stopped by the test")

        monkeypatch.setattr(files, "publish", failing_publish)

    return inject_failure
