"""Tests that reports with a fixed set of rows still return those rows for empty input."""

from __future__ import annotations

import json

import pytest

from emberline.plans import all_queries
from emberline.sources.dataset import SCHEMAS
from emberline.trace import MEMORY
from tests import made_up
from tests.compare import rows

QUERIES = all_queries()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a dataset that is empty except for a 70-tree model and one memory reading."""
    tables = {name: [] for name in SCHEMAS} | {
        "model_trees": made_up.make_edge_case_tables()["model_trees"],
        "daily_memory": [{"day": 1, "hashapp": "012e4"}],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize(
    ("name", "n_rows", "figures"),
    [
        ("approx_active_functions", 105, (0,)),
        ("class_balance", 1, (0, 0, None, 0)),
        ("classification_report", 5, (0, 0, 0, 0)),
        ("early_stopping", 0, ()),
        ("feature_rank_correlations", 45, (None,)),
        ("fleet_minute_demand", 20160, (0, 0, 0, 0)),
        ("forecast_call_volume", 0, ()),
        ("keep_alive_tradeoff", 5, (0, None, 0, 0)),
        ("model_roc_auc", 10, (None, 0, 0)),
        ("owner_usage_rollup", 0, ()),
        ("permutation_importance", 0, ()),
        ("series_stats", 15, (0, 0, 0, 0, 0)),
        ("threshold_sweep", 101, (0,) * 7),
        ("validation_curve", 3, (None,)),
    ],
)
def test_queries_return_expected_rows_for_empty_input(
    spark, empty_dir, name, n_rows, figures
):
    actual = rows(QUERIES[name](spark, empty_dir))
    assert [row[-len(figures) :] for row in actual] == [figures] * n_rows


def test_table_previews_return_available_rows_and_preserve_nulls(
    spark, empty_dir, awkward_dir
):
    ((table_name, row_number, row_json),) = rows(
        QUERIES["table_previews"](spark, empty_dir)
    )
    assert (table_name, row_number) == ("daily_memory", 1)
    assert json.loads(row_json) == dict.fromkeys(MEMORY.columns) | {
        "day": 1,
        "hashapp": "012e4",
    }

    previews = [
        json.loads(row[2])
        for row in rows(QUERIES["table_previews"](spark, awkward_dir))
    ]
    assert [len(row) for row in previews] == [15] * 5 + [1445] * 5 + [13] * 5
    assert {row["day"] for row in previews} == {1}
