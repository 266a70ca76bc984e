"""End-to-end tests of the training pipeline and CLI on a directory of synthetic CSV files."""

from __future__ import annotations

import json
import random

import pytest

from emberline.cli import main
from emberline.jobs.end_to_end import run_training_pipeline
from emberline.ml.boosting import Settings
from emberline.plans import load_reference_sql
from emberline.plans.training.queries import trace_files_to_model
from emberline.sources.dataset import Dataset, read_stream
from emberline.sources.deliveries import discover_deliveries
from emberline.sources.table import Table
from emberline.trace import DURATIONS, INVOCATIONS
from tests import made_up
from tests.compare import assert_same_rows, auc, rows, run_sql
from tests.conftest import SimulatedJobFailure

FAST_SETTINGS = Settings(max_trees=1, max_leaves=2)


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> str:
    """Write CSVs with 600 functions active on day 1. Most active on day 9 recur on day 12."""
    input_dir = tmp_path_factory.mktemp("inbox")
    rng = random.Random(2)
    functions_by_day = {1: range(600), 9: range(300), 12: rng.sample(range(300), 280)}
    for day, functions in functions_by_day.items():
        lines = [f"app{n % 9},f{n},{rng.randint(1, 9)},0" for n in functions] + [
            "app,f,bad,0"
        ]
        text = "\n".join(["HashApp,HashFunction,1,2", *lines])
        (input_dir / made_up.csv_name(INVOCATIONS, day)).write_text(text)
    for day in (1, 2):
        text = f"HashApp,Average,percentile_Average_99\napplication,1,{day}0"
        (input_dir / made_up.csv_name(DURATIONS, day)).write_text(text)
    return str(input_dir)


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, inbox, tmp_path, stop_at_commit
):
    def run_pipeline():
        return run_training_pipeline(
            discover_deliveries(spark, inbox),
            Dataset(spark, str(tmp_path)),
            FAST_SETTINGS,
        )

    for _ in range(2):
        stop_at_commit(after=True)
        with pytest.raises(SimulatedJobFailure):
            run_pipeline()
    result_df = run_pipeline()
    assert_same_rows(run_pipeline(), result_df)

    data = Dataset(spark, str(tmp_path))
    series, model = (
        Table(spark, data.path(name)) for name in ("minute_series", "model_trees")
    )
    assert [table.version for table in (data.store.table, series, model)] == [1, 1, 1]
    assert len(series.notes["absent_days"]) == 11
    assert data.store.quarantine().count() == 3
    validation_pdf = result_df.where("split = 'validation'").toPandas()
    assert len(validation_pdf) == 120
    reported_auc = model.notes["report"]["validation_auc"]
    assert reported_auc == pytest.approx(
        auc(validation_pdf.probability, validation_pdf.label)
    )
    assert reported_auc > 0.9


def test_too_few_functions_produce_features_but_no_model(spark, awkward_dir):
    result_df = trace_files_to_model(spark, awkward_dir)
    assert set(rows(result_df, "split", "probability")) == {(None, None)}
    expected = run_sql(load_reference_sql("features_of_files"), awkward_dir)
    assert_same_rows(result_df.drop("split", "probability"), expected)


def test_cli_runs_from_ingestion_to_prediction(spark, inbox, tmp_path, capsys):
    data = Dataset(spark, str(tmp_path))

    def run_cli(*args: str) -> str:
        main([*args, "--data", data.folder])
        return capsys.readouterr().out

    assert INVOCATIONS.table_name(12) in run_cli("ingest", inbox)
    assert "missing" in run_cli("inventory")
    assert "percentile_average_99|     double" in run_cli(
        "schema", DURATIONS.table_name(1)
    )
    assert "app,f,bad,0" in run_cli("quarantine")
    run_cli(
        "query", "latency_outliers", "--day", "2", "--output", data.path("outliers")
    )
    assert rows(spark.read.parquet(data.path("outliers"))) == [
        (2, 1, "applicat", 1, 20)
    ]

    run_cli("combine")
    assert "|        600|       280|" in run_cli("query", "class_balance")
    run_cli("refresh")
    with pytest.raises(SystemExit):
        run_cli("score")
    assert "There is no model" in capsys.readouterr().err

    run_cli("train", "--at-once", "--max-trees", "2")
    run_cli("train", "--recalibrate", data.path("model_trees"))
    report = json.loads(run_cli("notes", "model_trees"))["report"]
    assert report["brier_score"] < report["brier_score_before"]
    assert "will_be_invoked" in run_cli("score")
    request_rows = [
        (1, made_up.START_TIME, made_up.make_request_body()),
        (2, made_up.START_TIME, "{"),
    ]
    requests_df = made_up.make_input_df(
        spark, "score_requests", "request_id received_at body", request_rows
    )
    requests_df.write.parquet(data.path("score_requests"))
    run_cli("predict")
    run_cli("stream", "answers")
    for name in ("answers", "rejects"):
        batch_df, streamed_df = (
            Table(spark, data.path(n)).read() for n in (name, f"live_{name}")
        )
        assert batch_df.count() == 1
        assert_same_rows(streamed_df, batch_df)


def test_maintenance_commands_are_idempotent(spark, tmp_path, capsys):
    data = Dataset(spark, str(tmp_path))
    records = [("f", 2, 5, 1), ("f", 3, 5, 2), (None, 1, 5, 2)]
    columns = "hashfunction invocations global_minute arrival_day"
    series_df = made_up.make_input_df(spark, "minute_series", columns, records)
    series_df.write.parquet(data.path("minute_series"))
    corrections_csv = "HashApp,HashFunction,Average\na,f,1\na,f,2\n,f,3"
    (tmp_path / made_up.csv_name(DURATIONS, 1)).write_text(corrections_csv)

    def run_cli(*args: str) -> None:
        main([*args, "--data", data.folder])

    def read_rows(name: str, *columns: str) -> list[tuple]:
        return rows(Table(spark, data.path(name)).read(), *columns)

    for _ in range(2):
        run_cli("merge")
        run_cli("compact", "minute_totals")
        run_cli("backfill", "1", "2")
        run_cli("correct", data.folder)
        run_cli("sketch")
    assert read_rows("minute_totals", "invocations", "n_late") == [(5, 1)]
    assert read_rows("cutoff_features", "cutoff_day", "total_invocations") == [
        (1, 2),
        (2, 5),
    ]
    assert read_rows("corrected_durations", "average", "n_versions") == [(2, 2)]
    assert read_rows("keyless_durations", "average") == [(3,)]

    with pytest.raises(SystemExit):
        run_cli("compact", "minute_series")
    assert "No job has written" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run_cli("query", "bursty_apps")
    assert "There is no table at" in capsys.readouterr().err
    with pytest.raises(ValueError, match="job's table"):
        read_stream(spark, data.path("minute_totals"), "hashfunction string")
