"""Load, analyse and predict from serverless-function traces."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.jobs import day_sql, end_to_end, features, ingest, serving, training
from emberline.jobs import series as series_jobs
from emberline.ml.boosting import Settings
from emberline.operators import file_reports
from emberline.operators.features import feature_matrix
from emberline.operators.sketches import active_functions_by_range
from emberline.plans import all_queries
from emberline.session import build_session
from emberline.sources.dataset import Dataset
from emberline.sources.deliveries import discover_deliveries
from emberline.sources.table import Table
from emberline.streaming import requests, series, trace
from emberline.trace import TRACE_DAYS

Arguments = argparse.Namespace


def _output_table(data: Dataset, name: str) -> Table:
    table = Table(data.spark, data.path(name))
    table.require_own_folder()
    return table


def _require_table(data: Dataset, name: str) -> Table:
    table = data.store.table if name == "store" else Table(data.spark, data.path(name))
    if not table.exists:
        raise FileNotFoundError(f"No job has written a table at {table.path}.")
    return table


def _build_settings(args: Arguments) -> Settings:
    sizes = {"max_depth": args.max_depth, "max_trees": args.max_trees}
    return Settings(args.learning_rate, args.max_leaves, **sizes)


def _ingest(data: Dataset, args: Arguments) -> DataFrame:
    """Load a folder of CSV files into the store."""
    return ingest.ingest_folder(
        data.spark, args.csv_folder, data.store.table.path, args.replace
    )


def _correct(data: Dataset, args: Arguments) -> DataFrame:
    """Merge a folder's duration files by key into corrected_durations, newest line first."""
    tables = _output_table(data, "corrected_durations"), _output_table(
        data, "keyless_durations"
    )
    return ingest.upsert_durations(
        discover_deliveries(data.spark, args.csv_folder), *tables
    )


def _inventory(data: Dataset, args: Arguments) -> DataFrame:
    """List the stored tables, and the days that are missing or empty."""
    return file_reports.table_inventory(data.store.rows(), data.store.files).orderBy(
        "table_name"
    )


def _schema(data: Dataset, args: Arguments) -> DataFrame:
    """List the columns of a stored table with their types."""
    files = [file for file in data.store.files if file.table_name == args.table_name]
    rows = data.store.rows().where(
        F.col("file_id").isin([file.file_id for file in files])
    )
    by_minute = F.col("column_name").try_cast("int")
    return file_reports.table_schemas(rows, files).orderBy(by_minute, "column_name")


def _quarantine(data: Dataset, args: Arguments) -> DataFrame:
    """Show the lines that could not be loaded."""
    return data.store.quarantine()


def _sql(data: Dataset, args: Arguments) -> DataFrame:
    """Answer an SQL query on the store's tables, each named in backticks as its files are."""
    return day_sql.query_store(data.spark, data.store.table.path, args.statement)


def _combine(data: Dataset, args: Arguments) -> None:
    """Turn the day rows into the sparse table minute_series."""
    output = _output_table(data, "minute_series")
    if data.store.table.exists:
        series_jobs.combine_store(data.store, output, args.last_day)
    else:
        series_jobs.combine_series(data.invocations(), output, args.last_day)


def _refresh(data: Dataset, args: Arguments) -> None:
    """Fold the new and changed days of minute_series into the table function_totals."""
    features.refresh_totals(
        data.series(), _output_table(data, "function_totals"), data.series_stamps()
    )


def _merge(data: Dataset, args: Arguments) -> None:
    """Fold the new and changed days of minute_series, late rows too, into minute_totals."""
    totals = _output_table(data, "minute_totals")
    series_jobs.merge_daily_batches(data.series(), totals, data.series_stamps())


def _propagate(data: Dataset, args: Arguments) -> DataFrame:
    """Let a folder's files replace their days in the store, minute_series and features."""
    return end_to_end.run_feature_pipeline(
        discover_deliveries(data.spark, args.csv_folder), data
    )


def _age(data: Dataset, args: Arguments) -> None:
    """Roll the old days of the table series_spans, a copy of minute_series, up to hours."""
    spans = _output_table(data, "series_spans")
    if args.reload or not spans.exists:
        series_jobs.store_spans(data.series(), spans)
    series_jobs.roll_up_old_days(spans, args.last_day)


def _backfill(data: Dataset, args: Arguments) -> DataFrame:
    """Rebuild the features as they stood on some days, in the table cutoff_features."""
    return features.backfill_features(
        data.series(), args.days, _output_table(data, "cutoff_features")
    )


def _sketch(data: Dataset, args: Arguments) -> DataFrame:
    """Update the table function_sketches, and estimate the functions in each range of days."""
    sketches = _output_table(data, "function_sketches")
    daily = series_jobs.refresh_function_sketches(data.series(), sketches)
    return active_functions_by_range(daily).orderBy("first_day", "last_day")


def _train(data: Dataset, args: Arguments) -> None:
    """Train on minute_series and save the model as model_trees."""
    matrix = feature_matrix(data.series())
    path = _output_table(data, "model_trees").path
    if args.continue_from:
        training.continue_training(
            matrix, args.continue_from, path, _build_settings(args)
        )
    elif args.recalibrate:
        training.recalibrate(matrix, args.recalibrate, path)
    elif args.tune:
        training.tune(
            matrix,
            path,
            _output_table(data, "tuning_predictions"),
            settings=_build_settings(args),
        )
    elif args.publish:
        training.publish_model(matrix, path, _build_settings(args))
    elif args.at_once:
        training.train_at_once(matrix, path, _build_settings(args))
    else:
        training.train_in_chunks(matrix, path, _build_settings(args))


def _run(data: Dataset, args: Arguments) -> DataFrame:
    """Ingest, combine and train, skipping whatever an earlier run has finished."""
    delivered = discover_deliveries(data.spark, args.csv_folder)
    return end_to_end.run_training_pipeline(delivered, data, _build_settings(args))


def _predict(data: Dataset, args: Arguments) -> DataFrame:
    """Answer score_requests with the saved model, into the tables answers and rejects."""
    tables = _output_table(data, "answers"), _output_table(data, "rejects")
    return serving.answer_requests(data.requests(), data.path("model_trees"), *tables)


def _score(data: Dataset, args: Arguments) -> DataFrame:
    """Score every function with the saved model, into the table scores."""
    matrix = feature_matrix(data.series())
    return serving.score_functions(
        matrix, data.path("model_trees"), _output_table(data, "scores")
    )


def _notes(data: Dataset, args: Arguments) -> None:
    """Print what a job noted with its table, such as the settings and metrics of model_trees."""
    print(json.dumps(_require_table(data, args.table_name).notes, indent=2))


def _compact(data: Dataset, args: Arguments) -> None:
    """Rewrite a table, or the store, in few files. Stop whatever writes to it first."""
    _require_table(data, args.table_name).compact()


def _query(data: Dataset, args: Arguments) -> DataFrame:
    """Run a ready-made query."""
    query = all_queries()[args.name]
    if args.day is None:
        return query(data.spark, data.folder)
    if "day" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} does not take a day.")
    return query(data.spark, data.folder, day=args.day)


# Each stream's job, and what that takes before its output table.
_STREAMS = {
    "latency_outliers": (trace.track_latency_outliers, ["daily_durations"]),
    "cold_start_feed": (
        trace.pair_demand_with_latency,
        ["daily_invocations", "daily_durations"],
    ),
    "features": (series.maintain_features, ["minute_series"]),
    "hourly_demand": (series.maintain_hourly_demand, ["minute_series"]),
    "warm_sessions": (series.maintain_warm_sessions, ["minute_series"]),
    "answers": (requests.answer_requests, ["score_requests", "model_trees"]),
    "latest_predictions": (
        requests.maintain_latest_predictions,
        ["score_requests", "model_trees"],
    ),
    "request_health": (requests.monitor_health, ["score_requests"]),
}


def _stream(data: Dataset, args: Arguments) -> None:
    """Keep the table live_NAME, or the store, current as files land in the input tables."""
    if args.name == "store":
        query = trace.ingest_lines(data, data.store, args.every)
    elif args.name == "series":
        days = data.stream("daily_invocations")
        query = trace.append_to_series(days, data.path("live_series"), args.every)
    else:
        start, names = _STREAMS[args.name]
        inputs = [data.path(n) if n == "model_trees" else data.stream(n) for n in names]
        outputs = [args.name, "rejects"] if args.name == "answers" else [args.name]
        query = start(
            *inputs,
            *(_output_table(data, f"live_{n}") for n in outputs),
            every=args.every,
        )
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="emberline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, shows_rows: bool = True, **options
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        sub = commands.add_parser(name, help=summary, description=summary, **options)
        sub.set_defaults(run=run)
        sub.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        if shows_rows:
            sub.add_argument(
                "--show", type=int, default=50, metavar="N", help="rows to print"
            )
            sub.add_argument(
                "--output", help="write all rows to this new Parquet folder instead"
            )
        return sub

    load = command(_ingest)
    run = command(_run)
    train = command(_train, shows_rows=False)
    for sub in (load, run, command(_correct), command(_propagate)):
        sub.add_argument("csv_folder")
    load.add_argument(
        "--replace", action="store_true", help="let a redelivery replace its day"
    )
    for sub in (run, train):
        sub.add_argument("--learning-rate", type=float, default=Settings.learning_rate)
        sub.add_argument("--max-leaves", type=int, default=Settings.max_leaves)
        sub.add_argument("--max-depth", type=int, default=Settings.max_depth)
        sub.add_argument(
            "--max-trees", type=int, default=Settings.max_trees, help="per chunk"
        )
    how = train.add_mutually_exclusive_group()
    how.add_argument(
        "--at-once", action="store_true", help="use all rows together, not chunks"
    )
    how.add_argument(
        "--continue-from", metavar="MODEL", help="add trees to this stored model"
    )
    how.add_argument(
        "--recalibrate", metavar="MODEL", help="only rescale this stored model"
    )
    how.add_argument(
        "--publish", action="store_true", help="use every function, no hold-out"
    )
    how.add_argument(
        "--tune", action="store_true", help="keep the best of four rates and sizes"
    )

    command(_sql).add_argument("statement")
    command(_combine, shows_rows=False).add_argument(
        "--last-day", type=int, default=TRACE_DAYS
    )
    age = command(_age, shows_rows=False)
    age.add_argument("last_day", type=int, help="the last day to roll up")
    age.add_argument(
        "--reload", action="store_true", help="first copy minute_series again"
    )
    for job in (_refresh, _merge):
        command(job, shows_rows=False)
    for job in (_predict, _score, _sketch, _inventory, _quarantine):
        command(job)
    command(_backfill).add_argument("days", type=int, nargs="+", metavar="CUTOFF_DAY")
    command(_schema).add_argument("table_name")
    for job in (_notes, _compact):
        command(job, shows_rows=False).add_argument("table_name")

    stream = command(_stream, shows_rows=False)
    stream.add_argument("name", choices=["store", "series", *_STREAMS])
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as "1 minute"'
    )

    queries = all_queries()
    listing = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    query = command(
        _query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--day", type=int, help="answer for this day only")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        rows = args.run(Dataset(spark, args.data), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"emberline: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1,
            f"emberline: There is no table at {error.getMessageParameters()['path']}.\n",
        )
    if rows is not None and args.output:
        rows.write.parquet(args.output)
    elif rows is not None:
        rows.show(args.show, truncate=66)
