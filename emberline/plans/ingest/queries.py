"""Queries that ingest and inspect the files in `trace_files` and `trace_lines`."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import day_sql, end_to_end, ingest
from emberline.operators import file_reports
from emberline.plans import scratch_table
from emberline.session import create_local_dataframe, new_folder
from emberline.sources.dataset import Dataset
from emberline.sources.lines import parse_deliveries
from emberline.sources.store import TraceStore
from emberline.trace import FUNCTION_DAY_KEY, MEMORY


def ingest_trace_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files into a trace store and return control totals for each table."""
    store = TraceStore(spark, new_folder(spark, "store"))
    ingest.ingest(Dataset(spark, data_dir).deliveries(), store)
    return file_reports.table_totals(store.rows(), store.files)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered tables with their sizes, and report missing or empty days."""
    deliveries = Dataset(spark, data_dir).deliveries()
    return file_reports.table_inventory(parse_deliveries(deliveries), deliveries.files)


def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's columns with their declared types and non-null counts."""
    deliveries = Dataset(spark, data_dir).deliveries()
    return file_reports.table_schemas(parse_deliveries(deliveries), deliveries.files)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its data to detect columns with malformed values."""
    deliveries = Dataset(spark, data_dir).deliveries()
    return file_reports.infer_schemas(
        deliveries.lines(deliveries.files), deliveries.files
    )


def quarantine_trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that cannot be loaded and return the rejection reason for each."""
    deliveries = Dataset(spark, data_dir).deliveries()
    return ingest.quarantine_lines(deliveries, scratch_table(spark, "quarantine")).drop(
        "line_text"
    )


def union_memory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all memory files into one typed table, aligning their different headers."""
    columns = (
        "hashowner",
        "hashapp",
        "samplecount",
        "averageallocatedmb",
        "averageallocatedmb_pct100",
        "host_note",
    )
    deliveries = Dataset(spark, data_dir).deliveries().of_expected_days()
    return ingest.read_family(deliveries, MEMORY, columns)


def reload_redelivered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial deliveries, overwrite redelivered days and summarise the final tables."""
    deliveries = Dataset(spark, data_dir).deliveries()
    store = TraceStore(spark, new_folder(spark, "store"))
    ingest.reload_days(deliveries.first_of_each_table(), store)
    ingest.reload_days(deliveries, store)

    replaced_counts = Counter(store.replaced.values()).items()
    replaced_df = create_local_dataframe(
        spark, replaced_counts, "table_name string, n_replaced bigint"
    )
    return (
        file_reports.file_totals(store.rows(), store.files)
        .join(replaced_df, "table_name", "left")
        .fillna(0)
        .select("table_name", "file_id", "n_replaced", "n_rows", "number_sum")
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, deletes and updates in each redelivered file without applying them."""
    redeliveries = Dataset(spark, data_dir).deliveries().of_redelivered_tables()
    return file_reports.redelivery_changes(
        parse_deliveries(redeliveries), redeliveries.files
    )


def upsert_duration_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial duration files, then upsert corrected and late-arriving records by key."""
    deliveries = Dataset(spark, data_dir).deliveries().of_expected_days()
    tables = scratch_table(spark, "durations"), scratch_table(spark, "keyless")
    ingest.upsert_durations(deliveries.first_of_each_table(), *tables)
    return ingest.upsert_durations(deliveries, *tables).select(
        *FUNCTION_DAY_KEY,
        "average",
        "count",
        "percentile_average_99",
        "file_id",
        "n_versions",
    )


def propagate_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily tables, series and features from initial deliveries, then apply redeliveries."""
    deliveries = Dataset(spark, data_dir).deliveries()
    output = Dataset(spark, new_folder(spark, "redeliveries"))
    end_to_end.run_feature_pipeline(deliveries.first_of_each_table(), output)
    return end_to_end.run_feature_pipeline(deliveries, output)


def sql_on_day_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files, then join demand with tail latency using SQL on the named tables."""
    store = TraceStore(spark, new_folder(spark, "store"))
    ingest.ingest(Dataset(spark, data_dir).deliveries(), store)
    return day_sql.join_demand_with_latency(store)
