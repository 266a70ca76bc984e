"""Ad-hoc SQL on trace store tables, which are named after their source files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from emberline.functions.text import quoted
from emberline.jobs.ingest import report_absent_days
from emberline.operators.cold_starts import SAMPLED_MINUTES
from emberline.sources.deliveries import group_files_by_table
from emberline.sources.store import TraceStore
from emberline.trace import DURATIONS, INVOCATIONS, column_type, parse_minute_column


class UnknownTableError(ValueError):
    """Raised when a query references a table that is not in the store."""


def query_store(spark: SparkSession, store_path: str, sql: str) -> DataFrame:
    """Run a query such as SELECT `720` FROM `invocations_per_function_md.anon.d04`.

    Each table has the normalised, typed columns of its files. Only tables named in the query text
    are registered as temporary views, and the views are dropped afterwards.
    """
    store = TraceStore(spark, store_path)
    temp_views = []
    try:
        for name in group_files_by_table(store.files):
            if quoted(name)[1:-1] in sql.lower():
                store.read_table(name).createTempView(quoted(name))
                temp_views.append(name)
        return spark.sql(sql)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        missing_table = error.getMessageParameters()["relationName"]
        raise UnknownTableError(
            f"No table {missing_table} is stored at {store_path}."
        ) from None
    finally:
        for name in temp_views:
            spark.catalog.dropTempView(name)


def join_demand_with_latency(store: TraceStore) -> DataFrame:
    """Join each daily row's sampled minutes and total calls to its function's max p99 that day."""
    columns_by_table = {
        name: {column for file in files for column in file.columns}
        for name, files in group_files_by_table(store.files).items()
    }
    days = [
        day
        for day in INVOCATIONS.days
        if INVOCATIONS.table_name(day) in columns_by_table
    ]
    report_absent_days(INVOCATIONS, days)

    def build_subquery(table: str, *columns: str, extra_select: str = "") -> str:
        """Build a subquery that fills missing columns with null and is empty for a missing table."""
        select_exprs = (
            (
                quoted(name)
                if name in columns_by_table.get(table, ())
                else f"CAST(NULL AS {column_type(name)}) AS {quoted(name)}"
            )
            for name in columns
        )
        source_clause = (
            f"FROM {quoted(table)}" if table in columns_by_table else "WHERE false"
        )
        return f"(SELECT {', '.join(select_exprs)}{extra_select} {source_clause})"

    def build_day_query(day: int) -> str:
        table = INVOCATIONS.table_name(day)
        join_keys = ("hashapp", "hashfunction")
        minute_cols = [
            n
            for n in sorted(columns_by_table.get(table, ()))
            if n.isdigit() and parse_minute_column(n)
        ]
        counts_sql = ", ".join(["0L", *map(quoted, minute_cols)])
        calls_sql = f", aggregate(array({counts_sql}), 0L, (total, n) -> total + greatest(n, 0L)) AS calls"
        return f"""
            SELECT {day} AS day, hashapp, hashfunction, trigger,
                {", ".join(f"`{minute}` AS minute_{minute}" for minute in SAMPLED_MINUTES)},
                calls, tail_latency
            FROM {build_subquery(table, *join_keys, "trigger", *map(str, SAMPLED_MINUTES), extra_select=calls_sql)}
            LEFT JOIN (
                SELECT hashapp, hashfunction, max(percentile_average_99) AS tail_latency
                FROM {build_subquery(DURATIONS.table_name(day), *join_keys, "percentile_average_99")}
                GROUP BY hashapp, hashfunction
            ) USING (hashapp, hashfunction)"""

    sql = " UNION ALL ".join(map(build_day_query, days or [1]))
    return query_store(store.spark, store.table.path, sql)
