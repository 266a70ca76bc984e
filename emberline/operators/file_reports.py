"""Reports on delivered files: control totals, inventories, schemas and changes between deliveries.

`parsed` is the output of `parse_lines`, or the rows of a trace store. Results have one row per
file, table or column, so broadcast sizes are bounded by the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.numbers import parse_bigint, parse_double
from emberline.functions.shapes import prevent_inlining
from emberline.functions.text import parse_csv_fields
from emberline.session import create_local_dataframe
from emberline.sources.deliveries import TraceFile, group_files_by_table
from emberline.sources.lines import named_column, with_layouts
from emberline.trace import (
    DECLARED_COLUMNS,
    EXPECTED_TABLES,
    MINUTES_PER_DAY,
    column_type,
    parse_minute_column,
)


def file_totals(parsed: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """Compute control totals per file, including empty files, for reconciliation with the source.

    `n_values` counts the non-null fields loaded, and `number_sum` sums the numeric ones.
    """
    header_names = {name for file in files for name in file.named_positions}
    names = sorted(header_names.union(DECLARED_COLUMNS))
    numeric_cols = [name for name in names if column_type(name) != "string"]

    def sum_array(values: Column) -> Column:
        total = F.aggregate(F.array_compact(values), F.lit(0.0), lambda acc, x: acc + x)
        return F.coalesce(total, F.lit(0.0))

    number_sum = sum_array(F.array(*map(named_column, numeric_cols))) + sum_array(
        F.col("counts.calls")
    )
    n_values = " + ".join(
        [
            *(f"int(`{name}` IS NOT NULL)" for name in DECLARED_COLUMNS),
            "nvl(array_size(array_compact(map_values(extras))), 0)",
            f"nvl({MINUTES_PER_DAY} - array_size(filter(counts.calls, n -> n IS NULL)), 0)",
        ]
    )
    totals = (
        parsed.withColumns({"n_values": F.expr(n_values), "number_sum": number_sum})
        .groupBy("file_id")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("n_rows"),
            F.count("reason").alias("n_rejected"),
            F.sum("n_values").alias("n_values"),
            F.sum("number_sum").alias("number_sum"),
        )
    )
    file_rows = ((file.file_id, file.table_name) for file in files)
    names = create_local_dataframe(
        parsed.sparkSession, file_rows, "file_id bigint, table_name string"
    )
    return names.join(F.broadcast(totals), "file_id", "left").fillna(0)


def table_totals(parsed: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """Aggregate `file_totals` by table."""
    sums = (
        F.sum(name).alias(name)
        for name in ("n_rows", "n_rejected", "n_values", "number_sum")
    )
    grouped_totals = file_totals(parsed, files).groupBy("table_name")
    return grouped_totals.agg(F.count("*").alias("n_files"), *sums)


def table_inventory(parsed: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """List every delivered or expected table with its status: loaded, empty or missing."""
    inventory_rows = []
    for name, table_files in (
        dict.fromkeys(EXPECTED_TABLES, ()) | group_files_by_table(files)
    ).items():
        family, day = EXPECTED_TABLES.get(name, (None, None))
        n_columns = (
            len({column for file in table_files for column in file.columns})
            if table_files
            else None
        )
        inventory_rows.append((name, family and family.name, day, n_columns))

    row_counts = table_totals(parsed, files).select("table_name", "n_rows")
    status = F.when(F.col("n_rows") > 0, "loaded").when(F.col("n_rows") == 0, "empty")
    schema = "table_name string, family string, day int, n_columns int"
    return (
        create_local_dataframe(parsed.sparkSession, inventory_rows, schema)
        .join(F.broadcast(row_counts), "table_name", "left")
        .withColumn("status", status.otherwise("missing"))
        .select("table_name", "family", "day", "status", "n_columns", "n_rows")
    )


def infer_schemas(lines: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file."""
    types = ("empty", "bigint", "double", "string")
    text = F.col("text")
    type_index = (
        F.when(parse_bigint(text).isNotNull(), types.index("bigint"))
        .when(parse_double(text).isNotNull(), types.index("double"))
        .otherwise(types.index("string"))
    )
    observed_types = (
        with_layouts(lines, files)
        .select(
            "file_id",
            "width",
            prevent_inlining(parse_csv_fields(F.col("line_text"))).alias("fields"),
        )
        .where(F.size("fields") <= F.col("width"))
        .select("file_id", F.posexplode("fields").alias("index", "text"))
        .where(text != "")
        .groupBy("file_id", (F.col("index") + 1).alias("position"))
        .agg(F.max(type_index).alias("type"), F.count("*").alias("n_values"))
    )
    headers = create_local_dataframe(
        lines.sparkSession,
        ((file.file_id, file.columns) for file in files),
        "file_id bigint, names array<string>",
    )
    return (
        headers.select("file_id", F.posexplode("names").alias("index", "column_name"))
        .withColumn("position", F.col("index") + 1)
        .join(observed_types, ["file_id", "position"], "left")
        .fillna(0)
        .withColumn("inferred_type", F.lit(list(types))[F.col("type")])
        .select("file_id", "position", "column_name", "inferred_type", "n_values")
    )


def table_schemas(parsed: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """List each table's columns with their declared types and non-null counts over loaded rows."""
    # Nulls are rare, so count them and subtract from the row count, stored under the "" key.
    declared_nulls_sql = ", ".join(
        f"IF(`{name}` IS NULL, '{name}', NULL)" for name in DECLARED_COLUMNS
    )
    null_fields = F.expr(
        f"""concat(
        array_compact(array('', {declared_nulls_sql})),
        map_keys(map_filter(extras, (name, text) -> text IS NULL)),
        nvl(CAST(filter(counts, cell -> cell.calls IS NULL).minute AS array<string>), array()))"""
    )
    null_counts = (
        parsed.where(F.col("reason").isNull())
        .select("file_id", F.explode(null_fields).alias("field"))
        .groupBy("file_id", "field")
        .count()
        .groupBy("file_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("field", "count"))).alias(
                "nulls"
            )
        )
    )

    def describe_columns(file: TraceFile) -> list[tuple]:
        fields = (
            n if n in file.named_positions else parse_minute_column(n)
            for n in file.columns
        )
        return [
            (name, column_type(name), str(field))
            for name, field in zip(file.columns, fields)
        ]

    headers = create_local_dataframe(
        parsed.sparkSession,
        ((file.file_id, file.table_name, describe_columns(file)) for file in files),
        "file_id bigint, table_name string,"
        " columns array<struct<column_name: string, column_type: string, field: string>>",
    )
    return (
        headers.join(F.broadcast(null_counts), "file_id", "left")
        .select("table_name", "nulls", F.inline("columns"))
        .groupBy("table_name", "column_name", "column_type")
        .agg(F.expr("sum(nvl(nulls[''], 0) - nvl(nulls[field], 0))").alias("n_values"))
    )


def redelivery_changes(parsed: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """Count the added, withdrawn, corrected and unchanged keys in each redelivery.

    The key is (app, function), and either part may be null. A key is corrected if its row count or
    any value in a declared or passthrough column differs from the previous delivery.
    """
    spark = parsed.sparkSession
    delivery_pairs = [
        (new.table_name, new.file_id, old.file_id)
        for table_files in group_files_by_table(files).values()
        for old, new in pairwise(table_files)
    ]
    lookup_rows = [
        (file_id, new, file_id == new)
        for _, new, old in delivery_pairs
        for file_id in (old, new)
    ]
    redelivery_lookup = create_local_dataframe(
        spark, lookup_rows, "file_id bigint, redelivery bigint, is_new boolean"
    )
    old, new = F.col("old"), F.col("new")
    extras = F.sort_array(
        F.map_entries(F.map_filter("extras", lambda _, text: text.isNotNull()))
    )
    changes = (
        parsed.where(F.col("reason").isNull())
        .join(F.broadcast(redelivery_lookup), "file_id")
        .groupBy("redelivery", *DECLARED_COLUMNS, "counts", extras)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .groupBy("redelivery", "hashapp", "hashfunction")
        .agg(
            F.bool_or(old > 0).alias("was_there"),
            F.bool_or(new > 0).alias("is_there"),
            F.bool_and(old == new).alias("is_same"),
        )
        .groupBy(F.col("redelivery").alias("file_id"))
        .agg(
            F.count_if(~F.col("was_there")).alias("n_added"),
            F.count_if(~F.col("is_there")).alias("n_withdrawn"),
            F.count_if(F.expr("was_there AND is_there AND NOT is_same")).alias(
                "n_corrected"
            ),
            F.count_if("is_same").alias("n_unchanged"),
        )
    )
    redeliveries = create_local_dataframe(
        spark,
        delivery_pairs,
        "table_name string, file_id bigint, previous_file_id bigint",
    )
    return redeliveries.join(F.broadcast(changes), "file_id", "left").fillna(0)
