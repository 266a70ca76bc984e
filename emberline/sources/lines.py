"""Single-scan parsing and validation of CSV files with different headers.

Each file's header is converted to a layout of column positions. The layouts are broadcast-joined
to the lines, so a file's lines need not be colocated for parsing, however large the file is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.numbers import parse_bigint, parse_double
from emberline.functions.shapes import prevent_inlining
from emberline.functions.text import quoted
from emberline.operators.minutes import dense_counts
from emberline.session import create_local_dataframe
from emberline.sources.deliveries import Deliveries, TraceFile
from emberline.sources.fields import extract_fields
from emberline.trace import (
    DECLARED_COLUMNS,
    INVOCATIONS,
    FileFamily,
    column_type,
    parse_minute_column,
)

TOO_MANY_FIELDS = "too_many_fields"
BAD_NUMBER = "bad_number"
REJECT_COLUMNS = (
    "line_id",
    "file_id",
    "reason",
    "column_name",
    "bad_value",
    "line_text",
)

_LINES_PER_RUN = 4096
_LAYOUT_SCHEMA = """file_id bigint, width int, named_positions array<int>, named_types array<string>,
    declared_places array<int>, extra_places map<string, int>"""


def _get_file_layout(file: TraceFile) -> tuple:
    """Build a 0-based layout row. `*_positions` index all fields, `*_places` non-minute fields."""
    named_positions = file.named_positions
    named_indices = {name: index for index, name in enumerate(named_positions)}
    return (
        file.file_id,
        len(file.columns),
        list(named_positions.values()),
        [column_type(name) for name in named_positions],
        [named_indices.get(name) for name in DECLARED_COLUMNS],
        [
            (name, index)
            for name, index in named_indices.items()
            if name not in DECLARED_COLUMNS
        ],
    )


def with_layouts(lines_df: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """Join each non-empty line of `files` to its file's layout."""
    # Lines compress so well that one input split holds far more than a task should parse.
    # Repartition in chunks of consecutive lines, so that a small file is not fragmented on write.
    n_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines_df = lines_df.repartition(
        n_partitions, "file_id", F.floor(F.col("line_id") / _LINES_PER_RUN)
    )
    layouts_df = create_local_dataframe(
        lines_df.sparkSession, map(_get_file_layout, files), _LAYOUT_SCHEMA
    )
    return lines_df.where(F.col("line_text") != "").join(
        F.broadcast(layouts_df), "file_id"
    )


def _first_invalid_field() -> Column:
    def get_field_if_invalid(text: Column, index: Column) -> Column:
        data_type = F.col("named_types")[index]
        is_invalid = (data_type == "bigint") & parse_bigint(text).isNull()
        is_invalid |= (data_type == "double") & parse_double(text).isNull()
        field = F.struct(
            F.col("named_positions")[index].alias("at"), text.alias("text")
        )
        return F.when(text.isNotNull() & is_invalid, field)

    invalid_cells = F.filter(
        "cells", lambda c: c.text.isNotNull() & parse_bigint(c.text).isNull()
    )
    first_invalid_cell = F.array_min(
        F.transform(invalid_cells, lambda cell: cell.dropFields("minute"))
    )
    return F.least(
        F.array_min(F.transform("named", get_field_if_invalid)), first_invalid_cell
    )


def parse_lines(lines_df: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """Parse each non-empty line of `files` into a typed row or a rejected row with a `reason`.

    A typed row has the declared columns, its minutes as sparse `counts`, and all other columns as
    strings in the `extras` map. Empty and missing fields are null. A rejected row keeps its
    `line_text` and reports the leftmost invalid column and its value.
    """
    invalid_field = F.col("unfit")
    reason = F.when(F.col("too_long"), TOO_MANY_FIELDS).when(
        invalid_field.isNotNull(), BAD_NUMBER
    )
    is_valid = F.col("reason").isNull()
    declared_columns = (
        F.expr(
            f"IF(reason IS NULL, {data_type}(named[declared_places[{index}]]), NULL) AS `{name}`"
        )
        for index, (name, data_type) in enumerate(DECLARED_COLUMNS.items())
    )

    def parse_count(cell: Column) -> Column:
        return F.struct(
            cell.minute.alias("minute"), cell.text.try_cast("bigint").alias("calls")
        )

    extras = F.transform_values(
        "extra_places", lambda name, index: F.col("named")[index]
    )
    headers_df = create_local_dataframe(
        lines_df.sparkSession,
        ((file.file_id, "\n".join(file.columns)) for file in files),
        "unfit_file bigint, header string",
    )
    return (
        with_layouts(lines_df, files)
        .select("*", F.inline_outer(F.array(extract_fields(files))))
        .withColumn(
            "unfit",
            prevent_inlining(F.when(~F.col("too_long"), _first_invalid_field())),
        )
        .withColumns(
            {
                "reason": reason,
                "unfit_file": F.when(invalid_field.isNotNull(), F.col("file_id")),
            }
        )
        .join(F.broadcast(headers_df), "unfit_file", "left")
        .select(
            "file_id",
            "line_id",
            *declared_columns,
            F.when(
                is_valid, F.filter(F.transform("cells", parse_count), _is_not_zero)
            ).alias("counts"),
            F.when(is_valid, extras).alias("extras"),
            "reason",
            F.when(
                invalid_field.isNotNull(), F.split("header", "\n")[invalid_field.at]
            ).alias("column_name"),
            invalid_field.text.alias("bad_value"),
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
        )
    )


def parse_deliveries(deliveries: Deliveries) -> DataFrame:
    return parse_lines(deliveries.lines(deliveries.files), deliveries.files)


def _is_not_zero(cell: Column) -> Column:
    return ~cell.calls.eqNullSafe(0)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def with_file_metadata(parsed_df: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """Add the `family`, `day` and `delivered_at` of each row's file; the first two may be null."""
    metadata_df = create_local_dataframe(
        parsed_df.sparkSession,
        ((f.file_id, f.family and f.family.name, f.day, f.delivered_at) for f in files),
        "file_id bigint, family string, day int, delivered_at string",
    ).withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    return parsed_df.join(F.broadcast(metadata_df), "file_id")


def named_column(name: str) -> Column:
    """Return a declared or pass-through column of typed rows by its normalised header name.

    A name that collides with one of the store's own columns gets a trailing underscore.
    """
    if name in DECLARED_COLUMNS:
        return F.col(name)
    value = F.try_element_at("extras", F.lit(name)).cast(column_type(name))
    return value.alias(f"{name}_" if name in ("day", "counts") else name)


def family_columns(family: FileFamily, files: Sequence[TraceFile]) -> list[Column]:
    """Return the family's declared columns, then its files' extra columns, then minute counts."""
    names = dict.fromkeys(family.columns)
    for file in files:
        if file.family is family:
            names |= dict.fromkeys(
                name for name in file.columns if not parse_minute_column(name)
            )
    return [
        *map(named_column, names),
        *([F.col("counts")] if family is INVOCATIONS else []),
    ]


def to_source_layout(typed_df: DataFrame, files: Sequence[TraceFile]) -> DataFrame:
    """Project typed rows onto their source files' columns, including one column per minute."""
    named_columns = sorted({name for file in files for name in file.named_positions})
    values_df = typed_df.select(
        *(
            named_column(name).alias(f"named_{index}")
            for index, name in enumerate(named_columns)
        ),
        dense_counts().alias("minutes"),
    )

    def build_select_expr(name: str) -> str:
        source = f"named_{named_columns.index(name)}" if name in named_columns else None
        return (
            f"{source or f'minutes[{parse_minute_column(name) - 1}]'} AS {quoted(name)}"
        )

    return values_df.selectExpr(
        *map(
            build_select_expr, dict.fromkeys(n for file in files for n in file.columns)
        )
    )
