"""Vectorized extraction of the required fields from batches of CSV lines.

Nearly all fields in a wide line are minute counts of 0. Spark's array functions would allocate an
object and evaluate an interpreted predicate for each one; Arrow compares them in place.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.text import CSV_FIELD_PATTERN
from emberline.sources.deliveries import TraceFile
from emberline.trace import MINUTES_PER_DAY, parse_minute_column

# Pickle this module by value so that executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELDS_PER_STEP = 400_000
_EXTRACTED_FIELDS_SCHEMA = """too_long boolean, named array<string>,
    cells array<struct<at: int, text: string, minute: int>>"""


def extract_fields(files: Sequence[TraceFile]) -> Column:
    """Return a struct of fields extracted from `line_text`. Each `file_id` must be in `files`.

    The struct holds a `too_long` flag, the `named` fields and the non-zero `cells`, ordered by
    minute. Empty and missing fields are null, as is `cells` for a file without minute columns.
    """
    files_by_header = {file.header_line: file for file in files}
    header_layouts = {
        header: _get_column_positions(file) for header, file in files_by_header.items()
    }
    file_layouts = {file.file_id: header_layouts[file.header_line] for file in files}

    def extract_batch(file_ids: pa.Array, lines: pa.Array) -> pa.Array:
        is_quoted = pc.match_substring_regex(lines, '"').to_numpy(zero_copy_only=False)
        unique_ids, id_indices = np.unique(file_ids.to_numpy(), return_inverse=True)
        group_keys = 2 * id_indices + is_quoted
        sort_order = group_keys.argsort(kind="stable")
        chunks = []
        for group in np.split(
            sort_order, np.flatnonzero(np.diff(group_keys[sort_order])) + 1
        ):
            width, named, minutes, minute_lookup = file_layouts[
                unique_ids[id_indices[group[0]]]
            ]
            chunk_size = max(1, _FIELDS_PER_STEP // len(minute_lookup))
            for row_indices in np.split(
                group, range(chunk_size, len(group), chunk_size)
            ):
                fields = _split_fields(
                    lines.take(row_indices), is_quoted[row_indices[0]]
                )
                chunks.append(
                    _build_fields_struct(fields, width, named, minutes, minute_lookup)
                )
        return pa.concat_arrays(chunks).take(sort_order.argsort())

    return F.arrow_udf(extract_batch, _EXTRACTED_FIELDS_SCHEMA)(
        "file_id", F.make_valid_utf8("line_text")
    )


def _get_column_positions(
    file: TraceFile,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return the column count, named and minute positions, and a position-to-minute lookup."""
    named = file.named_positions
    minute_lookup = [
        0 if name in named else parse_minute_column(name) for name in file.columns
    ]
    if any(minute_lookup):
        # Position missing minute columns after the last field, so that they are read as null.
        minute_lookup += sorted(
            set(range(1, MINUTES_PER_DAY + 1)).difference(minute_lookup)
        )
    minutes = sorted(np.flatnonzero(minute_lookup), key=minute_lookup.__getitem__)
    index_lists = [*named.values()], minutes, minute_lookup or [0]
    return len(file.columns), *(np.array(indices, np.int32) for indices in index_lists)


def _split_fields(lines: pa.Array, is_quoted: bool) -> pa.ListArray:
    """Split each line into fields, with the same semantics as `parse_csv_fields`."""
    if not is_quoted:
        return pc.split_pattern(lines, ",")
    raw = pa.array(
        [re.findall(CSV_FIELD_PATTERN, f"{line},") for line in lines.to_pylist()]
    )
    unescaped = pc.replace_substring(
        pc.utf8_slice_codeunits(raw.values, 1, -1), '""', '"'
    )
    unquoted = pc.if_else(pc.match_like(raw.values, '"%"'), unescaped, raw.values)
    return pa.ListArray.from_arrays(raw.offsets, unquoted)


def _build_fields_struct(
    fields: pa.ListArray,
    width: int,
    named: np.ndarray,
    minutes: np.ndarray,
    minute_lookup: np.ndarray,
) -> pa.StructArray:
    offsets = fields.offsets.to_numpy()[:-1]
    sizes = fields.value_lengths().to_numpy()

    def get_text(rows: np.ndarray, cols: np.ndarray) -> pa.Array:
        text = fields.values.take(
            pa.array(offsets[rows] + cols, mask=cols >= sizes[rows])
        )
        return pc.if_else(pc.equal(text, ""), None, text).cast(pa.string())

    def group_by_line(rows: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            rows.searchsorted(np.arange(len(fields) + 1)), values
        )

    is_zero = pc.equal(fields.values, "0").to_numpy(zero_copy_only=False)
    is_zero_minute = is_zero.take(offsets[:, None] + minutes, mode="clip") & (
        minutes < sizes[:, None]
    )
    rows, minute_indices = np.divmod(np.flatnonzero(~is_zero_minute), len(minutes))
    cols = minutes[minute_indices]
    cells = group_by_line(
        rows,
        _to_struct_array(
            at=cols, text=get_text(rows, cols), minute=minute_lookup[cols]
        ),
    )
    named_rows = np.arange(len(fields)).repeat(len(named))
    return _to_struct_array(
        too_long=sizes > width,
        named=group_by_line(
            named_rows, get_text(named_rows, np.tile(named, len(fields)))
        ),
        cells=cells if len(minutes) else pa.nulls(len(fields), cells.type),
    )


def _to_struct_array(**arrays: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(arrays.values()), list(arrays))
