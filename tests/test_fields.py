"""Tests that batched field extraction matches per-line CSV parsing in Spark."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from emberline.functions.text import parse_csv_fields
from emberline.session import checkpoint, create_local_dataframe
from emberline.sources import fields
from emberline.sources.deliveries import LINES_SCHEMA, TraceFile
from emberline.sources.lines import parse_lines
from emberline.trace import MINUTES_PER_DAY
from tests.compare import physical_plan

FILES = [
    TraceFile("", 0, "a.csv", "3,HashApp,1,2,Note"),
    TraceFile("", 1, "b.csv", "HashApp,Note"),
]
NAMED_POSITIONS = [(1, 4), (0, 1)]
MINUTE_POSITIONS = [2, 3, 0, *range(5, MINUTES_PER_DAY + 2)]

# Synthetic test values, some with deliberately malformed quoting.
FIELD_VALUES = [
    "0",
    "0",
    "0",
    "",
    "7",
    "00",
    " 0",
    "é",
    '"0"',
    '""',
    '"',
    '"a,b"',
    '"a""é"',
    '"a"b',
    "\n",
]


def test_extract_fields_matches_per_line_parsing(spark, monkeypatch):
    monkeypatch.setattr(fields, "_FIELDS_PER_STEP", 10_000)
    rng = random.Random(1)
    csv_lines = (
        ",".join(rng.choices(FIELD_VALUES, k=rng.randint(1, 7))) for _ in range(150)
    )
    lines_df = create_local_dataframe(
        spark, ((n, n % 2, text) for n, text in enumerate(csv_lines)), LINES_SCHEMA
    )
    columns = (
        "file_id",
        parse_csv_fields(F.col("line_text")),
        fields.extract_fields(FILES),
    )

    for row in lines_df.coalesce(1).select(*columns).toArrow().to_pylist():
        file_id, all_fields, extracted = row.values()
        get_field = {pos: text for pos, text in enumerate(all_fields) if text}.get
        cells = [
            dict(at=pos, text=get_field(pos), minute=n)
            for n, pos in enumerate(MINUTE_POSITIONS, start=1)
        ]
        assert extracted == {
            "too_long": len(all_fields) > len(FILES[file_id].columns),
            "named": list(map(get_field, NAMED_POSITIONS[file_id])),
            "cells": (
                None if file_id else [cell for cell in cells if cell["text"] != "0"]
            ),
        }


def test_parse_lines_does_not_materialize_full_field_array(spark):
    lines_df = checkpoint(
        create_local_dataframe(spark, [(1, 0, "0,app,5,0,")], LINES_SCHEMA)
    )
    assert "split(line_text" not in physical_plan(parse_lines(lines_df, FILES))
