"""Builders for small test inputs. All IDs, requests and corrupt lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.ml.trees import Node, Tree
from emberline.session import create_local_dataframe
from emberline.sources.dataset import SCHEMAS
from emberline.sources.deliveries import Deliveries, from_tables
from emberline.trace import (
    DURATIONS,
    FEATURES,
    INVOCATIONS,
    MEMORY,
    MINUTES_PER_DAY,
    FileFamily,
)

START_TIME = datetime(2025, 3, 9, 1, 0)
SPARSE_DAYS_SCHEMA = """day int, hashapp string, hashfunction string, trigger string,
    counts array<struct<minute: int, calls: bigint>>"""


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(
    spark: SparkSession, table_name: str, columns: str, rows: list[tuple]
) -> DataFrame:
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        make_arrow_table(table_name, records), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), output_dir / f"{name}.parquet")
    return str(output_dir)


def series(
    spark: SparkSession, **calls_by_function: list[tuple[int, int]]
) -> DataFrame:
    """Build a minute series with no late arrivals from each function's (global minute, calls) pairs."""
    rows = [
        (name, calls, minute, (minute - 1) // MINUTES_PER_DAY + 1)
        for name, pairs in calls_by_function.items()
        for minute, calls in pairs
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["minute_series"])


def make_day_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build sparse daily rows from (day, app, function, {minute: count}) tuples."""
    sparse_rows = [(*keys, "http", sorted(counts.items())) for *keys, counts in rows]
    return create_local_dataframe(spark, sparse_rows, SPARSE_DAYS_SCHEMA)


def csv_name(family: FileFamily, day: int) -> str:
    return f"{family.table_name(day)}.csv"


def make_delivery_tables(files: list[tuple[str, str | None]]) -> dict[str, list[dict]]:
    """Build file and line tables from (name, text) pairs in delivery order. IDs start at 1."""
    file_records, line_records = [], []
    for file_id, (name, text) in enumerate(files, start=1):
        header, *body = text.split("\n") if text else [None]
        delivered_at = START_TIME + timedelta(hours=file_id)
        file_records.append(
            dict(
                file_id=file_id,
                file_name=name,
                delivered_at=delivered_at,
                header_line=header,
            )
        )
        for line in body:
            line_records.append(
                dict(line_id=len(line_records) + 1, file_id=file_id, line_text=line)
            )
    return {"trace_files": file_records, "trace_lines": line_records}


def deliveries(spark: SparkSession, files: list[tuple[str, str | None]]) -> Deliveries:
    tables = make_delivery_tables(files)
    return from_tables(
        *(
            spark.createDataFrame(
                make_arrow_table(name, records), StructType.fromDDL(SCHEMAS[name])
            )
            for name, records in tables.items()
        )
    )


def make_request_body(**overrides) -> str:
    """Build a JSON request body from valid defaults and `overrides`. Pass `...` to omit a feature."""
    fields = dict.fromkeys(FEATURES, 1) | overrides
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ...}
    )


def random_tree(rng: random.Random, n_leaves: int) -> Tree:
    nodes = [Node(leaf_value=rng.randint(-64, 64) / 256)]
    while len(nodes) < 2 * n_leaves - 1:
        leaf_index = rng.choice(
            [i for i, node in enumerate(nodes) if node.feature is None]
        )
        threshold = rng.choice([0.0, 0.001, 1.0, 2.0, 3.0, 20.0, 100.0])
        nodes[leaf_index] = Node(
            rng.choice(FEATURES[:-1]), threshold, 0.5, len(nodes), len(nodes) + 1
        )
        nodes += [Node(leaf_value=rng.randint(-64, 64) / 256) for _ in range(2)]
    return tuple(nodes)


EDGE_CASE_FILES = [
    (
        csv_name(INVOCATIONS, 1),
        "HashApp,HashFunction,1,2,1440\n"
        'a,f,0,3,"4"\na,f,0,3,"4"\n\na,g,-2,,+7\n12e4,007\nb,h,00,-0,9223372036854775806\n'
        "a,f,1,2,3,4\na,f,x,y,3\na,f,1, 2,3\na,f,1.0,2,3\na,f,0,0,9223372036854775808\n,,,,\n,,,,,",
    ),
    (
        csv_name(INVOCATIONS, 1).title().replace(".Csv", ".csv"),
        '2,"Host Note",1,HashFunction,Count\n5,"a, ""b""",0,f,1\n5,é ✓,0,f,1e3\nx,n,0,f,y\n0,"",0',
    ),
    (csv_name(INVOCATIONS, 12), "HashFunction,Minute 3,3\nf,1,2\ng,1,oops\nh,,5"),
    (csv_name(INVOCATIONS, 13), "HashFunction,Counts\nf,none\n "),
    (csv_name(INVOCATIONS, 2), None),
    (csv_name(INVOCATIONS, 15), "HashFunction,1\nf,1"),
    (
        csv_name(DURATIONS, 4),
        "HashApp,HashFunction,Average,Count,percentile_Average_99\n"
        "a,f,1.5,2,3e2\na,f,2.5,2,.5\na,g,5.,1,-1E-2\n,g,1,1,1\nb,h,7,7,7\n"
        "a,f,NaN,1,1\na,f,1,1,Infinity\na,f,1e999,1,1\na,f,1d,1,1\na,f,0x10,1,1\na,f,1,1.5,1",
    ),
    (
        csv_name(DURATIONS, 4),
        "Count,HashFunction,HashApp\n9,f,a\n,g,a\nbad,h,b\n4,k,c\n1,,c",
    ),
    (csv_name(DURATIONS, 5), "HashApp,HashFunction,Average\na,f,1"),
    (csv_name(DURATIONS, 5), "HashApp,HashFunction,Average"),
    (
        csv_name(MEMORY, 3),
        'Host Note,HashApp,AverageAllocatedMb,a.b`c\n" x ",0012,8,y\n,b\nn,b,?',
    ),
    (csv_name(MEMORY, 13), "HashApp,AverageAllocatedMb\na,1"),
    (csv_name(MEMORY, 5) + ".tmp", "HashApp\na"),
    (csv_name(MEMORY, 6).replace(".csv", ".CSV"), "HashApp\na"),
    ("Other Notes.csv", "Reason,Counts,SampleCount\nwhy,many,3"),
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables from low-cardinality values so ties, duplicates and nulls are common."""
    rng = random.Random(seed)
    choice = rng.choice
    minutes = [
        1,
        2,
        3,
        11,
        12,
        22,
        60,
        61,
        64,
        65,
        120,
        121,
        180,
        181,
        720,
        1430,
        1431,
        1440,
    ]

    def make_keys() -> dict:
        return dict(
            day=choice([1, 1, 1, 2, 3, 4, 4, 4, 5, 6, 8, 10, 11, 13, 14]),
            hashowner=choice(["o1", "o1", "o2", None]),
            hashapp=choice(
                ["hot", "hot", "samestart1", "samestart2", "12e4", "é", None]
            ),
            hashfunction=choice(["f", "f", "g", "007", None]),
        )

    def make_invocation_row() -> dict:
        counts = dict.fromkeys(range(1, MINUTES_PER_DAY + 1), choice([0] * 12 + [None]))
        counts |= {
            m: choice([1, 1, 2, 30, -1, None])
            for m in rng.sample(minutes, choice([0, 1, 9]))
        }
        trigger = choice(["http", "http", "HTTP ", "unknown", None])
        return (
            make_keys()
            | {"trigger": trigger}
            | {f"minute_{m}": n for m, n in counts.items()}
        )

    def make_measurement_row(family: FileFamily) -> dict:
        values_by_type = {
            "double": [0.0, 2.5, 2.5, 6.0, 40.0, 300000.0, -1.0],
            "bigint": [0, 1, 2, 99],
        }
        return make_keys() | {
            name: choice(values_by_type[dtype] * 2 + [None])
            for name, dtype in family.columns.items()
            if dtype != "string"
        }

    function_ids = [f"f{n}" for n in range(60)] + ["hot"] * 30 + [None] * 4

    def make_series_row() -> dict:
        day = choice([1, 2, 3, 4, 7, 8, 10, 11, 14])
        return dict(
            hashfunction=choice(function_ids),
            invocations=choice([1, 1, 2, 4, 20, 100]),
            global_minute=(day - 1) * MINUTES_PER_DAY + choice(minutes),
            arrival_day=day + choice([0, 0, 0, 1, 3]),
        )

    def make_request_row(request_id: int) -> dict:
        features = {name: choice([0, 1, 2, 2.5, "3", -4, 1e300]) for name in FEATURES}
        edge_case = {
            choice(FEATURES): choice([..., None, True, "NaN", [1], " 2e1 ", ""])
        }
        bodies = (
            [make_request_body(**features)] * 5
            + [make_request_body(**features | edge_case)] * 3
            + [None, "[]", make_request_body()[:-1]]
        )
        received_at = START_TIME + timedelta(
            minutes=choice([0, 15, 15, 59.99, 60, 90, 600])
        )
        function_id = choice([*function_ids[::6], "stranger"])
        return dict(
            request_id=request_id,
            received_at=received_at,
            hashfunction=function_id,
            body=choice(bodies),
        )

    def add_duplicates(records: list[dict]) -> list[dict]:
        records = records + rng.choices(records, k=len(records) // 4)
        return rng.sample(records, len(records))

    idle_row = {f"minute_{m}": 0 for m in range(1, MINUTES_PER_DAY + 1)} | {
        "trigger": "silent"
    }
    linked_app_rows = [
        idle_row
        | dict(day=9, hashapp=f"link{7 * n % 11}", hashfunction=f"shared{n + offset}")
        for n in range(11)
        for offset in (0, 1)
    ]
    trees = [random_tree(rng, choice([1, 2, 5, 63])) for _ in range(70)]
    return make_delivery_tables(EDGE_CASE_FILES) | {
        "daily_invocations": add_duplicates(
            [make_invocation_row() for _ in range(150)] + linked_app_rows
        ),
        "daily_durations": add_duplicates(
            [make_measurement_row(DURATIONS) for _ in range(400)]
        ),
        "daily_memory": add_duplicates(
            [make_measurement_row(MEMORY) for _ in range(300)]
        ),
        "minute_series": add_duplicates([make_series_row() for _ in range(300)]),
        "score_requests": add_duplicates([make_request_row(n) for n in range(120)]),
        "model_trees": [
            dict(tree_no=500 - 3 * n, nodes=tree) for n, tree in enumerate(trees)
        ],
    }
