"""Tests for CSV ingestion. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import os
from itertools import permutations

import pytest

from emberline.jobs import ingest
from emberline.jobs.day_sql import UnknownTableError, query_store
from emberline.operators.cold_starts import cold_start_candidates
from emberline.operators.file_reports import table_inventory, table_totals
from emberline.sources.deliveries import Deliveries, discover_deliveries
from emberline.sources.store import TraceStore
from emberline.trace import DURATIONS, INVOCATIONS, MEMORY
from tests.compare import assert_same_rows, list_parquet_files, physical_plan, rows
from tests.conftest import SimulatedJobFailure
from tests.made_up import EDGE_CASE_FILES, csv_name, deliveries


@pytest.fixture
def store(spark, tmp_path):
    return lambda name="store": TraceStore(spark, str(tmp_path / name))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def only(source: Deliveries, *file_ids: int) -> Deliveries:
    return Deliveries([f for f in source.files if f.file_id in file_ids], source.lines)


def test_columns_are_cast_by_name_and_unknown_columns_pass_through(spark, store):
    files = [
        (csv_name(MEMORY, 1), 'HashApp,Rack No,SampleCount\n12e4,"7,""b""",3\n007'),
        (csv_name(MEMORY, 2), "SAMPLECOUNT,HASHAPP\n-1,x"),
        ("Spot Check.csv", "HashApp,2,AverageAllocatedMb\nx,5,1.5"),
    ]
    ingest.ingest(deliveries(spark, files), store())
    assert rows(store().read(MEMORY), "day", "hashapp", "samplecount", "rack_no") == [
        (1, "007", None, None),
        (1, "12e4", 3, '7,"b"'),
        (2, "x", -1, None),
    ]
    day2_df = store().read(MEMORY, day=2)
    assert day2_df.count() == 1
    assert "PartitionFilters: [isnotnull(family" in physical_plan(day2_df)

    (spot_check_row,) = store().read_table("spot check").collect()
    assert spot_check_row.asDict() == {
        "hashapp": "x",
        "2": 5,
        "averageallocatedmb": 1.5,
    }
    with pytest.raises(KeyError):
        store().read_table("absent")


def test_full_width_row_preserves_nonzero_and_null_counts(spark, store):
    minutes = sorted(range(1, 1441), key=str)
    raw_counts = {1: "4", 2: "", 3: "-1", 4: "00", 1440: "6"}
    text = (
        ",".join(map(str, minutes))
        + "\n"
        + ",".join(raw_counts.get(m, "0") for m in minutes)
    )
    ingest.ingest(deliveries(spark, [(csv_name(INVOCATIONS, 2), text)]), store())
    (row,) = store().read(INVOCATIONS).collect()
    assert [tuple(cell) for cell in row.counts] == [
        (1, 4),
        (2, None),
        (3, -1),
        (1440, 6),
    ]


def test_quarantine_preserves_raw_line_text(spark, store):
    text = "HashApp,Count,Average\na,x,y\na,1,2,3\na,1,2"
    ingest.ingest(deliveries(spark, [(csv_name(DURATIONS, 1), text)]), store())
    assert rows(
        store().quarantine(), "reason", "column_name", "bad_value", "line_text"
    ) == [
        ("bad_number", "count", "x", "a,x,y"),
        ("too_many_fields", None, None, "a,1,2,3"),
    ]


def test_folder_ingestion_matches_table_ingestion(spark, store, inbox):
    files = dict(EDGE_CASE_FILES) | {
        "a+b [1] 5%.csv": "\ufeffHashApp,Count\r\na,1\r\nHashApp,Count"
    }
    for name, text in files.items():
        (inbox / name).write_bytes((text or "").encode())
    normalized_files = [
        (n, t and t.lstrip("\ufeff").replace("\r", "")) for n, t in files.items()
    ]
    expected_store = store("from-tables")
    ingest.ingest(deliveries(spark, normalized_files), expected_store)

    totals_df = ingest.ingest_folder(spark, str(inbox), store().table.path)
    assert_same_rows(
        totals_df, table_totals(expected_store.rows(), expected_store.files)
    )


def test_ingests_hidden_files_and_days_beyond_expected_range(spark, store, inbox):
    for name in ("_x.csv", ".y.csv", csv_name(MEMORY, 15), csv_name(MEMORY, 100)):
        (inbox / name).write_text(f"HashApp\n{name}")
    totals_df = ingest.ingest_folder(spark, str(inbox), store().table.path)
    assert rows(totals_df, "n_rows") == [(1,)] * 4
    assert rows(store().read_table("_x")) == [("_x.csv",)]
    assert rows(store().read(MEMORY, day=15), "hashapp") == [(csv_name(MEMORY, 15),)]
    assert rows(store().read(MEMORY), "day") == [(15,), (100,)]


def test_sql_on_stored_tables_matches_cold_start_candidates(spark, store):
    invocations_csv = "HashApp,HashFunction,1,2,3,720,1440\na,f,1,0,9,-2,4\na,g,0,0,9,0,0\na,h,1,,0,1,1"
    durations_csv = (
        "HashApp,HashFunction,Average,percentile_Average_99\na,f,1,7\na,g,2,8\na,h,3,9"
    )
    spot_check_file = ("Spot Check.csv", "Day,Host Note,7\nMonday,x,0")
    files = [
        (csv_name(INVOCATIONS, 4), invocations_csv),
        (csv_name(DURATIONS, 4), durations_csv),
        spot_check_file,
    ]
    ingest.ingest(deliveries(spark, files), store())

    def run_query(sql: str):
        return query_store(spark, store().table.path, sql)

    result_df = run_query("""
        SELECT hashapp, hashfunction, `1` + `2` + `720` + `1440`, average, percentile_average_99
        FROM `invocations_per_function_md.anon.d04`
        JOIN `Function_Durations_Percentiles.anon.d04` USING (hashapp, hashfunction)
        WHERE `1` + `2` + `720` + `1440` > 0""")
    candidates_df = cold_start_candidates(
        store().read(INVOCATIONS), store().read(DURATIONS)
    )
    assert rows(result_df) == rows(candidates_df.drop("rank")) == [("a", "f", 3, 1, 7)]
    spot_check_row = run_query("SELECT * FROM `spot check`").first()
    assert spot_check_row.asDict() == {"day": "Monday", "host_note": "x", "7": 0}
    with pytest.raises(UnknownTableError, match="anon.d05"):
        run_query("SELECT * FROM `spot check`, `invocations_per_function_md.anon.d05`")
    assert not spark.catalog.tableExists("`spot check`")


def test_line_ids_increase_monotonically_across_file_splits(spark, inbox):
    (inbox / "long.csv").write_text("\n".join(["Count", *map(str, range(3000))]))
    source = discover_deliveries(spark.newSession(), str(inbox))
    lines_df = source.lines(source.files)
    lines_df.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    assert lines_df.rdd.getNumPartitions() > 5
    assert [int(text) for _, text in rows(lines_df, "line_id", "line_text")] == list(
        range(3000)
    )


@pytest.mark.parametrize("replace", [False, True])
def test_writes_nothing_without_csv_files(spark, store, inbox, caplog, replace):
    (inbox / "notes.txt").write_text("a,b\n1,2")
    assert (
        ingest.ingest_folder(spark, str(inbox), store().table.path, replace).count()
        == 0
    )
    assert "no CSV files" in caplog.text
    assert not os.path.exists(store().table.path)
    assert set(rows(table_inventory(store().rows(), []), "status")) == {("missing",)}


def test_restart_ingests_each_file_exactly_once(
    spark, store, inbox, stop_at_commit, monkeypatch
):
    monkeypatch.setattr(ingest, "FILES_PER_COMMIT", 1)
    for day in (1, 2):
        (inbox / csv_name(MEMORY, day)).write_text(
            "HashApp,SampleCount\na,1\na,1\nb,bad"
        )
    stop_at_commit(2)
    with pytest.raises(SimulatedJobFailure):
        ingest.ingest_folder(spark, str(inbox), store().table.path)
    assert len(store().files) == 1

    for _ in range(2):
        totals_df = ingest.ingest_folder(spark, str(inbox), store().table.path)
        assert rows(totals_df, "n_files", "n_rows", "n_rejected") == [(1, 2, 1)] * 2
    assert store().table.version == 2


def test_modified_file_overwrites_its_day_partition(spark, store, inbox):
    for apps in ("old\ngone", "new"):
        (inbox / csv_name(MEMORY, 1)).write_text(f"HashApp\n{apps}")
        ingest.ingest_folder(spark, str(inbox), store().table.path, replace=True)
    assert rows(store().read(MEMORY), "hashapp") == [("new",)]


@pytest.mark.parametrize("order", list(permutations([1, 3])))
def test_reload_keeps_latest_delivery_regardless_of_load_order(
    spark, store, stop_at_commit, order
):
    records = [(1, "old"), (2, "other"), (1, "new")]
    source = deliveries(
        spark, [(csv_name(MEMORY, d), f"HashApp\n{app}") for d, app in records]
    )
    ingest.reload_days(only(source, 2, order[0]), store())
    rows_before = rows(store().read(MEMORY))
    day2_files = list_parquet_files(store().table.path, f"family={MEMORY.name}/day=2")

    stop_at_commit()
    with pytest.raises(SimulatedJobFailure):
        ingest.reload_days(only(source, order[1]), store())
    assert rows(store().read(MEMORY)) == rows_before

    for _ in range(2):
        ingest.reload_days(source, store())
    assert rows(store().read(MEMORY), "day", "hashapp") == [(1, "new"), (2, "other")]
    assert ([file.file_id for file in store().files], list(store().replaced)) == (
        [2, 3],
        [1],
    )
    assert day2_files < list_parquet_files(store().table.path)
    assert store().table.version == 2


def test_upsert_durations_is_idempotent_after_failure_between_commits(
    spark, table, stop_at_commit
):
    header = "HashApp,HashFunction,Average\n"
    source = deliveries(
        spark,
        [
            (csv_name(DURATIONS, 1), header + "a,f,1\na,g,2"),
            (csv_name(DURATIONS, 1), header + "a,f,\na,g,bad\n,h,3"),
        ],
    )
    ingest.upsert_durations(only(source, 1), table(), table("keyless"))
    stop_at_commit(2)
    with pytest.raises(SimulatedJobFailure):
        ingest.upsert_durations(source, table(), table("keyless"))

    for _ in range(2):
        merged_df = ingest.upsert_durations(source, table(), table("keyless"))
    assert rows(merged_df, "hashfunction", "average", "n_versions") == [
        ("f", None, 2),
        ("g", 2, 1),
    ]
    assert rows(table("keyless").read(), "hashfunction") == [("h",)]
