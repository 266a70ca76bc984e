from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberline.session import (
    checkpoint,
    collect_bounded,
    create_local_dataframe,
    get_checkpoint_dir,
    stage,
)
from emberline.sources import files
from emberline.sources import table as tables
from tests.compare import assert_plain_parquet, list_parquet_files, physical_plan, rows
from tests.conftest import SimulatedJobFailure


@pytest.fixture
def make(spark):
    return lambda *values: create_local_dataframe(spark, values, "day int, name string")


def test_append_and_replace(table, make):
    table().append(make((1, "a")), ["day"], source="first")
    table().append(make((1, "b"), (None, "c")), ["day"])
    assert rows(table().read()) == [(1, "a"), (1, "b"), (None, "c")]
    assert table().notes == {"source": "first"}

    table().replace(make((2, "d")), ["day"])
    assert rows(table().read()) == [(2, "d")]
    assert_plain_parquet(table().path, make((2, "d")))


def test_replace_partitions_does_not_rewrite_other_partitions(table, make):
    table().append(make((1, "a"), (2, "b"), (3, "c")), ["day"])
    day_1_files = list_parquet_files(table().path, "day=1")
    table().replace_partitions(make((2, "new")), "day", [2, 3])
    assert rows(table().read()) == [(1, "a"), (2, "new")]
    assert list_parquet_files(table().path, "day=1") == day_1_files


def test_day_filter_prunes_partitions(table, make):
    table().append(make((1, "a"), (2, "b")), ["day"])
    assert "PartitionFilters: [isnotnull(day" in physical_plan(
        table().read().where("day = 2")
    )


def test_empty_table_preserves_schema(table, make):
    table().replace(make(), ["day"])
    assert table().read().dtypes == make().dtypes
    assert table().read().count() == 0


def test_upsert_keeps_latest_row_per_key_and_applies_deletes(table, make):
    for n in range(3):
        table().upsert(make((None, f"v{n}"), (n, "own")), ["day"])
    table().upsert(
        make((1, "again")), ["day"], removed=make((0, ""), (1, "")).select("day")
    )
    expected = [(1, "again"), (2, "own"), (None, "v2")]
    assert rows(table().read()) == expected
    table().compact()
    assert_plain_parquet(table().path, make(*expected))


def test_compaction_preserves_rows_and_metadata(table, make):
    for n in range(3):
        table().append(make((1, "a"), (2, "b")), ["day"], step=n)
    before = rows(table().read())
    table().compact()
    assert (rows(table().read()), table().notes, len(table().folders)) == (
        before,
        {"step": 2},
        2,
    )
    assert len(list_parquet_files(table().path)) == 2
    assert len(list(Path(table().path).glob("_versions/*.json"))) == 1


def test_failure_before_commit_leaves_table_unchanged(table, make, stop_at_commit):
    table().replace(make((1, "a")), step=1)
    stop_at_commit()
    with pytest.raises(SimulatedJobFailure):
        table().replace(make((2, "b")), step=2)
    assert (rows(table().read()), table().notes) == ([(1, "a")], {"step": 1})


def test_recovery_completes_interrupted_write_without_deleting_unowned_files(
    table, make, stop_at_commit, monkeypatch
):
    table().replace(make((1, "old"), (2, "old")), ["day"])
    unmanaged_file = Path(table().path, "day=2", "_notes.txt")
    unmanaged_file.write_text("not the table's")
    for name, after_commit in (("abandoned", False), ("new", True)):
        stop_at_commit(after=after_commit)
        with pytest.raises(SimulatedJobFailure):
            table().replace(make((1, name), (3, name)), ["day"])

    monkeypatch.setattr(tables, "RUN", "0" * 8)
    monkeypatch.setattr(
        files, "remove", lambda spark, path: pytest.fail(f"{path} was removed")
    )
    assert rows(table().read()) == [(1, "new"), (3, "new")]
    assert_plain_parquet(table().path, table().read())
    assert len(list(Path(table().path, "_retired").rglob("*.parquet.old"))) == 4
    assert unmanaged_file.exists()


def test_concurrent_write_conflict_fails_second_writer(table, make):
    first_writer, second_writer = table(), table()
    first_writer.append(make((1, "a")))
    first_writer.append(make())
    with pytest.raises(FileExistsError, match="another job"):
        second_writer.append(make((2, "b")))
    assert rows(table().read()) == [(1, "a")]


def test_table_creation_fails_when_path_contains_other_data(table, make):
    make((1, "a")).write.parquet(table().path)
    with pytest.raises(FileExistsError, match="other data"):
        table().replace(make())
    with pytest.raises(FileNotFoundError):
        table().read()


def test_supports_paths_with_spaces_and_glob_characters(table, make):
    table("odd [1] {a,b}").append(make((1, "a")), ["day"])
    assert rows(table("odd [1] {a,b}").read()) == [(1, "a")]


def test_supports_uri_paths(spark, tmp_path, make):
    for name in "ab":
        tables.Table(spark, f"file:{tmp_path}/").replace(make((1, name)))
        assert rows(tables.Table(spark, f"file:{tmp_path}").read()) == [(1, name)]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    random_df = spark.range(5).withColumn("draw", F.uuid())
    assert all("/stage-" in path for path in stage(random_df).inputFiles())
    assert spark.conf.get("spark.checkpoint.dir", "") in get_checkpoint_dir(spark)
    assert checkpoint(random_df).count() == 5


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_bounded(spark.range(4), 3, "ids")
