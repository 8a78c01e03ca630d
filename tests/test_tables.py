"""Test that table writes are atomic and idempotent, and never delete data files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streetpulse.sinks.append_table import AppendTable
from streetpulse.sinks.versioned_table import VersionedTable, read_table, refresh_table
from tests.support.failures import fail_commits
from tests.support.results import collect_sorted_tuples

SCHEMA = "day string, key int, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, col("day"))


def add_up(rows):
    return rows.groupBy("day", "key").agg(F.sum("amount").alias("amount"))


def data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_append_is_idempotent_per_load_id(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    for load_id, key in (("1", 1), ("2", 2), ("1", 3)):
        table.append(rows(("a", key, None)), load_id)
    assert collect_sorted_tuples(table.read(with_load=True)) == [
        ("a", 1, None, "1"),
        ("a", 2, None, "2"),
    ]
    assert table.loads() == ["1", "2"]


def test_append_is_atomic_on_task_failure(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    df = spark.range(0, 1000, numPartitions=16)
    with pytest.raises(Exception, match="made up"):
        table.append(
            df.selectExpr("if(id < 999, id, raise_error('made up')) AS id"), "only"
        )
    assert table.read().count() == 0
    table.append(df, "only")
    assert spark.read.parquet(str(tmp_path)).count() == 1000


def test_merge_rewrites_only_affected_partitions(rows, open_table, tmp_path):
    table = open_table()
    table.merge(rows(("a", 1, 1), ("b:c", 1, 1)), add_up)
    snapshot_df = table.read()
    original_files = data_files(tmp_path)
    assert table.merge(rows(("b:c", 1, 5), ("b:c", 2, 7)), add_up) == {"b:c"}

    assert collect_sorted_tuples(open_table().read()) == [
        ("a", 1, 1),
        ("b:c", 1, 6),
        ("b:c", 2, 7),
    ]
    assert collect_sorted_tuples(table.read({"a", "z"})) == [("a", 1, 1)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1, 1), ("b:c", 1, 1)]
    assert len(data_files(tmp_path) - original_files) == 1
    (superseded_dir,) = table.superseded()
    assert (
        data_files(superseded_dir) < original_files and "part=a" not in superseded_dir
    )


def test_merge_is_idempotent_for_latest_load_id(rows, open_table):
    for load_id in ("first", "second", "second"):
        open_table().merge(rows(("a", 1, 1)), add_up, load_id)
    assert collect_sorted_tuples(open_table().read()) == [("a", 1, 2)]


def test_failed_replace_preserves_previous_version(rows, open_table, monkeypatch):
    table, reader = open_table(), open_table()
    table.replace((), rows(("a", 1, 1), ("b", 1, 1)))
    fail_commits(monkeypatch, 1)
    with pytest.raises(OSError):
        table.replace({"a", "b"}, rows(("a", 2, 2)))
    assert collect_sorted_tuples(reader.read()) == [("a", 1, 1), ("b", 1, 1)]
    table.replace({"a", "b"}, rows(("a", 2, 2)))
    assert collect_sorted_tuples(reader.read()) == [("a", 2, 2)]


def test_failed_copy_can_be_retried(spark, rows, tmp_path, monkeypatch):
    source, target = (
        AppendTable(spark, str(tmp_path / name), SCHEMA) for name in ("old", "new")
    )
    for load_id, keys in (("1", [1, 1]), ("empty", []), ("3", [3])):
        source.append(rows(*(("a", key, None) for key in keys)), load_id)
    target.append(rows(("b", 0, 0)), "own")
    fail_commits(monkeypatch, 2)
    with pytest.raises(OSError):
        target.copy_from(source)
    for _ in range(2):
        target.copy_from(source)
        assert collect_sorted_tuples(target.read()) == [
            *collect_sorted_tuples(source.read()),
            ("b", 0, 0),
        ]
    assert target.loads() == ["1", "3", "empty", "own"]


def test_refreshed_table_is_fully_overwritten_and_readable_by_path(
    spark, rows, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/totals")
    refresh_table(
        rows(("a", 1, 1), ("b", 1, 1)), str(tmp_path), "totals", divided_by="day"
    )
    refresh_table(
        rows(("b", 2, 2), ("c", 3, 3)), str(tmp_path), "totals", divided_by="day"
    )
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/totals")) == [
        ("b", 2, 2),
        ("c", 3, 3),
    ]
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/totals", {"c"})) == [
        ("c", 3, 3)
    ]
