"""Tests for loading into a target table that is bucketed by key."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from recordsync import Table, TableLoader
from recordsync.jobs import feed
from recordsync.sources import buckets
from tests.helpers import (
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_tuples,
    utc,
    write_table,
    written_frames,
)


def make_sequential_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id", "string(id) AS name", "id * 2 AS staff"
    )


def read_keys_by_folder(loader):
    return {
        path: set(pq.read_table(path, partitioning=None)["id"].to_pylist())
        for path in loader.records.paths()
    }


def get_file_mtimes(paths):
    return {
        file: file.stat().st_mtime_ns
        for path in paths
        for file in Path(path).glob("*.parquet")
    }


def count_commits(folder):
    return len(list((folder / "records/_commits").glob("[0-9]*.json")))


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    loader = TableLoader(
        make_sequential_df(spark, 30_000),
        str(tmp_path_factory.mktemp("large")),
        bucket_records=100,
    )
    loader.load([{"id": 0, "name": "laid out"}], "update")
    return loader


@pytest.mark.parametrize("operation", ["insert", "update", "upsert"])
def test_small_load_reads_and_rewrites_only_affected_buckets(large, operation):
    before = read_keys_by_folder(large)
    existing_keys = random.Random(operation).sample(range(30_000), 99)
    new_key = min(map(min, before.values())) - 1
    affected_buckets = {
        path.rpartition("=")[2]
        for path, keys in before.items()
        if not keys.isdisjoint(existing_keys)
    }
    unaffected_paths = [
        path for path in before if path.rpartition("=")[2] not in affected_buckets
    ]
    original_mtimes = get_file_mtimes(unaffected_paths)
    with written_frames() as written_dfs:
        report = large.load(
            [{"id": key, "name": operation} for key in [*existing_keys, new_key]],
            operation,
        )

    scanned_buckets = {
        Path(file).parent.name
        for df in written_dfs
        for file in df.inputFiles()
        if "/records/" in file
    }
    assert (
        len(unaffected_paths) >= 200
        and len(affected_buckets) <= len(scanned_buckets) <= len(affected_buckets) + 1
    )
    assert "Join" not in get_physical_plan(written_dfs[-1])
    after = read_keys_by_folder(large)
    assert before.keys() & after.keys() == set(
        before if operation == "insert" else unaffected_paths
    )
    assert get_file_mtimes(
        unaffected_paths
    ) == original_mtimes and before.keys() - after.keys() <= set(
        large.records.superseded_paths()
    )
    assert after.keys().isdisjoint(large.records.superseded_paths())

    expected_inserts = (
        [] if operation == "update" else [(new_key, operation, None, "inserted")]
    )
    expected_updates = (
        []
        if operation == "insert"
        else [(key, operation, 2 * key, "updated") for key in existing_keys]
    )
    changed_df = large.audited(report).where("_action <> 'kept'")
    assert sorted(
        collect_tuples(changed_df, "id", "name", "staff", "_action")
    ) == sorted(expected_inserts + expected_updates)
    assert sum(map(len, after.values())) == sum(map(len, before.values())) + len(
        expected_inserts
    )


def test_table_is_compacted_and_rebucketed_as_it_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "_MOST_FOLDERS", 2)
    loader = TableLoader(make_sequential_df(spark, 0), str(tmp_path), bucket_records=20)
    layouts = []
    for num_rows in (50, 100, 150, 200):
        loader.load(make_sequential_df(spark, num_rows))
        layout = loader.records.notes()["layout"]
        layouts.append(
            (layout["records"], layout["buckets"], len(loader.records.paths()))
        )
    assert layouts == [(50, 4, 4), (100, 4, 8), (150, 4, 4), (200, 10, 10)]
    assert collect_multiset(loader.read()) == collect_multiset(
        make_sequential_df(spark, 200)
    )


def test_bucketing_existing_table_preserves_null_and_duplicate_keys(spark, tmp_path):
    existing_df = make_df(
        spark,
        [(None, "x"), (None, "y"), ("a", "1"), ("a", "2")],
        "id string, name string",
    )
    Table(spark, tmp_path / "records").replace(existing_df)
    loader = TableLoader(existing_df.limit(0), str(tmp_path))
    loader.load([{"id": "a", "name": "new"}], "update")
    assert collect_multiset(loader.read()) == {
        (None, "x"): 1,
        (None, "y"): 1,
        ("a", "new"): 2,
    }


def test_transaction_reads_its_own_writes_and_commits_once(spark, tmp_path):
    loader = TableLoader(make_sequential_df(spark, 2), str(tmp_path))
    expected = [(0, "0", 0, None), (1, None, 7, "red"), (5, "five", 8, None)]
    with loader.transaction():
        loader.load([{"id": 1, "name": None}, {"id": 5, "name": "five"}], "upsert")
        rows = [
            {"id": 1, "staff": 7, "colour": "red"},
            {"id": 5, "staff": 8, "colour": None},
        ]
        assert loader.load(rows, "update", add_fields=True).failed_records == 0
        assert (
            sorted(collect_tuples(loader.read())) == expected
            and not loader.records.exists()
        )
    assert (
        sorted(collect_tuples(loader.read())) == expected
        and count_commits(tmp_path) == 1
    )

    with pytest.raises(KeyboardInterrupt), loader.transaction():
        loader.load([{"id": 0, "name": "never"}], "update")
        raise KeyboardInterrupt
    assert (
        sorted(collect_tuples(loader.read())) == expected
        and count_commits(tmp_path) == 1
    )


def test_undo_commits_once(spark, tmp_path):
    write_table(tmp_path, "accounts", [{"id": "a", "name": "old"}])
    write_table(
        tmp_path,
        "account_feed",
        [{"row_id": 1, "id": "a", "name": "bad", "received_at": utc("2025-11-01")}],
    )
    assert collect_tuples(
        feed.load_undo(spark, str(tmp_path), str(tmp_path / "out")), "name"
    ) == [("old",)]
    assert count_commits(tmp_path / "out") == 1
