"""Streaming jobs must produce the same final table regardless of micro-batch boundaries, input order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from recordsync import DataFolder, IncrementalTable, Table
from recordsync.jobs import streams
from recordsync.jobs.definitions import get_job_sql
from recordsync.streaming.feed import FeedUpsert
from recordsync.streaming.incremental import MergeSpec, key_range_predicate
from tests.awkward import write_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_tuples,
    utc,
    write_table,
)

SOURCES = {
    "stream_pages_to_table": "result_pages",
    "stream_pages_to_mirror": "result_pages",
    "stream_feed_upsert": "account_feed",
    "stream_load_outcomes": "bulk_results",
    "stream_load_progress": "bulk_results",
}


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    folder = tmp_path_factory.mktemp("whole")
    write_edge_case_tables(folder, seed=1)
    return folder


@pytest.mark.parametrize("name", SOURCES)
def test_output_is_unaffected_by_out_of_order_input_and_crash(
    spark, whole, tmp_path, monkeypatch, name
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    source = SOURCES[name]
    for table_name in ("accounts", "load_jobs", "load_rows"):
        write_table(
            landing_dir, table_name, pq.read_table(whole / f"{table_name}.parquet")
        )
    source_table = pq.read_table(whole / f"{source}.parquet")
    shuffled_indices = random.Random(name).sample(
        range(len(source_table)), len(source_table)
    )

    def write_part_and_run(part):
        write_table(
            landing_dir, source, source_table.take(shuffled_indices[part::3]), part
        )
        return getattr(streams, name)(spark, str(landing_dir), str(output_dir))

    write_part_and_run(0)
    original_add = IncrementalTable.add

    def add_then_crash(self, *args, **kwargs):
        original_add(self, *args, **kwargs)
        raise RuntimeError(
            "stopped after the first write, before Spark noted the increment as done"
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalTable, "add", add_then_crash)
        write_part_and_run(1)
    assert assert_same_rows(write_part_and_run(2), get_job_sql(name), whole) > 0

    if source == "result_pages":
        object_name = "Opportunity" if name == "stream_pages_to_table" else "Account"
        malformed_pages_sql = f"""SELECT DISTINCT page_id, body FROM result_pages WHERE object_name = '{object_name}'
                         AND (NOT coalesce(json_valid(body), false) OR body = '{{"records":[1]}}')"""
        assert (
            assert_same_rows(
                IncrementalTable.open(spark, output_dir / "quarantine").read(),
                malformed_pages_sql,
                whole,
            )
            > 0
        )
    if source == "account_feed":
        null_id_sql = "SELECT DISTINCT * FROM account_feed WHERE id IS NULL"
        assert (
            assert_same_rows(
                IncrementalTable.open(spark, output_dir / "quarantine").read(),
                null_id_sql,
                whole,
            )
            > 0
        )


def test_feed_upsert_preserves_other_columns(spark, whole, tmp_path):
    data_folder = DataFolder(spark, whole)
    accounts_df = data_folder.records("Account")
    feed_df = data_folder.stream("account_feed", files_per_increment=1)
    result_df = (
        FeedUpsert(feed_df, accounts_df, ["name"], str(tmp_path))
        .catch_up()
        .join(accounts_df.select("id"), "id")
    )
    assert Table(spark, tmp_path / "table").notes()["increment"] == 1
    assert collect_multiset(
        result_df, "id", "industry", "employees"
    ) == collect_multiset(accounts_df, "id", "industry", "employees")


def test_parts_are_compacted_and_replayed_batches_are_skipped(spark, tmp_path):
    table = IncrementalTable(
        Table(spark, tmp_path),
        MergeSpec(["key"], newest_by=["version"], summed=["n"]),
        most_parts=2,
    )
    for batch_id, rows in [
        (0, [(1, 5), (2, 1)]),
        (1, [(1, 4)]),
        (1, [(1, 99)]),
        (2, [(2, 2)]),
        (3, [(2, 0)]),
    ]:
        table.add(
            make_df(spark, rows, "key int, version int").selectExpr("*", "1L AS n"),
            batch_id,
        )
    assert len(table.table.paths()) == 2
    assert sorted(collect_tuples(IncrementalTable.open(spark, tmp_path).read())) == [
        (1, 5, 2),
        (2, 2, 3),
    ]


def test_small_batches_are_compacted_without_rewriting_large_base(spark, tmp_path):
    def make_batch(start, end, version):
        return spark.range(start, end, 1, 1).selectExpr(
            "id AS key", f"{version} AS version", "md5(string(id)) AS md5"
        )

    table = IncrementalTable(
        Table(spark, tmp_path), MergeSpec(["key"], newest_by=["version"]), most_parts=8
    )
    table.add(make_batch(0, 20_000, 0), 0, merged=True)
    (base_path,) = table.table.paths()
    for batch_id in range(1, 41):
        table.add(
            make_batch(batch_id % 5, batch_id % 5 + 1, batch_id), batch_id, merged=True
        )
        assert table.table.paths()[0] == base_path and len(table.table.paths()) <= 8
    assert collect_multiset(table.read(), "version") == {(0,): 19_995} | {
        (version,): 1 for version in range(36, 41)
    }


def test_key_range_predicate_selects_batch_ranges_and_is_pushed_down(spark, tmp_path):
    stored_df = Table(spark, tmp_path).replace(spark.range(100_000))
    filtered_df = stored_df.where(
        key_range_predicate(make_df(spark, [(7,), (9,), (90_000,)], "id long"), "id")
    )
    assert sorted(collect_tuples(filtered_df)) == [
        (7,),
        (8,),
        (9,),
        (90_000,),
    ] and "PushedFilters: [Or(" in get_physical_plan(filtered_df)
