from contextlib import suppress
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordsync import DataFolder, extract
from recordsync.jobs import extracts
from recordsync.operators.export import (
    export,
    export_objects,
    complete_pending_swap,
    publish_parquet,
)
from recordsync.operators.extract import concatenate, extract_range
from recordsync.operators.paths import extract_paths
from recordsync.operators.resumable import resumable_table_extract
from recordsync.sources.storage import Folder
from tests.helpers import (
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_tuples,
    write_table,
)


@pytest.fixture
def source(spark, data_dir):
    return DataFolder(spark, data_dir)


@pytest.mark.parametrize(
    "field",
    ["created_date", "close_date", "amount", "probability", "name", "account_id"],
)
def test_range_partitioned_extract_matches_unpartitioned_extract(source, field):
    opportunities_df = source.records("Opportunity")
    predicate = "stage = 'Won' OR amount IS NULL"
    partitioned_df = extract(opportunities_df, ["stage", "id"], predicate, field, 7)
    assert partitioned_df.columns == ["stage", "id", "range_id"]
    assert collect_multiset(partitioned_df, "stage", "id") == collect_multiset(
        extract(opportunities_df, ["stage", "id"], predicate)
    )


def test_range_bounds_are_computed_after_filtering(spark):
    partitioned_df = extract(
        spark.range(1000), where="id < 10", partition_field="id", num_ranges=3
    )
    assert collect_multiset(partitioned_df, "range_id") == {(0,): 3, (1,): 3, (2,): 4}


def test_extract_pushes_down_projection_and_predicate_without_shuffle(source, setting):
    with setting("spark.sql.maxMetadataStringLength", "1000"):
        plan = get_physical_plan(
            extract(source.records("Opportunity"), ["id"], "stage = 'Won'", "amount")
        )
    assert (
        "EqualTo(stage,Won)" in plan
        and "struct<id:string,stage:string,amount:decimal(18,2)>" in plan
    )
    assert "Exchange" not in plan


def test_export_rejects_invalid_arguments_before_writing(source, tmp_path):
    for object_name, options in [
        ("Lead", {}),
        ("Account", {"fields": ["Name"]}),
        ("Account", {"partition_field": "born"}),
        ("Account", {"partition_field": "name", "num_ranges": 0}),
    ]:
        with pytest.raises(ValueError):
            export(source, object_name, str(tmp_path), **options)
    with pytest.raises(ValueError):
        export_objects(source, ["Account", "Lead"], str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_adjacent_ranges_are_disjoint_and_bounds_are_literals(spark):
    df = make_df(
        spark, [("G",), ("M' OR 'a",), ("Mz",), ("N",), (" H",), (None,)], "name string"
    )
    lower_df = extract_range(df, "name", "G", "M' OR 'a")
    upper_df = extract_range(df, "name", "M' OR 'a", "N")
    assert collect_tuples(lower_df) == [("G",)]
    assert collect_multiset(lower_df) + collect_multiset(upper_df) == collect_multiset(
        extract_range(df, "name", "G", "N")
    )


def test_concatenate_unions_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, [(1, "x")], "a int, b string")
    second_df = make_df(spark, [("x", 1, 2)], "b string, a int, c int")
    assert collect_multiset(
        concatenate([first_df, second_df, first_df, first_df.limit(0)])
    ) == {(1, "x", None): 2, (1, "x", 2): 1}


def test_query_parameters_prevent_sql_injection(spark, data_dir):
    def count_opportunities(excluded_stage):
        report_df = extracts.extract_query(
            spark, data_dir, date(2024, 1, 1), excluded_stage
        )
        return sum(count for (count,) in collect_tuples(report_df, "opportunity_count"))

    assert (
        count_opportunities("Lost' OR 'a' = 'a")
        == count_opportunities("no such stage")
        > count_opportunities("Lost")
    )


def test_export_overwrites_previous_export(spark, data_dir, source, tmp_path):
    for _ in range(2):
        export_objects(source, ["Contact"], str(tmp_path))
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/Contact").drop("created_year")
    ) == collect_multiset(source.records("Contact"))
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    assert collect_tuples(manifest_df.agg(F.sum("row_count"))) == [
        (source.records("Contact").count(),)
    ]


def test_resumed_extract_reuses_boundaries_and_completed_ranges(spark, tmp_path):
    def make_extract(num_rows):
        return resumable_table_extract(
            spark.range(num_rows), str(tmp_path), ["id"], "id", num_ranges=4
        )

    first_run = make_extract(9)
    first_run.step(2)
    first_run.write_next(1)
    extracted_rows = sorted(collect_tuples(make_extract(11).run(ranges_per_step=1)))
    assert extracted_rows == [
        (row_id, min(row_id // 2, 3), 1 if row_id < 4 else 2) for row_id in range(11)
    ]
    assert sorted(collect_tuples(make_extract(50).run())) == extracted_rows
    with pytest.raises(ValueError, match="another extract"):
        resumable_table_extract(
            spark.range(9), str(tmp_path), ["id"], "id", num_ranges=5
        )


@pytest.mark.parametrize(
    "job",
    [extracts.extract_to_parquet, extracts.export_parquet, extracts.extract_empty],
)
def test_external_readers_see_only_latest_export(spark, data_dir, tmp_path, job):
    publish_parquet(spark.range(5), str(tmp_path))
    result_df = job(spark, data_dir, str(tmp_path))
    expected_count = 0 if job is extracts.extract_empty else result_df.count()
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == len(pq.read_table(tmp_path))
        == expected_count
    )
    assert (tmp_path / "_SUCCESS").exists() and len(
        pq.read_table(next((tmp_path / "_replaced").iterdir()))
    ) == 5


@pytest.mark.parametrize(
    ("renames", "found"), [(0, 20), (1, 20), (2, 20), (3, None), (4, 30)]
)
def test_interrupted_swap_exposes_no_partial_export_and_is_recoverable(
    spark, tmp_path, monkeypatch, renames, found
):
    def count_rows(path):
        return len(pq.read_table(path)) if path.exists() else None

    def rename_or_interrupt(*args):
        if not next(allowed_renames, False):
            raise KeyboardInterrupt
        original_rename(*args)

    folder = tmp_path / "export"
    original_rename = Folder.rename
    allowed_renames = iter([True] * renames)
    for num_rows in (10, 20):
        publish_parquet(spark.range(num_rows), str(folder))
    with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
        patch.setattr(Folder, "rename", rename_or_interrupt)
        publish_parquet(spark.range(0, 30, 1, 10), str(folder))
    assert count_rows(folder) == found

    complete_pending_swap(spark, str(folder))
    assert [path.name for path in tmp_path.iterdir()] == ["export"]
    version_row_counts = [
        *sorted(map(count_rows, (folder / "_replaced").iterdir())),
        count_rows(folder),
    ]
    assert version_row_counts == ([10, 20, 30] if renames else [10, 20])


def test_export_does_not_overwrite_unrelated_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(FileExistsError):
        publish_parquet(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_string_column_declared_as_time_is_partitioned_by_time(spark):
    expected_range_ids = dict.fromkeys(
        ["10:00:00.5Z", "10:00:00Z", "10:00:01.999Z", "24:00:00Z", None], 0
    )
    expected_range_ids |= {"10:00:02Z": 1, "10:00:05Z": 1}
    df = make_df(spark, [(text,) for text in expected_range_ids], "owner_id string")
    assert (
        dict(
            collect_tuples(
                extract(
                    df, partition_field="owner_id", num_ranges=2, declared_type="time"
                )
            )
        )
        == expected_range_ids
    )


def test_field_paths_resolve_references_and_preserve_schema_when_empty(spark, tmp_path):
    write_table(
        tmp_path,
        "accounts",
        [{"id": "a", "name": "A", "parent_id": "a"}, {"id": "b", "parent_id": "gone"}],
    )
    write_table(
        tmp_path,
        "contacts",
        [
            {"id": str(n), "account_id": account_id}
            for n, account_id in enumerate(["a", "b", "A", None])
        ],
    )
    result_df = extracts.extract_path_fields(spark, str(tmp_path))
    assert sorted(collect_tuples(result_df, "id", "account_parent_name")) == [
        ("0", "A"),
        ("1", None),
        ("2", None),
        ("3", None),
    ]
    empty_df = extracts.extract_path_fields(spark, str(tmp_path), "false")
    assert empty_df.dtypes == result_df.dtypes and collect_tuples(empty_df) == []
    with pytest.raises(ValueError, match="Owner"):
        extract_paths(
            DataFolder(spark, tmp_path), "Contact", ["Owner.Name"], extracts.RELATIONS
        )
