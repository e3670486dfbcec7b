"""Tests for the output tables and query plans of the load log jobs. Return values are covered in test_jobs."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from pyspark.sql.functions import col, count, count_if, spark_partition_id

from recordsync import DataFolder, LoadLog, Table
from recordsync.jobs import loads, planning, reports
from recordsync.operators.recovery import find_unfinished_rows
from tests.helpers import (
    collect_multiset,
    connect_duckdb,
    collect_dicts,
    make_df,
    get_physical_plan,
    collect_tuples,
    utc,
)


def read_output_table(spark, folder, name):
    return Table(spark, folder / name).read()


def test_bulk_load_writes_outcomes_counts_and_refused_loads(spark, data_dir, tmp_path):
    result_df = loads.load_bulk(spark, data_dir, str(tmp_path))
    assert len(collect_multiset(result_df, "created_date")) == 1
    summary_df = reports.load_summary(spark, data_dir)
    assert collect_multiset(
        read_output_table(spark, tmp_path, "counts")
    ) == collect_multiset(summary_df.where("refused IS NULL").drop("refused"))
    assert collect_multiset(
        read_output_table(spark, tmp_path, "refused"), "load_id", "refused"
    ) == collect_multiset(summary_df.where("refused IS NOT NULL"), "load_id", "refused")
    original_records_df = read_output_table(spark, tmp_path, "outcomes").select(
        "row_id", "load_id", "original_record.*"
    )
    assert original_records_df.exceptAll(
        DataFolder(spark, data_dir).table("load_rows")
    ).isEmpty()


def test_run_timestamp_is_configurable(spark, data_dir):
    assert list(
        collect_multiset(
            loads.stamp_outcomes(spark, data_dir, utc("2026-01-01")), "created_date"
        )
    ) == [(utc("2026-01-01"),)]


def test_final_outcomes_writes_all_attempts_and_rejected_rows(
    spark, data_dir, tmp_path
):
    final_outcomes = collect_dicts(
        loads.load_final_outcomes(spark, data_dir, str(tmp_path))
    )
    assert collect_multiset(
        read_output_table(spark, tmp_path, "outcomes"), "row_id", "attempt"
    ) == {
        (row["row_id"], attempt): 1
        for row in final_outcomes
        for attempt in range(1, row["attempts"] + 1)
    }
    assert collect_multiset(
        read_output_table(spark, tmp_path, "rejected"), "row_id", "error_message"
    ) == {
        (row["row_id"], row["error_message"]): 1
        for row in final_outcomes
        if row["status"] == "rejected"
    }


def test_resume_splits_rows_into_resend_and_held_back(spark, data_dir, tmp_path):
    unfinished_df = loads.load_resume(spark, data_dir, str(tmp_path))
    assert collect_multiset(
        read_output_table(spark, tmp_path, "resend"), "row_id"
    ) == collect_multiset(unfinished_df.where("resend"), "row_id")
    assert collect_multiset(
        read_output_table(spark, tmp_path, "held_back"), "row_id"
    ) == collect_multiset(unfinished_df.where("NOT resend"), "row_id")


def test_validation_splits_rows_into_clean_and_quarantined(spark, data_dir, tmp_path):
    errors_df = loads.load_validate(spark, data_dir, str(tmp_path))
    clean_df = read_output_table(spark, tmp_path, "clean")
    quarantined_df = read_output_table(spark, tmp_path, "quarantine").drop("problems")
    assert collect_multiset(clean_df) + collect_multiset(
        quarantined_df
    ) == collect_multiset(DataFolder(spark, data_dir).table("load_rows"))
    assert set(collect_multiset(quarantined_df, "row_id")) == set(
        collect_multiset(errors_df, "row_id")
    )


def test_result_join_prunes_unused_columns(spark, data_dir, setting):
    with setting("spark.sql.maxMetadataStringLength", "1000"):
        plan = get_physical_plan(loads.load_successes(spark, data_dir))
    assert (
        "description" not in plan
        and "SinglePartition" not in plan
        and "Python" not in plan
    )


def test_row_is_in_doubt_when_batch_has_extra_result(spark):
    jobs_df = make_df(
        spark,
        [(1, None, 2, None)],
        "load_id bigint, operation string, batch_size int, submitted_at timestamp",
    )
    rows_df = make_df(
        spark,
        [(row_id, 1, None) for row_id in (10, 20, 30)],
        "row_id bigint, load_id bigint, id string",
    )
    success_result = {"success": True, "id": "x"}
    responses_df = make_df(
        spark,
        [
            (1, 1, 1, 0, [None, success_result]),
            (2, 1, 1, 1, [success_result]),
            (3, 1, 1, 1, [success_result] * 2),
        ],
        "response_id bigint, load_id bigint, attempt int, batch_no int,"
        " results array<struct<success: boolean, id: string, errors: array<struct<message: string>>>>",
    )
    outcomes_df = LoadLog(jobs_df, rows_df, responses_df).first_attempt()
    assert sorted(
        collect_tuples(outcomes_df, "row_id", "status", "record_id", "error_message")
    ) == [
        (10, "rejected", None, ""),
        (20, "accepted", "x", None),
        (30, "in_doubt", None, None),
    ]


def test_large_batch_without_response_does_not_skew_partitions(
    spark, data_dir, nothing_is_small, setting
):
    jobs_df = make_df(
        spark,
        [(1, "update", 2**31 - 1)],
        "load_id bigint, operation string, batch_size int",
    )
    rows_df = spark.range(200_000).selectExpr(
        "id AS row_id", "1L AS load_id", "'known' AS id"
    )
    log = LoadLog(
        jobs_df, rows_df, DataFolder(spark, data_dir).table("bulk_results").limit(0)
    )
    with setting("spark.sql.adaptive.enabled", "false"):
        partition_sizes = [
            size
            for _, size in collect_tuples(
                find_unfinished_rows(log).groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 200_000 / 3


def test_payloads_deserialize_to_source_rows(spark, any_dir):
    payloads_by_id = {
        row["id"]: row for row in collect_dicts(loads.load_records(spark, any_dir))
    }
    for row in collect_dicts(DataFolder(spark, any_dir).records("Opportunity")):
        expected = {
            "Id": row["id"],
            "Name": row["name"],
            "Amount": row["amount"],
            "CloseDate": row["close_date"] and row["close_date"].isoformat(),
            "CreatedDate": row["created_date"]
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z"),
        }
        actual = payloads_by_id.pop(row["id"])
        assert json.loads(actual["payload"], parse_float=Decimal) == expected
        assert actual["null_count"] == list(expected.values()).count(None)
    assert not payloads_by_id


def test_approximate_latency_percentiles_are_within_tolerance(spark, any_dir):
    latencies = defaultdict(list)
    sql = """SELECT coalesce(operation, 'insert'), coalesce(batch_size, 10000),
                    floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000)
             FROM bulk_results JOIN load_jobs USING (load_id) WHERE results IS NOT NULL ORDER BY 3"""
    for *group_key, latency in connect_duckdb(any_dir).sql(sql).fetchall():
        latencies[tuple(group_key)].append(latency)
    for operation, batch_size, response_count, *percentiles in collect_tuples(
        reports.batch_latency_quantiles(spark, any_dir)
    ):
        values = latencies.pop((operation, batch_size))
        assert response_count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert (
                estimate in values
                and bisect_left(values, estimate)
                <= (quantile + 0.005) * response_count + 1
            )
            assert (
                bisect_right(values, estimate)
                >= (quantile - 0.005) * response_count - 1
            )
    assert not latencies


def test_field_profile_counts_are_within_tolerance(spark, any_dir):
    connection = connect_duckdb(any_dir)
    profile = collect_tuples(planning.partition_field_profile(spark, any_dir))
    assert len(profile) == 8
    for field, *actual_counts, approx_distinct in profile:
        sql = f"SELECT count(*), count(*) - count({field}), count(DISTINCT {field}) FROM opportunities"
        ((*expected_counts, exact_distinct),) = connection.sql(sql).fetchall()
        assert actual_counts == expected_counts and abs(
            approx_distinct - exact_distinct
        ) <= max(2, 0.05 * exact_distinct)


def test_retry_writes_original_records_and_retry_counts(spark, data_dir, tmp_path):
    retry_df = loads.load_retry(spark, data_dir, str(tmp_path))
    sent_df = (
        DataFolder(spark, data_dir).table("load_rows").join(retry_df, "row_id", "semi")
    )
    resent_df = read_output_table(spark, tmp_path, "resent").select(
        "row_id", "original_record.*"
    )
    assert (
        collect_multiset(resent_df) == collect_multiset(sent_df, *resent_df.columns)
        and not retry_df.isEmpty()
    )
    expected_df = retry_df.groupBy("load_id").agg(
        count("*"), count_if(col("status") == "accepted")
    )
    assert collect_multiset(
        read_output_table(spark, tmp_path, "counts"),
        "load_id",
        "total_records",
        "successful_records",
    ) == collect_multiset(expected_df)
