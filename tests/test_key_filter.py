"""Tests for joins and deduplication that prefilter by key to avoid shuffling wide rows."""

from pyspark.sql.functions import lit, nullif

from recordsync.jobs import loads
from recordsync.operators import key_filter
from recordsync.operators.key_filter import (
    KeyFilter,
    deduplicate_by_key,
    prefiltered_join,
)
from tests.helpers import collect_multiset, measure_shuffle, written_frames


def make_wide_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS key", "repeat(md5(string(id)), 8) AS body"
    )


def test_shuffle_size_scales_with_matching_rows(spark, nothing_is_small):
    shuffle_sizes = []
    for step in (100, 10):
        keys_df = spark.range(0, 50_000, step).selectExpr("int(id) AS key")
        joined_df = prefiltered_join(keys_df, make_wide_df(spark, 50_000), "key")
        shuffled_rows, shuffled_bytes = measure_shuffle(joined_df, "body")
        assert (
            50_000 // step <= shuffled_rows <= 50_000 // step + 500
            and collect_multiset(joined_df, "key") == collect_multiset(keys_df)
        )
        shuffle_sizes.append(shuffled_bytes)
    assert 6 * shuffle_sizes[0] < shuffle_sizes[1]


def test_saturated_filter_has_bounded_size_and_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MOST_BLOCKS", 8)
    df = make_wide_df(spark, 9000)
    saturated_filter = KeyFilter.of(df.where("key % 9 = 0"), "key", 1000)
    assert (
        saturated_filter.blocks.count() == 8
        and saturated_filter.failing(df).where("key % 9 = 0").isEmpty()
    )
    assert collect_multiset(
        saturated_filter.passing(df).union(saturated_filter.failing(df)), "key"
    ) == collect_multiset(df, "key")


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark):
    df = make_wide_df(spark, 20_000).withColumn("key", nullif("key", lit(0)))
    deduplicated_df = deduplicate_by_key(
        df.union(df.where("key IS NULL OR key < 100")), "key"
    )
    assert (
        collect_multiset(deduplicated_df) == collect_multiset(df)
        and 100 <= measure_shuffle(deduplicated_df, "body")[0] <= 500
    )


def test_retry_shuffles_full_records_only_for_retried_rows(
    spark, data_dir, nothing_is_small
):
    with written_frames() as written_dfs:
        retried_count = loads.load_retry(spark, data_dir).count()
    (resent_df,) = (df for df in written_dfs if "original_record" in df.columns)
    total_count = spark.read.parquet(f"{data_dir}/load_rows.parquet").count()
    assert (
        0
        < retried_count
        <= measure_shuffle(resent_df, "original_record")[0]
        <= retried_count + 0.01 * total_count
        < total_count / 5
    )
