"""Joins and per-key deduplication that handle data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from recordsync.functions.text import named

_HOT_KEY_SAMPLE_FRACTION = 0.05


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Find keys that would each fill more than half of an average shuffle partition.

    Returns a mapping from each hot key's ``xxhash64`` to its number of salt buckets. There can be
    at most twice as many hot keys as shuffle partitions. Counts are estimated from a sample,
    which is safe: a misclassified key affects only partitioning, not the result.
    """
    num_buckets = 2 * get_shuffle_partitions(df.sparkSession)
    sample = df.select(xxhash64(*keys).alias("key_hash")).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(num_buckets + 1)
        .collect()
    )
    total = counts.pop(None, 0)
    return {
        key_hash: math.ceil(n * num_buckets / total)
        for key_hash, n in counts.items()
        if n > 1 and n * num_buckets > total
    }


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key; ``how`` is inner, left, semi or anti.

    If either side is broadcastable, this is a plain join. Otherwise rows with a hot key, including
    null, are salted by a hash of ``salt_columns``, and the lookup row is replicated for
    every salt value. AQE skew join handling is not enough here: it skips joins with an
    aggregate on one side, which most of these joins have.

    Detecting hot keys costs an extra scan of ``df``. If ``df`` is the output of a shuffle, pass
    the shuffle's input as ``sample_from`` to avoid running the shuffle twice.
    """
    on = list(on)
    hot_keys = (
        {}
        if is_broadcastable(lookup_df) or is_broadcastable(df)
        else find_hot_keys(df if sample_from is None else sample_from, on)
    )
    if not hot_keys:
        return df.join(lookup_df, on, how)

    values_sql = ", ".join(f"({key_hash}L, {n})" for key_hash, n in hot_keys.items())
    hot_keys_df = broadcast(
        df.sparkSession.sql(f"VALUES {values_sql} AS hot(_key_hash, _pieces)")
    )
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = input_df.withColumn("_key_hash", xxhash64(*on)).join(
            hot_keys_df, "_key_hash", "left"
        )
        return with_bucket_counts.withColumn("_salt", salt).drop("_key_hash", "_pieces")

    salted_df = add_salt(df, pmod(xxhash64(*salt_columns), num_buckets))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort lowest), plus any extra ``aggregates``.

    ``columns`` limits the columns selected from that row. Using an aggregate instead of a window
    lets Spark partially aggregate hot keys before the shuffle.
    """
    values = struct(
        *(named(name) for name in columns or df.columns if name not in keys)
    )
    latest_rows = df.groupBy(*keys).agg(
        max_by(values, struct(*order_by)).alias("_winner"), *aggregates
    )
    return latest_rows.select("*", "_winner.*").drop("_winner")
