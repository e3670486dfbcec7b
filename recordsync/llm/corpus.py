"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from recordsync.functions.text import named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Replaces null ids in join and sort keys, so those rows sort last.
NULL_ID_SENTINEL = 2**63 - 1
MAX_BROADCAST_IDS = 2_000_000


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def doc_id_join_key() -> Column:
    """Return ``doc_id`` as a non-null join key."""
    return coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into one struct so their names cannot collide with intermediate columns."""
    return struct(*map(named, docs.columns))


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Return rows whose id is (``semi``) or is not (``anti``) in the ``key`` column of a materialized table.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast; above that, the documents go through a shuffle hash join.
    """
    lookup_ids = ids.select(col("key").alias("doc_id"))
    lookup_ids = (
        broadcast(lookup_ids)
        if lookup_ids.count() <= MAX_BROADCAST_IDS
        else lookup_ids.hint("shuffle_hash")
    )
    join_condition = coalesce(
        col("docs.doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)
    ) == col("wanted.doc_id")
    return docs.alias("docs").join(lookup_ids.alias("wanted"), join_condition, how)


def with_cumulative_offset(
    df: DataFrame,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over the preceding rows in the group.

    ``bucket`` must split each group into consecutive ranges in ``order_by`` order. Each bucket is summed
    separately and then shifted by the totals of the preceding buckets, so no task holds a whole group.
    """
    bucketed = df.withColumns({"_piece": bucket, "_amount": amount})

    def sum_preceding(
        partition_columns: Sequence[str], sort_columns: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("_amount").over(window), lit(0))

    keys = [*group_by, "_piece"]
    bucket_totals = bucketed.groupBy(*keys).agg(F.sum("_amount").alias("_amount"))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding(group_by, ["_piece"]).alias("_start")
    )
    return (
        bucketed.withColumn("offset", sum_preceding(keys, order_by))
        .join(bucket_offsets, keys)
        .withColumn("offset", col("offset") + col("_start"))
        .drop("_piece", "_amount", "_start")
    )
