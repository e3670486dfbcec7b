"""Validate the pages landed by a live extract and deduplicate their records.

Records can change during pagination, so a page may begin with the last record of the previous page,
and a record whose partition field changes may appear in two ranges. Duplicates are detected from ids
alone, and full records are shuffled only for the pages that contain a duplicate, if at all.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    every,
    expr,
    some,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from recordsync.functions.json_values import cast_tagged_value, cast_tagged_fields
from recordsync.operators.key_filter import KeyFilter
from recordsync.operators.skew import is_broadcastable, skew_aware_join
from recordsync.sources.client import MODIFIED_FIELD, SERVICE_KEY
from recordsync.sources.pages import parse_pages, explode_raw_records
from recordsync.sources.storage import stage, stage_with_count

_VERSION_SCHEMA = (
    StructType().add(SERVICE_KEY, StringType()).add(MODIFIED_FIELD, TimestampType())
)

# Converts pages to one row per record, with its ``page_id`` and ``pos``.
ReadRecords = Callable[[DataFrame], DataFrame]


class IncompleteQueryResultError(RuntimeError):
    """Raised when a query result is truncated or its record count differs from the reported total."""


def require_complete(pages: DataFrame, by_id: bool = False) -> None:
    """Raise unless every query is readable through its last page and matches its reported record total, if any.

    Malformed pages are ignored if a valid one follows. With ``by_id``, the total may also match the deduplicated count.
    """
    is_valid = ~col("garbled")
    has_more = cast_tagged_value(col("done"), BooleanType()).eqNullSafe(False)
    query_stats = (
        parse_pages(pages, StructType())
        .groupBy("query_id")
        .agg(
            (
                every(~is_valid | col("readable")) & some(col("is_last") & ~has_more)
            ).alias("ended"),
            count_if("garbled").alias("garbled_pages"),
            F.sum(when(is_valid, array_size("records"))).alias("records"),
            F.max(
                when(is_valid, cast_tagged_value(col("total_size"), LongType()))
            ).alias("announced"),
        )
    )
    # Safe to collect: at most one row per range of the plan.
    flagged_queries = query_stats.where("NOT ended OR records <> announced").collect()
    distinct_counts = {}
    if flagged_queries and by_id:
        versions = _extract_record_versions(
            pages.where(
                is_valid
                & col("query_id").isin([query.query_id for query in flagged_queries])
            )
        )
        distinct_count_expr = expr("count(DISTINCT id) + count_if(id IS NULL)")
        distinct_counts = dict(
            versions.groupBy("query_id").agg(distinct_count_expr).collect()
        )
    for query in flagged_queries:
        if not query.ended or distinct_counts.get(query.query_id) != query.announced:
            raise IncompleteQueryResultError(
                f"The service's answer is incomplete: {query.asDict()}"
            )


def read_deduplicated(pages: DataFrame, read_records: ReadRecords) -> DataFrame:
    """Apply ``read_records`` to the pages and deduplicate by id. All records without an id are kept.

    Keeps the version with the latest ``ModifiedDate``, breaking ties by the last range, page and position.
    """
    versions = stage(
        _extract_record_versions(pages).where("id IS NOT NULL").select("id", "version"),
        "sightings",
    )
    latest_versions = versions.groupBy("id").agg(
        F.max("version").alias("newest"), count("*").alias("times")
    )
    duplicate_ids, n_ids = stage_with_count(
        latest_versions.where("times > 1").drop("times"), "repeated-ids"
    )
    if not n_ids:
        return read_records(pages)
    stale_versions = skew_aware_join(
        versions, duplicate_ids, ["id"], ["version"], "inner"
    ).where("version < newest")
    join_keys = ["page_id", "pos"]
    duplicates, n_duplicates = stage_with_count(
        stale_versions.select("version.page_id", "version.pos"), "repeats"
    )
    if is_broadcastable(duplicates):
        return read_records(pages).join(duplicates, join_keys, "anti")
    bloom_filter = KeyFilter.of(duplicates, "page_id", n_duplicates)
    return read_records(bloom_filter.failing(pages)).unionByName(
        read_records(bloom_filter.passing(pages)).join(duplicates, join_keys, "anti")
    )


def _extract_record_versions(pages: DataFrame) -> DataFrame:
    """Return each record's ``query_id``, ``id`` and a ``version`` that orders records with the same id."""
    record_id, modified = cast_tagged_fields(col("record"), _VERSION_SCHEMA)
    return explode_raw_records(parse_pages(pages, _VERSION_SCHEMA), "query_id").select(
        "query_id",
        record_id.alias("id"),
        struct(modified, "page_id", "pos").alias("version"),
    )
