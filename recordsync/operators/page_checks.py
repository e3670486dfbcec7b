"""Completeness checks, type inference and schema conformance checks for landed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, when
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampType

from recordsync.functions.field_types import TYPE_CLASSES
from recordsync.functions.json_values import (
    METADATA_FIELD,
    cast_tagged_value,
    infer_value_type,
)
from recordsync.operators.catalog import get_declared_fields
from recordsync.operators.sequence import OrderedGroups
from recordsync.operators.skew import get_latest_per_key
from recordsync.sources.pages import parse_pages, explode_raw_records
from recordsync.sources.storage import stage


def _get_latest_readable_pages(pages: DataFrame) -> DataFrame:
    """Return the latest readable page's metadata per query and page number; ``readable`` is false if none exists."""
    parsed = parse_pages(
        pages.select("query_id", "page_no", "page_id", "body"), StructType()
    )
    is_number = infer_value_type(col("total_size")).isin("bigint", "double")
    page_metadata = parsed.select(
        "query_id",
        "page_no",
        "page_id",
        "readable",
        array_size("records").alias("records"),
        when(is_number, cast_tagged_value(col("total_size"), LongType())).alias(
            "total_size"
        ),
        cast_tagged_value(col("done"), BooleanType()).alias("done"),
    )
    return get_latest_per_key(
        page_metadata, ["query_id", "page_no"], ["readable", "page_id"]
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return page and record counts per query, and whether its result set is complete.

    The latest readable page is used for each page number. A result set is ``complete`` if no
    page number is missing, a page is marked ``done``, and the record count matches the
    reported total.
    """
    return (
        _get_latest_readable_pages(pages)
        .groupBy("query_id")
        .agg(
            expr("count_if(readable) AS page_count"),
            expr("coalesce(sum(records), 0) AS record_count"),
            expr("max(total_size) FILTER (WHERE readable) AS total_size"),
            expr(
                "greatest(max(page_no) + 1L, 0) - count_if(readable AND page_no >= 0) AS missing_pages"
            ),
            expr("count_if(readable AND done) > 0 AS ended"),
        )
        .withColumn(
            "complete",
            expr("missing_pages = 0 AND ended AND record_count <=> total_size"),
        )
        .drop("ended")
    )


def find_page_gaps(pages: DataFrame) -> DataFrame:
    """Return each query's ranges of missing or unreadable pages, from ``first_page`` to ``last_page``.

    ``last_page`` is null if the final page is missing, because the page count is then unknown.
    """
    readable_pages = (
        _get_latest_readable_pages(pages)
        .where("readable AND page_no >= 0")
        .select("query_id", "page_no", "done")
    )
    # Add a sentinel page -1 per query, so a missing first page is detected like any other gap.
    sentinels = pages.selectExpr(
        "query_id", "-1 AS page_no", "false AS done"
    ).distinct()
    known_pages = stage(readable_pages.union(sentinels), "landed-pages")
    return (
        OrderedGroups(known_pages, ["query_id"], "page_no")
        .following(known_pages, next_page=(F.min, "page_no"))
        .where("next_page > page_no + 1L OR (next_page IS NULL AND NOT done <=> true)")
        .selectExpr(
            "query_id", "page_no + 1L AS first_page", "next_page - 1L AS last_page"
        )
    )


def _count_value_types(pages: DataFrame, tell_instants: bool = False) -> DataFrame:
    """Count the ``values`` of each type (``kind``) per object and top-level field, for each distinct page.

    Deduplicating first would shuffle every page body. Instead, all rows are counted map-side
    and each page's counts are divided by its number of copies.
    """
    records = explode_raw_records(
        parse_pages(pages.select("page_id", "object_name", "body")), "object_name"
    )
    # For duplicate JSON keys, keep the last value.
    entries_sql = """if(size(array_distinct(map_keys(record))) = size(record), map_entries(record), filter(
        map_entries(record), (entry, i) -> NOT array_contains(slice(map_keys(record), i + 2, size(record)), entry.key)
    ))"""
    field_values = records.selectExpr(
        "page_id", "object_name", f"inline({entries_sql}) AS (field_name, value)"
    )
    value_types = field_values.where(col("field_name") != METADATA_FIELD).withColumn(
        "kind", infer_value_type(col("value"))
    )
    if tell_instants:
        timestamp = when(
            col("kind") == "string", cast_tagged_value(col("value"), TimestampType())
        )
        value_types = value_types.withColumn(
            "kind", when(timestamp.isNotNull(), "instant").otherwise(col("kind"))
        )
    copy_counts = pages.groupBy("page_id").agg(count("*").alias("copies"))
    return (
        value_types.groupBy("page_id", "object_name", "field_name", "kind")
        .count()
        .join(copy_counts, "page_id")
        .selectExpr("object_name", "field_name", "kind", "count DIV copies AS values")
    )


def infer_field_types(pages: DataFrame) -> DataFrame:
    """Infer a common type per object and field; incompatible types and all-null fields fall back to string."""
    return (
        _count_value_types(pages)
        .groupBy("object_name", "field_name")
        .agg(
            expr("sort_array(collect_set(nullif(kind, 'null'))) AS kinds"),
            expr("sum(values) AS present_count"),
            expr("sum(if(kind = 'null', values, 0)) AS null_count"),
        )
        .selectExpr(
            "object_name",
            "field_name",
            """CASE WHEN size(kinds) = 1 THEN kinds[0]
                    WHEN kinds = array('bigint', 'double') THEN 'double'
                    ELSE 'string' END AS inferred_type""",
            "present_count",
            "null_count",
        )
    )


def check_conformance(pages: DataFrame, describes: DataFrame) -> DataFrame:
    """Report, per object and field, whether the field is declared and how many values do not match its type."""
    declared_fields = get_declared_fields(describes).selectExpr(
        "object_name", "field_name", "field_type", "true AS declared"
    )
    value_type = col("kind")
    field_type = col("field_type")
    type_matches = (
        when(
            field_type.isin(*TYPE_CLASSES["number"]),
            value_type.isin("bigint", "double"),
        )
        .when(field_type == "boolean", value_type == "boolean")
        .when(field_type == "datetime", value_type == "instant")
        .otherwise(True)
    )
    non_null_count = when(value_type != "null", col("values")).otherwise(0)
    return (
        _count_value_types(pages, tell_instants=True)
        .groupBy("object_name", "field_name", "kind")
        .agg(F.sum("values").alias("values"))
        .join(declared_fields, ["object_name", "field_name"], "left")
        .groupBy(
            "object_name",
            "field_name",
            col("declared").isNotNull().alias("declared"),
            "field_type",
        )
        .agg(
            F.sum(non_null_count).alias("value_count"),
            F.sum(when(type_matches, 0).otherwise(non_null_count)).alias(
                "misfit_count"
            ),
        )
    )
