"""Parse landed pages into record tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, posexplode
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from recordsync.functions.json_values import (
    extract_compact_elements,
    parse_array_elements,
    members,
    cast_tagged_value,
    cast_tagged_fields,
    untag_json,
    without_metadata,
)
from recordsync.operators.key_filter import deduplicate_by_key
from recordsync.sources.pages import (
    deduplicate_pages,
    parse_pages,
    explode_raw_records,
    explode_typed_records,
    filter_unreadable_pages,
    with_column_names,
)
from recordsync.sources.storage import computed_once
from recordsync.sources.table import replace_tables


def write_records(pages: DataFrame, schema: StructType, output_dir: str) -> DataFrame:
    """Deduplicate pages, then write typed ``records`` and a ``quarantine`` of unreadable pages under ``output_dir``."""
    parsed = deduplicate_pages(
        parse_pages(pages, schema).select("page_id", "readable", "records", "body")
    )
    with computed_once(parsed):
        records = with_column_names(explode_typed_records(parsed, schema))
        written_records, _ = replace_tables(
            pages.sparkSession,
            output_dir,
            records=records,
            quarantine=filter_unreadable_pages(parsed),
        )
    return written_records


def _parse_deduplicated_pages(pages: DataFrame, schema: StructType) -> DataFrame:
    return explode_raw_records(
        deduplicate_pages(parse_pages(pages, schema).select("page_id", "records"))
    )


def flatten_parent(
    pages: DataFrame, schema: StructType, parent: str, parent_schema: StructType
) -> DataFrame:
    """Flatten each record's nested parent into ``<parent>_<field>`` columns and add a ``has_<parent>`` flag."""
    nested_schema = StructType([*schema, StructField(parent, parent_schema)])
    records = _parse_deduplicated_pages(pages, nested_schema).select(
        "page_id", "pos", *cast_tagged_fields(col("record"), nested_schema)
    )
    flattened = records.select(
        "*",
        col(parent).isNotNull().alias(f"Has{parent}"),
        *(col(parent)[name].alias(parent + name) for name in parent_schema.names),
    )
    return with_column_names(flattened.drop(parent))


def explode_child_records(
    pages: DataFrame, parent: str, relation: str, child_schema: StructType
) -> DataFrame:
    """Explode each record's nested subquery result into one row per child, with the record's id as ``<parent>_id``.

    ``cut_off`` flags children from a truncated result (``done`` is false), so that the remaining
    children can be fetched with a separate query.
    """
    schema = StructType().add("Id", StringType()).add(relation, StructType())
    subquery_schema = (
        StructType().add("done", BooleanType()).add("records", StringType())
    )
    subquery_results = _parse_deduplicated_pages(pages, schema).select(
        "page_id",
        "pos",
        cast_tagged_value(col("record.Id"), StringType()).alias("Id"),
        members(col("record")[relation], subquery_schema).alias("answer"),
    )
    flagged_results = subquery_results.withColumn(
        "cut_off",
        cast_tagged_value(col("answer.done"), BooleanType()).eqNullSafe(False),
    )
    children = flagged_results.select(
        "page_id",
        "pos",
        "Id",
        "cut_off",
        posexplode(parse_array_elements(col("answer.records"))).alias(
            "child_pos", "child"
        ),
    ).withColumn("child", members(col("child"), child_schema))
    fields = [
        col("Id").alias(f"{parent}Id"),
        *cast_tagged_fields(col("child"), child_schema),
    ]
    return with_column_names(
        children.select("page_id", "pos", "child_pos", *fields, "cut_off")
    )


def clean_records(pages: DataFrame) -> DataFrame:
    """Return each record as a JSON string with the service's metadata removed, regardless of its schema.

    ``removed`` is the number of metadata fields dropped, and ``field_count`` is the number of
    remaining top-level fields.
    """
    unique_pages = deduplicate_by_key(pages.select("page_id", "body"), "page_id")
    parsed = parse_pages(
        unique_pages.withColumn("text", col("body")),
        StructType().add("Id", StringType()),
    )
    id_json_pairs = arrays_zip(
        col("records.Id").alias("id"),
        extract_compact_elements(col("text"), "records").alias("text"),
    )
    records = parsed.where("readable").select(
        "page_id", posexplode(id_json_pairs).alias("pos", "record")
    )
    return records.withColumn("clean", without_metadata(col("record.text"))).select(
        "page_id",
        "pos",
        cast_tagged_value(col("record.id"), StringType()).alias("id"),
        untag_json(col("clean.text")).alias("record"),
        col("clean.removed").alias("removed"),
        expr("size(array_distinct(json_object_keys(clean.text))) AS field_count"),
    )
