"""Parse the service's paginated JSON query responses.

A page is *readable* if its whole body is one valid JSON object whose ``records`` is an
array of objects. Pages are parsed in the scan stage, so a shuffle moves only the
selected fields and never the bodies of readable pages.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from recordsync.functions.json_values import (
    build_raw_schema,
    tag_json,
    cast_tagged_fields,
)
from recordsync.functions.text import column_name, named

# The record type for pages whose schema is not known in advance.
ANY_RECORD = MapType(StringType(), StringType())
# The field name is random so that a page body cannot spoof the end sentinel.
_END_SENTINEL = f"_end_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def _parse_json_strict(body: Column, record_type: DataType) -> Column:
    """Parse a page body with an end sentinel appended to detect trailing content.

    ``from_json`` stops after the first value and ignores anything that follows. The
    sentinel parses as the second of exactly two values only if the body is a single value.
    """
    response_schema = (
        StructType()
        .add("totalSize", StringType())
        .add("done", StringType())
        .add("records", ArrayType(record_type))
        .add(_END_SENTINEL, BooleanType())
    )
    wrapper_schema = (
        StructType()
        .add("_values", ArrayType(response_schema))
        .add("_corrupt", StringType())
    )
    wrapped_body = concat(
        lit('{"_values":['), tag_json(body), lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    return from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS)


def parse_pages(pages_df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Add a ``readable`` flag, plus ``records``, ``total_size`` and ``done`` as tagged values that are not yet cast.

    With a schema, only its fields are parsed; without one, each record is a map of all its
    fields. ``body`` is retained only for unreadable pages, whose ``records`` is null.
    """
    record_type = ANY_RECORD if schema is None else build_raw_schema(schema)
    # Filters are not pushed down through a generator, so each body is parsed exactly once.
    parsed_df = pages_df.select(
        "*", inline(array(_parse_json_strict(col("body"), record_type)))
    )
    is_readable = expr(
        f"""coalesce(
            _corrupt IS NULL AND size(_values) = 2 AND get(_values, 1).{_END_SENTINEL}
            AND get(_values, 0).records IS NOT NULL
            AND NOT exists(get(_values, 0).records, record -> record IS NULL), false)"""
    )
    return parsed_df.withColumn("readable", is_readable).selectExpr(
        *(f"`{name}`" for name in pages_df.columns if name != "body"),
        "readable",
        "if(readable, get(_values, 0).records, NULL) AS records",
        "get(_values, 0).totalSize AS total_size",
        "get(_values, 0).done AS done",
        "if(readable, NULL, body) AS body",
    )


def filter_pages_by_object(pages_df: DataFrame, object_name: str) -> DataFrame:
    """Return the ``page_id`` and ``body`` of the result pages for one object."""
    return pages_df.where(col("object_name") == object_name).select("page_id", "body")


def deduplicate_pages(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``; rows that share one are assumed to be copies."""
    return parsed_df.dropDuplicates(["page_id"])


def filter_unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``body`` of unreadable pages, for quarantine."""
    return parsed_df.where("NOT readable").select("page_id", "body")


def explode_raw_records(parsed_df: DataFrame, *page_columns: str) -> DataFrame:
    """Explode pages into one row per record, with ``page_id``, the given page columns, ``pos`` and ``record``."""
    return parsed_df.select(
        "page_id", *page_columns, posexplode("records").alias("pos", "record")
    )


def explode_typed_records(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Explode pages into one row per record, with ``page_id``, ``pos`` and the schema's fields.

    Missing values and type mismatches become null. Undeclared fields, including the
    service's metadata, are dropped at every nesting level.
    """
    return explode_raw_records(parsed_df).select(
        "page_id", "pos", *cast_tagged_fields(col("record"), schema)
    )


def with_column_names(records_df: DataFrame) -> DataFrame:
    """Rename service fields to table columns."""
    return records_df.select(
        *(named(name).alias(column_name(name)) for name in records_df.columns)
    )
