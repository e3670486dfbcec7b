"""Build the field catalog and schema history of each object from the service's describe results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from recordsync.functions.field_types import type_class
from recordsync.operators.sequence import OrderedGroups
from recordsync.operators.skew import get_latest_per_key


def _explode_fields(describes: DataFrame, *keep_cols: str) -> DataFrame:
    return describes.select(
        *keep_cols, posexplode("fields").alias("pos", "entry")
    ).selectExpr(
        *keep_cols,
        "pos",
        "entry.name AS field_name",
        "entry.type AS field_type",
        "entry.length AS field_length",
        "entry.precision AS field_precision",
        "entry.scale AS field_scale",
        "entry.required AS required",
    )


def build_field_catalog(describes: DataFrame) -> DataFrame:
    """Return every field entry of each object's latest describe result, unmodified."""
    latest = get_latest_per_key(
        describes.select("object_name", "describe_id", "fields"),
        ["object_name"],
        ["describe_id"],
    )
    return _explode_fields(latest, "object_name")


def get_declared_fields(describes: DataFrame) -> DataFrame:
    """Return the catalog deduplicated by object and field name, keeping the last entry."""
    return get_latest_per_key(
        build_field_catalog(describes).where("field_name IS NOT NULL"),
        ["object_name", "field_name"],
        ["pos"],
    )


def classify_fields(describes: DataFrame) -> DataFrame:
    """Return every field of every describe result with the type class that determines how its ranges are split."""
    return _explode_fields(describes, "describe_id").select(
        "describe_id",
        "pos",
        "field_name",
        "field_type",
        type_class(col("field_type")).alias("type_class"),
    )


def detect_schema_changes(describes: DataFrame) -> DataFrame:
    """Return the fields added, removed or retyped between consecutive describe results of each object."""
    ids = describes.select("object_name", "describe_id")
    version_pairs = (
        OrderedGroups(ids, ["object_name"], "describe_id")
        .preceding(ids, previous_id=(F.max, "describe_id"))
        .where("previous_id IS NOT NULL")
    )
    # Each describe result is both the new side of its own diff and the old side of the next.
    diff_sides = version_pairs.selectExpr(
        "describe_id",
        "object_name",
        "stack(2, describe_id, true, previous_id, false) AS (source_id, is_new)",
    )
    fields = _explode_fields(
        describes.withColumnRenamed("describe_id", "source_id"), "source_id"
    )
    return (
        diff_sides.join(fields.where("field_name IS NOT NULL"), "source_id")
        .groupBy("describe_id", "field_name", "object_name")
        .agg(
            expr("max(struct(pos, field_type)) FILTER (WHERE NOT is_new) AS old"),
            expr("max(struct(pos, field_type)) FILTER (WHERE is_new) AS new"),
        )
        .selectExpr(
            "describe_id",
            "field_name",
            "object_name",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN NOT old.field_type <=> new.field_type THEN 'retyped' END AS change""",
            "old.field_type AS old_type",
            "new.field_type AS new_type",
        )
        .where("change IS NOT NULL")
    )
