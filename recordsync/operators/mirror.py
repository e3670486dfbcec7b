"""Maintain local mirrors of an object from duplicate, overlapping and late-arriving extracts."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, timestamp_micros, unix_micros
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from recordsync.functions.text import field_name
from recordsync.operators.extract import extract_range
from recordsync.operators.sequence import OrderedGroups
from recordsync.operators.skew import get_latest_per_key
from recordsync.sources.pages import explode_typed_records, with_column_names
from recordsync.sources.storage import stage
from recordsync.sources.table import Table

# Sort columns that determine the latest version of a record.
VERSION_ORDER = ("modified_date", "page_id", "pos")


def version_schema(text_columns: Sequence[str]) -> StructType:
    """Build the record schema for mirroring the given text columns."""
    fields = [
        StructField(field_name(name), StringType()) for name in ("id", *text_columns)
    ]
    return StructType(fields).add("ModifiedDate", TimestampType())


def sightings(parsed_pages: DataFrame, schema: StructType) -> DataFrame:
    """Return the record versions that have an id and a valid ``modified_date``. Duplicate pages are harmless."""
    records = with_column_names(explode_typed_records(parsed_pages, schema))
    return records.where("id IS NOT NULL AND modified_date IS NOT NULL")


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest version of each id. Nulls are never filled from older versions."""
    return get_latest_per_key(records, ["id"], VERSION_ORDER)


def _join_mirror_and_source(
    mirror: DataFrame, source: DataFrame, columns: Sequence[str]
) -> DataFrame:
    def nest_columns(records: DataFrame, alias: str) -> DataFrame:
        return records.select("id", struct(*columns, "modified_date").alias(alias))

    return nest_columns(mirror, "mirror").join(
        nest_columns(source, "source"), "id", "full"
    )


def merge_changes(
    mirror: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    only_newer: bool = True,
) -> DataFrame:
    """Upsert changed records into the mirror and add the ``action`` taken for each row."""
    update_condition = (
        "source.modified_date > mirror.modified_date"
        if only_newer
        else "source IS NOT NULL"
    )
    action = expr(
        f"CASE WHEN mirror IS NULL THEN 'inserted' WHEN {update_condition} THEN 'updated' ELSE 'kept' END"
    )
    return (
        _join_mirror_and_source(mirror, changes, columns)
        .withColumn("action", action)
        .selectExpr("id", "if(action = 'kept', mirror, source) AS record", "action")
        .select("id", "record.*", "action")
    )


def read_watermark(table: Table) -> datetime | None:
    """Return the start time for the mirror table's next incremental extract, if one is stored."""
    stored_watermark = table.notes().get("watermark")
    return datetime.fromisoformat(stored_watermark) if stored_watermark else None


def commit_changes(
    table: Table,
    changes: DataFrame,
    watermark: datetime | None,
    first_mirror: Callable[[], DataFrame] | None = None,
    only_newer: bool = True,
) -> DataFrame:
    """Merge changed records into the mirror table, which starts empty or from ``first_mirror()``.

    The next watermark is committed atomically with the data, so an interrupted run leaves both unchanged.
    """
    if table.exists():
        mirror = table.read().drop("action")
        if set(mirror.columns) != set(changes.columns):
            raise ValueError(
                f"{table.folder.path} mirrors other fields: {', '.join(mirror.columns)}"
            )
    else:
        mirror = first_mirror() if first_mirror else changes.limit(0)
    columns = [name for name in changes.columns if name not in ("id", "modified_date")]
    merged = merge_changes(mirror, changes, columns, only_newer)
    return table.replace(merged, watermark=watermark and watermark.isoformat())


def refresh_mirror(
    table: Table,
    source: DataFrame,
    columns: Sequence[str],
    first_mirror: Callable[[], DataFrame],
    first_watermark: datetime,
) -> DataFrame:
    """Merge source records modified since the stored watermark into the mirror table.

    A new table is initialized from ``first_mirror()`` and ``first_watermark``. The next
    watermark is the latest ``modified_date`` among the merged changes.
    """
    watermark = read_watermark(table) or first_watermark
    changes = extract_range(
        source, "modified_date", watermark, None, ["id", *columns, "modified_date"]
    )
    # Compute the watermark before merging, so the next run extracts changes that arrive in between.
    max_modified = changes.agg(F.max("modified_date")).first()[0]
    return commit_changes(
        table,
        changes,
        max_modified.astimezone(timezone.utc) if max_modified else watermark,
        first_mirror,
    )


def reconcile(
    mirror: DataFrame, source: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ids that differ between mirror and source, as missing, deleted, stale or different."""
    return (
        _join_mirror_and_source(mirror, source, columns)
        .selectExpr(
            "id",
            """CASE WHEN mirror IS NULL THEN 'missing'
                    WHEN source IS NULL THEN 'deleted'
                    WHEN source.modified_date > mirror.modified_date THEN 'stale'
                    WHEN source <> mirror THEN 'different' END AS status""",
            "mirror.modified_date AS mirror_modified",
            "source.modified_date AS source_modified",
        )
        .where("status IS NOT NULL")
    )


def build_scd2_history(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history: each id's ``valid_from`` to ``valid_to`` intervals of unchanged column values."""
    versions = get_latest_per_key(records, ["id", "modified_date"], ["page_id", "pos"])
    values = struct(*columns).alias("values")
    versions = stage(
        versions.select("id", unix_micros("modified_date").alias("at"), values),
        "versions",
    )
    versions_by_id = OrderedGroups(versions, ["id"], "at")
    changes = (
        versions_by_id.preceding(versions, previous=(F.max, struct("at", "values")))
        .where("NOT previous.values <=> values")
        .drop("previous")
    )
    return versions_by_id.following(changes, next_at=(F.min, "at")).select(
        "id",
        timestamp_micros("at").alias("valid_from"),
        timestamp_micros("next_at").alias("valid_to"),
        "values.*",
    )
