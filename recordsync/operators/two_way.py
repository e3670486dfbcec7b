"""Bidirectional, field-level sync between a table and an upstream system.

Uses a three-way merge against the *base*, the last state both sides shared. Where the sides differ, a
field changed only upstream is *pushed* to the table, a field changed only in the table is *pulled* to
upstream, and a field changed on both sides is a *conflict*, which keeps the table's value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from recordsync.functions.text import named
from recordsync.operators.preparation import deduplicate_feed
from recordsync.operators.skew import get_latest_per_key, skew_aware_join
from recordsync.operators.table_load import TableLoader
from recordsync.sources.storage import stage
from recordsync.sources.table import replace_tables

_VERSIONS = ("base", "service", "upstream")
_COUNT_COLUMNS = {
    "push": "pushed_count",
    "pull": "pulled_count",
    "conflict": "conflict_count",
}


def compare_versions(
    base: DataFrame, service: DataFrame, feed: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per id with its ``base``, ``service`` and ``upstream`` values and a per-field ``verdict``.

    Upstream values come from the id's latest feed row, identified by ``row_id``, falling back to the base. A version
    missing the record is null and is compared as if every field were null. Matching fields have a null verdict.
    """
    values = struct(*map(named, fields))
    version_rows = get_latest_per_key(
        feed.where("id IS NOT NULL").select("id", "row_id", values.alias("fed")),
        ["id"],
        ["row_id"],
    )
    snapshots = [
        base.select("id", values.alias("base")),
        service.select("id", values.alias("service")),
    ]
    for snapshot in snapshots:
        version_rows = version_rows.unionByName(snapshot, allowMissingColumns=True)
    records = version_rows.groupBy("id").agg(
        *(any_value(name, True).alias(name) for name in version_rows.columns[1:])
    )
    records = records.withColumn("upstream", coalesce("fed", "base")).drop("fed")
    return records.withColumn(
        "verdict",
        struct(*(_field_sync_verdict(field).alias(field) for field in fields)),
    )


def synchronise(
    loader: TableLoader,
    base: DataFrame,
    feed: DataFrame,
    fields: Sequence[str],
    folder: str,
) -> DataFrame:
    """Upsert upstream changes and return each id's ``pushed_count``, ``pulled_count`` and ``conflict_count``.

    Records in the base but missing from the table stay deleted. Four tables are written to ``folder``:
    ``pulled`` (records with their ``pulled_fields``) and ``deleted`` (ids) for upstream to apply,
    ``conflicts`` (each conflicting field's three values as strings), and ``set_aside`` (rejected
    feed rows with a ``reason``). Unchanged and deleted ids are omitted from the result.
    """
    is_deleted = expr("base IS NOT NULL AND service IS NULL")
    verdicts = array(*(col("verdict")[field] for field in fields))
    counts = {
        name: size(F.filter(verdicts, lit(verdict).eqNullSafe))
        for verdict, name in _COUNT_COLUMNS.items()
    }
    comparison = compare_versions(base, loader.read(), feed, fields)
    diffs = stage(
        comparison.where("NOT service <=> upstream OR service IS NULL").withColumns(
            counts
        ),
        "differences",
    )
    active_diffs = diffs.where(~is_deleted)
    deleted_ids = diffs.where(is_deleted).select("id")

    def filter_by_verdict(verdict: str, field_exprs: Sequence[Column]) -> Column:
        matches = (
            when(col("verdict")[field] == verdict, value)
            for field, value in zip(fields, field_exprs)
        )
        return array_compact(array(*matches))

    merged_columns = [_merged(field).alias(field) for field in fields]
    field_names = [lit(field).alias("field") for field in fields]
    string_values = [
        [col(version)[field].cast("string").alias(version) for version in _VERSIONS]
        for field in fields
    ]
    orphaned_rows = skew_aware_join(
        feed.where("id IS NOT NULL"), deleted_ids, ["id"], ["row_id"], "semi"
    )
    rejected_rows = deduplicate_feed(
        feed.where("id IS NULL").unionByName(orphaned_rows)
    )
    replace_tables(
        feed.sparkSession,
        folder,
        pulled=active_diffs.where("pulled_count > 0").select(
            "id",
            *merged_columns,
            filter_by_verdict("pull", field_names).alias("pulled_fields")
        ),
        deleted=deleted_ids,
        conflicts=active_diffs.select(
            "id",
            inline(
                filter_by_verdict(
                    "conflict", list(map(struct, field_names, *zip(*string_values)))
                )
            ),
        ),
        set_aside=rejected_rows.withColumn(
            "reason", expr("if(id IS NULL, 'missing id', 'deleted record')")
        ),
    )
    upsert_rows = active_diffs.where("service IS NULL OR pushed_count > 0").select(
        "row_id", "id", *merged_columns
    )
    loader.load(upsert_rows, "upsert", order_by="row_id")
    return active_diffs.select("id", *counts)


def _field_sync_verdict(field: str) -> Column:
    base, service, upstream = (col(version)[field] for version in _VERSIONS)
    sync_direction = when(service.eqNullSafe(base), "push").when(
        upstream.eqNullSafe(base), "pull"
    )
    return when(~service.eqNullSafe(upstream), sync_direction.otherwise("conflict"))


def _merged(field: str) -> Column:
    return when(col("verdict")[field] == "push", col("upstream")[field]).otherwise(
        col("service")[field]
    )
