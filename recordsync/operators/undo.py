"""Roll back a table update using a backup of the overwritten values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from recordsync.functions.text import named
from recordsync.operators.skew import get_latest_per_key
from recordsync.operators.table_load import TableLoader
from recordsync.sources.storage import stage
from recordsync.sources.table import Table


def _values(fields: Sequence[str], alias: str) -> Column:
    return struct(*map(named, fields)).alias(alias)


def back_up_before_update(
    loader: TableLoader,
    updates: DataFrame,
    fields: Sequence[str],
    order_by: str,
    backup: Table,
) -> DataFrame:
    """Back up the ``original`` and ``loaded`` values of each record that ``updates`` will change."""
    latest_updates = get_latest_per_key(
        updates.select("id", order_by, _values(fields, "loaded")),
        ["id"],
        [order_by],
        columns=["loaded"],
    )
    original_records = loader.read(updates.select("id")).select(
        "id", _values(fields, "original")
    )
    return backup.replace(
        original_records.join(latest_updates, "id").where("NOT original <=> loaded")
    )


def undo(loader: TableLoader, backup: DataFrame, conflicts: Table) -> DataFrame:
    """Run an update load that restores each changed field still holding its loaded value.

    Fields modified since the load are left unchanged and written to ``conflicts`` with all three values
    as strings. Returns the ``restored_count`` and ``conflict_count`` of each backed-up record.
    """
    fields = backup.schema["original"].dataType.names
    current_records = loader.read(backup.select("id")).select(
        "id", _values(fields, "present")
    )
    records = stage(backup.join(current_records, "id"), "undo")
    versions = ("original", "loaded", "present")
    restore_flags = []
    conflict_flags = []
    restored_values = []
    conflict_details = []
    for field in fields:
        original, loaded, present = version_values = [
            col(version)[field] for version in versions
        ]
        restore_flags.append(~original.eqNullSafe(loaded) & present.eqNullSafe(loaded))
        conflict_flags.append(
            ~original.eqNullSafe(loaded) & ~present.eqNullSafe(loaded)
        )
        restored_values.append(
            when(restore_flags[-1], original).otherwise(present).alias(field)
        )
        string_values = (
            value.cast("string").alias(version)
            for version, value in zip(versions, version_values)
        )
        conflict_details.append(
            when(conflict_flags[-1], struct(lit(field).alias("field"), *string_values))
        )

    restored_count, conflict_count = (
        sum(flag.cast("int") for flag in flags)
        for flags in (restore_flags, conflict_flags)
    )
    conflicts.replace(
        records.select("id", inline(array_compact(array(*conflict_details))))
    )
    loader.load(
        records.where(restored_count > 0).select("id", *restored_values), "update"
    )
    return records.select(
        "id",
        restored_count.alias("restored_count"),
        conflict_count.alias("conflict_count"),
    )
