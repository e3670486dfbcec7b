"""Restore deleted records from a backup and update the foreign keys that reference them."""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from recordsync.functions.payloads import new_id
from recordsync.functions.text import named
from recordsync.operators.extract import concatenate
from recordsync.operators.report import LoadReport
from recordsync.operators.skew import skew_aware_join
from recordsync.operators.table_load import TableLoader
from recordsync.sources.storage import run_concurrent_writes
from recordsync.sources.table import Table


def restore_deleted(
    backup: DataFrame,
    object_name: str,
    loaders: Mapping[str, TableLoader],
    foreign_keys: Mapping[str, str],
    folder: str,
) -> DataFrame:
    """Insert backup records missing from the object's table under new ids, then update references to them.

    ``foreign_keys`` maps each object name to the column that references these records. The ``id_map``
    and the ``counts`` per object and operation are written to ``folder``. Returns each record this run wrote:
    ``object_name``, its original ``id``, the ``action``, and the ``old_id`` and ``new_id`` of the
    restored record (either the record itself or the one it references).

    New ids are hashes of the old ids, so a rerun generates the same ids and does only the remaining work.
    """
    spark = backup.sparkSession
    target_loader = loaders[object_name]
    existing_records = target_loader.read()
    fields = [
        name
        for name in backup.columns
        if name in existing_records.columns and name != "id"
    ]
    restored_id = new_id(lit(object_name).alias("restored"), col("id"))
    id_map_columns = (
        col("id").alias("old_id"),
        restored_id.alias("new_id"),
        struct(*map(named, fields)).alias("was"),
    )
    id_map = Table(spark, f"{folder}/id_map").replace(
        backup.join(existing_records, "id", "anti").select(*id_map_columns)
    )

    def update_references(name: str) -> LoadReport:
        references = (
            loaders[name].read().select("id", named(foreign_keys[name]).alias("old_id"))
        )
        updates = skew_aware_join(
            references, id_map.drop("was"), ["old_id"], ["id"], "inner"
        )
        return loaders[name].load(
            updates, "update", fields={foreign_keys[name]: col("new_id")}
        )

    pending_inserts = id_map.withColumn("id", col("new_id")).join(
        existing_records, "id", "anti"
    )
    other_objects = [name for name in foreign_keys if name != object_name]
    with target_loader.transaction():
        insert_report = target_loader.load(
            pending_inserts,
            "insert",
            fields={name: col("was")[name] for name in fields},
        )
        reports = [
            (object_name, insert_report),
            *(
                (name, update_references(name))
                for name in foreign_keys.keys() - other_objects
            ),
        ]
    reports += zip(
        other_objects,
        run_concurrent_writes(
            spark, *(partial(update_references, name) for name in other_objects)
        ),
    )

    counts = [
        {"object_name": name, "operation": report.load.operation, **report.counts()}
        for name, report in reports
    ]
    Table(spark, f"{folder}/counts").replace(
        spark.createDataFrame(pa.Table.from_pylist(counts)).coalesce(1)
    )
    return concatenate([_get_written_records(name, report) for name, report in reports])


def _get_written_records(object_name: str, report: LoadReport) -> DataFrame:
    original_id_column, action = (
        ("old_id", "restored")
        if report.load.operation == "insert"
        else ("id", "relinked")
    )
    return report.successes.select("original_record.*").select(
        lit(object_name).alias("object_name"),
        col(original_id_column).alias("id"),
        lit(action).alias("action"),
        "old_id",
        "new_id",
    )
