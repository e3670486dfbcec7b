"""Write extracts as plain Parquet folders, which any tool can read."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, struct, year

from recordsync.functions.times import to_utc_timestamp_ntz
from recordsync.operators.extract import validate_fields, concatenate, extract
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.storage import Folder, run_concurrent_writes

_MARKER, _REPLACED = "_export.json", "_replaced"


def publish_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet dataset at ``path`` with ``df`` and return the data as read back.

    The first export is committed by Spark itself. Later exports are staged in a hidden subfolder, which is
    then swapped in with four renames, regardless of file count. Readers see all the old rows, briefly
    no folder, or all the new rows. The previous output is never deleted: it is moved to ``_replaced``,
    which readers skip. Raises ``FileExistsError`` if the folder is non-empty and is not an export.
    """
    spark = df.sparkSession
    partition_cols = list(partition_by) or None
    complete_pending_swap(spark, path)
    folder = Folder(spark, path)
    entries = folder.names()
    if _MARKER not in entries:
        if entries:
            raise FileExistsError(
                f"{folder.path} is not empty and does not hold an export"
            )
        folder.create_json(_MARKER, {"format": "parquet"})
        df.write.parquet(folder.path, mode="append", partitionBy=partition_cols)
    else:
        staging, (parent, name) = f"_staging/{uuid.uuid4().hex}", folder.beside()
        df.write.parquet(f"{folder.path}/{staging}", partitionBy=partition_cols)
        folder.create_json(f"{staging}/{_MARKER}", {"format": "parquet"})
        Folder(spark, parent).rename(f"{name}/{staging}", _pending_export_name(name))
        complete_pending_swap(spark, path)
    return spark.read.schema(df.schema).parquet(folder.path)


def complete_pending_swap(spark: SparkSession, path: str) -> None:
    """Swap in a fully written export if one is pending next to ``path``, e.g. after an interrupted run."""
    parent, name = Folder(spark, path).beside()
    parent_folder = Folder(spark, parent)
    pending_name = _pending_export_name(name)
    if not parent_folder.has(f"{pending_name}/{_MARKER}"):
        return
    if parent_folder.has(f"{name}/{_MARKER}"):
        if parent_folder.has(f"{name}/{_REPLACED}"):
            parent_folder.rename(f"{name}/{_REPLACED}", f"{pending_name}/{_REPLACED}")
        parent_folder.rename(name, f"{pending_name}/{_REPLACED}/{uuid.uuid4().hex}")
    parent_folder.rename(pending_name, name)


def _pending_export_name(name: str) -> str:
    """Return the folder name for a pending swap. Only fully written exports are given this name."""
    return f".{name}.next"


def export(
    source: DataFolder,
    object_name: str,
    folder: str,
    keep_range_id: bool = True,
    **options,
) -> DataFrame:
    """Extract an object into a folder, replacing any previous output, and read it back.

    ``options`` are passed to :func:`recordsync.operators.extract.extract`.
    """
    records = extract(source.records(object_name), **options)
    return publish_parquet(
        records if keep_range_id else records.drop("range_id"), folder
    )


def export_objects(
    source: DataFolder, object_names: Sequence[str], folder: str
) -> DataFrame:
    """Export each object in full to ``folder/<object>``, partitioned by UTC year of creation.

    Returns the manifest, which is written last and computed from the exported files. It holds
    the row count, min and max id, and latest modification time per object and year.
    """
    objects = {name: source.records(name) for name in object_names}
    if not objects:
        raise ValueError("Name at least one object to export")
    for records in objects.values():
        validate_fields(records.columns, ["id", "created_date", "modified_date"])

    def write_object(name: str) -> DataFrame:
        with_year = objects[name].withColumn(
            "created_year", year(to_utc_timestamp_ntz(col("created_date")))
        )
        written = publish_parquet(
            with_year, f"{folder}/{name}", partition_by=["created_year"]
        )
        return written.select(
            lit(name).alias("object_name"), "created_year", "id", "modified_date"
        )

    exported_dfs = run_concurrent_writes(
        source.spark, *(partial(write_object, name) for name in objects)
    )
    manifest = (
        concatenate(exported_dfs)
        .groupBy("object_name", "created_year")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.max("modified_date").alias("last_modified"),
        )
    )
    return publish_parquet(manifest, f"{folder}/manifest")


def describe_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per column of the folder's Parquet schema, each with the total row count."""
    df = spark.read.parquet(folder)
    columns = [
        struct(lit(name).alias("name"), lit(dtype).alias("kind"))
        for name, dtype in df.dtypes
    ]
    return (
        df.agg(count("*").alias("row_count"))
        .select("row_count", posexplode(array(*columns)))
        .selectExpr(
            "pos", "col.name AS column_name", "col.kind AS column_type", "row_count"
        )
    )
