"""Load a stream into the remote service."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, timestamp_micros

from recordsync.connector import Connector
from recordsync.functions.text import named
from recordsync.operators.batches import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_OPERATION,
    validate_load_args,
)
from recordsync.operators.sequence import with_row_number_by_time
from recordsync.operators.skew import skew_aware_join
from recordsync.sources.buckets import BucketedTable
from recordsync.sources.client import SERVICE_KEY
from recordsync.sources.storage import stage
from recordsync.sources.table import Table
from recordsync.streaming.incremental import MergeSpec
from recordsync.streaming.sync import StreamingSync


class ServiceSync(StreamingSync):
    """Sends each incoming row to the service once and appends its outcome to the output table.

    Rows have a ``row_id``, the service's fields, and an optional ``change_time`` column that must be non-null
    and is not sent. Each micro-batch is sent in order of ``change_time``, then ``row_id``. A late row that
    is older than an accepted version of its record is skipped with status ``superseded``.

    Each micro-batch stores its load plan in its own folder, so a replay after a restart produces
    the same load batches and recovers the completed ones from that load's journal.
    Accepted versions are bucketed by key, and a micro-batch reads only the buckets for its own keys.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        connector: Connector,
        object_name: str,
        folder: str,
        operation: str = DEFAULT_OPERATION,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ):
        validate_load_args(operation, batch_size)
        super().__init__(stream_df, folder, merge=None)
        self._connector = connector
        self._object_name = object_name
        self._operation = operation
        self._batch_size = batch_size
        self._taken = self._table("ledger", MergeSpec(["row_id"]))
        self._newest = BucketedTable(stream_df.sparkSession, f"{folder}/newest", "key")

    def process(self, batch_df: DataFrame, increment: int) -> None:
        load_folder = f"{self._folder}/loads/{increment}"
        plan_table = Table(batch_df.sparkSession, f"{load_folder}/plan")
        plan_df = (
            plan_table.read()
            if plan_table.exists()
            else plan_table.replace(self._plan(batch_df))
        )
        outgoing_df = plan_df.where("NOT is_superseded")
        report = self._connector.load(
            self._object_name,
            outgoing_df.select("seq", "record.*"),
            self._operation,
            self._batch_size,
            order_by="seq",
            folder=load_folder,
        )
        results_df = report.outcomes.withColumnRenamed("row_id", "seq").join(
            outgoing_df.drop("record", "is_superseded"), "seq"
        )
        superseded_df = plan_df.where("is_superseded").selectExpr(
            "row_id",
            "'superseded' AS status",
            "false AS success",
            "false AS in_doubt",
            "record AS original_record",
        )
        outcomes_df = results_df.drop("seq", "key", "version").unionByName(
            superseded_df, allowMissingColumns=True
        )
        self.output.add(
            outcomes_df.withColumn("increment", lit(increment).cast("bigint")),
            increment,
        )
        self._remember(results_df.where("success AND key IS NOT NULL"), increment)
        self._taken.add(plan_df.select("row_id"), increment, merged=True)

    def _remember(self, accepted_df: DataFrame, increment: int) -> None:
        """Append the latest accepted version per key. Older versions are dropped when their bucket is compacted."""
        if self._newest.notes().get("increment", increment - 1) < increment:
            versions_df = stage(
                accepted_df.groupBy("key").agg(F.max("version").alias("version")),
                "versions",
            )
            keys_df = versions_df.selectExpr("key", "true AS is_new")
            self._newest.merge(
                versions_df,
                keys_df,
                _keep_latest_versions,
                versions_df.limit(0),
                increment=increment,
            )

    def _plan(self, batch_df: DataFrame) -> DataFrame:
        """Build the load plan: unprocessed rows with their send order (``seq``) and an ``is_superseded`` flag."""
        change_time = _column_or_default(
            batch_df, "change_time", timestamp_micros(lit(0))
        )
        key = (
            lit(None)
            if self._operation == "insert"
            else _column_or_default(batch_df, SERVICE_KEY, lit(None))
        )
        fields = (
            named(name)
            for name in batch_df.columns
            if name not in ("row_id", "change_time")
        )
        new_df = batch_df.join(
            self._taken.known_keys(batch_df, "row_id"), "row_id", "anti"
        ).dropDuplicates(["row_id"])
        new_df = new_df.select(
            "row_id",
            key.cast("string").alias("key"),
            struct(change_time.alias("change_time"), "row_id").alias("version"),
            struct(*fields).alias("record"),
        )
        new_df = stage(new_df, "increment")
        sequence_df = with_row_number_by_time(
            new_df.select("row_id", "version"), col("version.change_time")
        ).drop("version")
        keys_df = new_df.where("key IS NOT NULL").select("key")
        accepted_df = (
            self._newest.read_around(keys_df)
            if self._newest.exists()
            else new_df.limit(0)
        )
        latest_df = accepted_df.groupBy("key").agg(F.max("version").alias("newest"))
        joined_df = skew_aware_join(new_df, latest_df, ["key"], ["row_id"]).join(
            sequence_df, "row_id"
        )
        return joined_df.withColumn(
            "is_superseded", expr("(version < newest) <=> true")
        ).drop("newest")


def _keep_latest_versions(versions: DataFrame, same_key: WindowSpec) -> DataFrame:
    return (
        versions.withColumn("newest", F.max("version").over(same_key))
        .where("version = newest")
        .drop("newest")
    )


def _column_or_default(df: DataFrame, name: str, default: Column) -> Column:
    return col(name) if name in df.columns else default
