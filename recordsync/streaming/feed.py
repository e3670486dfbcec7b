"""Streaming upserts from a change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recordsync.operators.preparation import change_time
from recordsync.streaming.incremental import MergeSpec
from recordsync.streaming.sync import StreamingSync


class FeedUpsert(StreamingSync):
    """Upserts ``columns`` into a table initialised from ``target_df``, keeping the latest change per ID.

    A row's change time is the source's ``changed_at`` if it parses, otherwise ``received_at``.
    The latest change's time and ``row_id`` are stored with the record, so late rows can be compared
    with the current version. Rows with a null ID go to ``folder/quarantine``.
    """

    def __init__(
        self,
        feed_df: DataFrame,
        target_df: DataFrame,
        columns: Sequence[str],
        folder: str,
    ):
        preserved_columns = [
            name for name in target_df.columns if name not in ("id", *columns)
        ]
        super().__init__(
            feed_df,
            folder,
            MergeSpec(
                ["id"], newest_by=["change_time", "last_row_id"], kept=preserved_columns
            ),
        )
        self._columns = list(columns)
        self._quarantine = self._table("quarantine", MergeSpec(["row_id"]))
        initial_df = target_df.selectExpr(
            "*", "timestamp(NULL) AS change_time", "bigint(NULL) AS last_row_id"
        )
        if not self.output.table.exists():
            self.output.table.replace(initial_df)
        self._layout = self.output.table.read().schema

    def process(self, batch_df: DataFrame, increment: int) -> None:
        changes_df = batch_df.where("id IS NOT NULL").select(
            "id",
            *self._columns,
            change_time().alias("change_time"),
            col("row_id").alias("last_row_id"),
        )
        self.output.add(changes_df.to(self._layout), increment)
        self._quarantine.add(batch_df.where("id IS NULL"), increment)
