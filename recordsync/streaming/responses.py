"""Streaming jobs over the service's responses to load batches."""

from pyspark.sql import DataFrame

from recordsync.operators.batches import assign_load_batches, filter_valid_loads
from recordsync.operators.load_reports import compute_hourly_progress
from recordsync.operators.outcomes import (
    BATCH_KEYS,
    get_latest_responses,
    join_batch_results,
)
from recordsync.operators.skew import skew_aware_join
from recordsync.sources.storage import stage
from recordsync.sources.table import Table
from recordsync.streaming.incremental import MergeSpec, key_range_predicate
from recordsync.streaming.sync import StreamingSync


class OutcomeSync(StreamingSync):
    """Maintains each row's outcome for attempt 1, using the latest response to its load batch.

    The load rows are static, so they are assigned to batches once, on the first run.
    The assignments are stored sorted by load, so each micro-batch reads only the
    ``load_id`` ranges it needs.
    """

    def __init__(
        self,
        responses_df: DataFrame,
        jobs: DataFrame,
        load_rows_df: DataFrame,
        folder: str,
    ):
        super().__init__(
            responses_df, folder, MergeSpec(["row_id"], newest_by=["response_id"])
        )
        assignments_table = Table(responses_df.sparkSession, f"{folder}/batches")
        if not assignments_table.exists():
            batched_df = assign_load_batches(
                load_rows_df.select("row_id", "load_id"), filter_valid_loads(jobs)
            )
            assignments_df = stage(
                batched_df.select("row_id", *BATCH_KEYS, "pos", "batch_rows"), "batches"
            )
            assignments_table.replace(assignments_df.orderBy(*BATCH_KEYS, "pos"))
        self._batched = assignments_table.read()

    def process(self, batch_df: DataFrame, increment: int) -> None:
        latest_df = get_latest_responses(batch_df, attempt=1)
        assignments_df = self._batched.where(key_range_predicate(batch_df, "load_id"))
        matched_df = skew_aware_join(
            assignments_df,
            latest_df.select(*BATCH_KEYS, "response_id"),
            BATCH_KEYS,
            ["row_id"],
            "inner",
        )
        outcomes_df = join_batch_results(matched_df, latest_df).select(
            "row_id", "response_id", "status", "record_id"
        )
        self.output.add(outcomes_df, increment, merged=True)


class ProgressSync(StreamingSync):
    """Maintains counts per load and hour. A late response is counted in the hour in which it was sent."""

    def __init__(self, responses_df: DataFrame, folder: str):
        count_columns = ["responses", "faults", "succeeded", "failed"]
        super().__init__(
            responses_df,
            folder,
            MergeSpec(["load_id", "hour_start"], summed=count_columns),
        )

    def process(self, batch_df: DataFrame, increment: int) -> None:
        self.output.add(compute_hourly_progress(batch_df), increment, merged=True)
