"""Derive exactly one outcome per row of a load from the service's batch responses.

Results have no row key, so they are matched by position. Only a batch's latest response is used,
and it is *usable* if it has exactly one result per row; result ``i`` then belongs to row ``i``.
A row is *accepted* or *rejected* according to its result, and *in doubt* without a usable
response: it may or may not have been applied.
"""

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from recordsync.functions.results import error_message
from recordsync.operators.batches import (
    assign_load_batches,
    pack_records,
    filter_valid_loads,
)
from recordsync.operators.key_filter import prefiltered_join, split_duplicate_candidates
from recordsync.operators.sequence import plan_slices
from recordsync.operators.skew import (
    is_broadcastable,
    get_latest_per_key,
    skew_aware_join,
    get_shuffle_partitions,
)
from recordsync.plans.ranges import RangePlan
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.table import Table

BATCH_KEYS = ["load_id", "batch_no"]
OUTCOME_COLUMNS = "row_id load_id operation attempt batch_no status success in_doubt record_id error_message".split()

# Columns extracted from a row's ``result``. All three are null for a row without a result.
VERDICT_EXPRS = (
    "result.success <=> true AS accepted",
    "if(result.success, result.id, NULL) AS record_id",
    "if(result.success, NULL, result.errors) AS errors",
)


def with_status(rows: DataFrame) -> DataFrame:
    """Derive ``status``, ``success``, ``in_doubt`` and ``error_message`` from the :data:`VERDICT_EXPRS` columns."""
    return rows.withColumn(
        "error_message", when(expr("NOT accepted"), error_message(col("errors")))
    ).selectExpr(
        "* EXCEPT (accepted)",
        "CASE WHEN accepted THEN 'accepted' WHEN NOT accepted THEN 'rejected' ELSE 'in_doubt' END AS status",
        "accepted <=> true AS success",
        "accepted IS NULL AS in_doubt",
    )


def get_latest_responses(responses: DataFrame, attempt: int) -> DataFrame:
    """Return the latest ``response_id`` and ``results`` for each batch of an attempt.

    For large inputs, only batches that may have multiple responses are shuffled for deduplication.
    """
    attempt_responses = responses.where(f"attempt = {attempt:d}").select(
        *BATCH_KEYS, "response_id", "results"
    )
    if is_broadcastable(attempt_responses):
        return get_latest_per_key(attempt_responses, BATCH_KEYS, ["response_id"])
    unique_responses, duplicate_candidates = split_duplicate_candidates(
        attempt_responses, BATCH_KEYS
    )
    return unique_responses.unionByName(
        get_latest_per_key(duplicate_candidates, BATCH_KEYS, ["response_id"])
    )


def join_batch_results(
    batched_rows: DataFrame, latest_responses: DataFrame
) -> DataFrame:
    """Join each batched row to its result and add its status. Expects at most one response per batch.

    The result count is part of the join key, so a response of the wrong length matches no rows.
    The key is unique per row, so the join has no skew regardless of load or batch size.
    """
    join_keys = [*BATCH_KEYS, "batch_rows", "pos"]
    results = (
        # Compute the size in a separate projection, or every exploded row would carry the whole array.
        latest_responses.selectExpr(
            *BATCH_KEYS, "size(results) AS batch_rows", "results"
        )
        .selectExpr(*BATCH_KEYS, "batch_rows", "posexplode(results) AS (pos, result)")
        .selectExpr(*join_keys, *VERDICT_EXPRS)
    )
    return with_status(batched_rows.join(results, join_keys, "left"))


def with_created_date(
    outcomes: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Add ``created_date`` as a per-run literal, so it is identical across tasks and retries."""
    return outcomes.withColumn(
        "created_date", lit(run_time or datetime.now(timezone.utc))
    )


def mark_superseded(
    failures: DataFrame, accepted: DataFrame, key: Column, order_by: str = "row_id"
) -> DataFrame:
    """Add ``superseded_by``: the latest accepted row with the same key, unless it precedes the failure in ``order_by``.

    Retrying a superseded failure would overwrite the accepted values with stale ones.
    """
    key = key.cast("string").alias("_key")
    latest_accepted = accepted.select(
        key, col(order_by).alias("_place"), "row_id"
    ).where("_key IS NOT NULL")
    latest_accepted = latest_accepted.groupBy("_key").agg(
        F.max(struct("_place", "row_id")).alias("_newest")
    )
    joined = skew_aware_join(
        failures.select("*", key), latest_accepted, ["_key"], ["row_id"]
    )
    superseded_by = when(col("_newest._place") >= col(order_by), col("_newest.row_id"))
    return joined.withColumn("superseded_by", superseded_by).drop("_key", "_newest")


def count_outcomes(outcomes: DataFrame, *group_by: str) -> DataFrame:
    """Count total, successful, failed and in-doubt records. In-doubt records also count as failed."""
    return outcomes.groupBy(*group_by).agg(
        expr("count(success) AS total_records"),
        expr("count_if(success) AS successful_records"),
        expr("count_if(NOT success) AS failed_records"),
        expr("count_if(in_doubt) AS in_doubt_records"),
    )


@dataclass(frozen=True)
class LoadLog:
    """The job definitions, input rows and service responses for a set of loads.

    Batching and joining results each require a shuffle, so they operate on ids. A few small ``fields``
    can be included in ``original_record``; full records are joined back once at the end.
    """

    jobs: DataFrame
    rows: DataFrame
    responses: DataFrame

    @classmethod
    def read(cls, folder: DataFolder) -> "LoadLog":
        return cls(
            folder.table("load_jobs"),
            folder.table("load_rows"),
            folder.table("bulk_results"),
        )

    @cached_property
    def loads(self) -> DataFrame:
        return filter_valid_loads(self.jobs)

    @cached_property
    def slices(self) -> RangePlan:
        return plan_slices(self.rows, "row_id")

    @cached_property
    def has_unique_ids(self) -> bool:
        """Whether ``row_id`` is unique and non-null, so that joining on it neither drops nor duplicates rows."""
        ids = self.rows.select("row_id")
        partitioned_ids = (
            ids.repartition(self._partitions, "row_id") if self._partitions else ids
        )
        return (
            partitioned_ids.groupBy("row_id")
            .count()
            .where("count > 1 OR row_id IS NULL")
            .count()
            == 0
        )

    @cached_property
    def _partitions(self) -> int | None:
        """The full shuffle partition count for a large log. Ids compress so well that Spark would use too few tasks."""
        return (
            None
            if is_broadcastable(self.rows)
            else get_shuffle_partitions(self.rows.sparkSession)
        )

    def batched(self, *fields: str) -> DataFrame:
        """Assign the rows of valid loads to their first-attempt batches."""
        rows = self.rows.select("row_id", "load_id", *fields)
        packed = pack_records(rows, "row_id", "load_id") if fields else rows
        return assign_load_batches(packed, self.loads, self.slices, self._partitions)

    def first_attempt(self, *fields: str) -> DataFrame:
        """Return one first-attempt outcome per row of a valid load, including the load's columns."""
        return self._outcomes(self.batched(*fields), 1)

    def retry(
        self, previous_outcomes: DataFrame, attempt: int, *extra_columns: str
    ) -> DataFrame:
        """Return the outcomes of a retry, which rebatches the previous attempt's rejected rows.

        Only loads with a response for this attempt count as retried. In-doubt rows are never retried.
        """
        retried_load_ids = (
            self.responses.where(f"attempt = {attempt:d}").select("load_id").distinct()
        )
        rejected = previous_outcomes.where("status = 'rejected'").select(
            "row_id", "load_id", *extra_columns
        )
        retried_loads = self.loads.join(retried_load_ids, "load_id", "semi")
        return self._outcomes(
            assign_load_batches(rejected, retried_loads, self.slices), attempt
        )

    def with_records(self, outcomes: DataFrame) -> DataFrame:
        """Add each row's full ``original_record``."""
        return outcomes.drop("original_record").join(self._records(), "row_id")

    def pick_records(self, outcomes: DataFrame) -> DataFrame:
        """Like :meth:`with_records`, for a small subset of rows: prefilter the records to avoid shuffling the rest."""
        return prefiltered_join(
            outcomes.drop("original_record"), self._records(), "row_id"
        )

    def write_attempts(
        self, table: Table, last_attempt: int | None = None
    ) -> list[DataFrame]:
        """Write each attempt's outcomes in order, and return them as read back from the table.

        Each retry starts from the previous attempt's written outcomes, so it processes only the
        rows still rejected. Without ``last_attempt``, continue until no more rows are retried.
        """
        run_time = datetime.now(timezone.utc)

        def prepare_output(outcomes: DataFrame) -> DataFrame:
            return with_created_date(outcomes.select(*OUTCOME_COLUMNS), run_time)

        attempts = [table.replace(prepare_output(self.first_attempt()))]
        max_attempt = (
            last_attempt or self.responses.agg(F.max("attempt")).first()[0] or 1
        )
        for attempt in range(2, max_attempt + 1):
            if (
                last_attempt is None
                and attempts[-1].where("status = 'rejected'").isEmpty()
            ):
                break
            attempts.append(
                table.append(prepare_output(self.retry(attempts[-1], attempt)))
            )
        return attempts

    def _records(self) -> DataFrame:
        return pack_records(self.rows.drop("load_id"), "row_id")

    def _outcomes(self, batched_rows: DataFrame, attempt: int) -> DataFrame:
        outcomes = join_batch_results(
            batched_rows, get_latest_responses(self.responses, attempt)
        )
        return outcomes.withColumn("attempt", lit(attempt))


def get_final_outcomes(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Return each row's outcome from its last attempt, including the given columns.

    Only rejected rows can be retried, so the other outcomes pass through without a shuffle.
    """
    outcomes = outcomes.select("row_id", "attempt", "status", *columns)
    rejected = outcomes.where("status = 'rejected'")
    superseded = outcomes.where("attempt > 1").selectExpr(
        "row_id", "attempt - 1 AS attempt"
    )
    return outcomes.where("status <> 'rejected'").unionByName(
        rejected.join(superseded, ["row_id", "attempt"], "anti")
    )
