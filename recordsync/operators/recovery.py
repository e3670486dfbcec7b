"""Recovery checks for interrupted, repeated or unacknowledged loads: find rows to resend and verify the target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    max_by,
    posexplode,
    struct,
    when,
)

from recordsync.functions.results import succeeded
from recordsync.operators.batches import creates_record
from recordsync.operators.key_filter import prefiltered_join, split_duplicate_candidates
from recordsync.operators.load_reports import compute_batch_stats
from recordsync.operators.matching import count_matches
from recordsync.operators.outcomes import BATCH_KEYS, LoadLog
from recordsync.operators.skew import get_latest_per_key, skew_aware_join

_ROWS_PER_CHUNK = 10_000


def find_unfinished_rows(log: LoadLog) -> DataFrame:
    """Return batched rows with no usable response to attempt 1, adding ``reason`` and ``resend``.

    A batch with an unusable response may still have been applied, so any of its rows that
    create a record must be checked before they are resent.
    """
    # Batch size is unbounded, so add a chunk number to the join key to avoid skew.
    last_chunk = f"(batch_rows - 1) DIV {_ROWS_PER_CHUNK}"
    unfinished_batches = compute_batch_stats(log).where("in_doubt > 0")
    chunks = unfinished_batches.selectExpr(
        *BATCH_KEYS, "responses", f"explode(sequence(0L, {last_chunk})) AS chunk"
    )
    batched_rows = log.batched("id").withColumn(
        "chunk", expr(f"pos DIV {_ROWS_PER_CHUNK}")
    )
    is_unanswered = col("responses") == 0
    return (
        batched_rows.join(chunks, [*BATCH_KEYS, "chunk"])
        .withColumns(
            {
                "reason": when(is_unanswered, "unanswered").otherwise("unusable"),
                "resend": is_unanswered | ~creates_record(batched_rows),
            }
        )
        .drop("chunk", "responses")
    )


def check_in_doubt_creates(
    log: LoadLog, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Search the target for records that in-doubt rows may have created.

    A record matches a row if all ``columns`` are equal (null-safe) and the record was
    not created before the load was submitted. Adds ``match_count`` and ``least_id``.
    """
    match_key = struct(*(f"original_record.{name}" for name in columns))
    unfinished_rows = find_unfinished_rows(log)
    in_doubt_creates = unfinished_rows.where(
        creates_record(unfinished_rows)
    ).selectExpr("row_id", "load_id", "submitted_at AS asked_at")
    probes = log.pick_records(in_doubt_creates).select(
        *in_doubt_creates.columns, match_key.alias("match_key")
    )
    target_records = target.select(
        "id", struct(*columns).alias("match_key"), "created_date"
    )
    return count_matches(probes, target_records, created_before=False)


def verify_target(log: LoadLog, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return accepted records that are ``missing`` from the target or ``different`` in ``columns``.

    If several rows were accepted for one id, the last row of the latest load holds the expected values.
    When most rows are superseded, prefiltering keeps their values out of the shuffle.
    """
    accepted_rows = log.first_attempt().where("success AND record_id IS NOT NULL")
    latest_rows = get_latest_per_key(
        accepted_rows, ["record_id"], ["submitted_at", "row_id"], columns=["row_id"]
    )
    sent_values = log.rows.select("row_id", struct(*columns).alias("sent"))
    target_values = target.select(
        col("id").alias("record_id"), struct(*columns).alias("stored")
    )
    if 2 * _estimate_record_count(log) <= log.rows.count():
        joined = prefiltered_join(latest_rows, sent_values, "row_id").join(
            target_values, "record_id", "left"
        )
    else:
        joined = latest_rows.join(target_values, "record_id", "left").join(
            sent_values, "row_id"
        )
    mismatches = joined.where("NOT stored <=> sent")
    return mismatches.selectExpr(
        "record_id", "row_id", "if(stored IS NULL, 'missing', 'different') AS problem"
    )


def _estimate_record_count(log: LoadLog) -> int:
    """Estimate how many records the first attempt wrote. Accuracy affects only the query plan, not the result."""
    ids = log.responses.where("attempt = 1").select(explode("results.id").alias("id"))
    return ids.agg(approx_count_distinct("id")).first()[0]


def find_duplicate_creates(responses: DataFrame) -> DataFrame:
    """Return the positions at which responses to the same batch report different ids.

    ``kept_id`` is the id from the latest of those responses; every other id is an ``extra_id`` to remove.
    """
    batch_keys = ["load_id", "attempt", "batch_no"]
    position_keys = [*batch_keys, "pos"]
    # Few batches have multiple responses, so shuffle and explode only their results.
    _, candidates = split_duplicate_candidates(responses, batch_keys)
    repeated_batches = (
        candidates.groupBy(*batch_keys).count().where("count > 1").select(*batch_keys)
    )
    created_ids = (
        skew_aware_join(
            candidates, repeated_batches, batch_keys, ["response_id"], "semi"
        )
        .select(
            *batch_keys, "response_id", posexplode("results").alias("pos", "result")
        )
        .where(succeeded(col("result")) & col("result.id").isNotNull())
        .groupBy(*position_keys, col("result.id").alias("extra_id"))
        .agg(F.max("response_id").alias("response_id"))
    )
    latest_ids = created_ids.groupBy(*position_keys).agg(
        max_by("extra_id", "response_id").alias("kept_id")
    )
    return (
        skew_aware_join(created_ids, latest_ids, position_keys, ["extra_id"], "inner")
        .where("extra_id <> kept_id")
        .select(*position_keys, "extra_id", "kept_id")
    )
