"""Report counts per load and batch, and error and latency metrics from the responses.

None of these reports needs row numbering. A load's row count determines the size of each
of its batches, which is enough to tell whether a response is usable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
)

from recordsync.functions.results import (
    count_successes,
    error_cause,
    error_message,
    succeeded,
)
from recordsync.operators.batches import validate_load_requests, with_defaults
from recordsync.operators.outcomes import BATCH_KEYS, LoadLog
from recordsync.operators.skew import (
    get_latest_per_key,
    skew_aware_join,
    get_shuffle_partitions,
)
from recordsync.sources.pages import deduplicate_pages

_BATCH_ROWS_EXPR = "least(batch_size, total_records - batch_no * bigint(batch_size))"
_BATCHES_PER_CHUNK = 10_000
_LATENCY_PERCENTILES = (50, 95, 99)
_LATENCY_ACCURACY = 2_000


def _count_rows_per_load(log: LoadLog) -> DataFrame:
    return log.rows.groupBy("load_id").agg(count("*").alias("total_records"))


def _summarize_first_attempt(responses: DataFrame) -> DataFrame:
    """Count each batch's ``responses`` in attempt 1, and the ``results`` and ``successes`` of the latest one."""
    result_counts = responses.where("attempt = 1").select(
        *BATCH_KEYS,
        "response_id",
        array_size("results").alias("results"),
        count_successes(col("results")).alias("successes"),
    )
    return get_latest_per_key(
        result_counts, BATCH_KEYS, ["response_id"], count("*").alias("responses")
    )


def summarize_loads(log: LoadLog) -> DataFrame:
    """Return each load's record counts for attempt 1. An invalid load has only its ``refused`` reason and total."""
    loads = (
        validate_load_requests(log.jobs)
        .join(_count_rows_per_load(log), "load_id", "left")
        .fillna({"total_records": 0})
    )
    batch_counts = _summarize_first_attempt(log.responses)
    joined = skew_aware_join(
        batch_counts,
        loads,
        ["load_id"],
        ["batch_no"],
        "inner",
        sample_from=log.responses,
    )
    usable = joined.where(f"batch_no >= 0 AND results = {_BATCH_ROWS_EXPR}")
    load_totals = usable.groupBy("load_id").agg(
        F.sum("results").alias("answered"), F.sum("successes").alias("accepted")
    )
    return (
        loads.join(load_totals, "load_id", "left")
        .fillna({"answered": 0, "accepted": 0})
        .selectExpr(
            "load_id",
            "refused",
            "total_records",
            "if(refused IS NULL, accepted, NULL) AS successful_records",
            "if(refused IS NULL, total_records - accepted, NULL) AS failed_records",
            "if(refused IS NULL, total_records - answered, NULL) AS in_doubt_records",
        )
    )


def compute_batch_stats(log: LoadLog) -> DataFrame:
    """Return the size, outcome counts and response count of every batch in attempt 1, even with no response."""
    loads = log.loads.join(_count_rows_per_load(log), "load_id").withColumn(
        "last_batch", expr("(total_records - 1) DIV batch_size")
    )
    # Generate batch numbers in chunks, so a large load does not build one huge array in a single task.
    chunks = loads.selectExpr(
        "*", f"explode(sequence(0L, last_batch, {_BATCHES_PER_CHUNK}L)) AS chunk"
    )
    batches = (
        chunks.repartition(
            get_shuffle_partitions(loads.sparkSession), "load_id", "chunk"
        )
        .selectExpr(
            "*",
            f"explode(sequence(chunk, least(chunk + {_BATCHES_PER_CHUNK - 1}, last_batch))) AS batch_no",
        )
        .selectExpr(
            "load_id", "int(batch_no) AS batch_no", f"{_BATCH_ROWS_EXPR} AS batch_rows"
        )
    )
    return (
        batches.join(_summarize_first_attempt(log.responses), BATCH_KEYS, "left")
        .withColumn("usable", expr("results <=> batch_rows"))
        .selectExpr(
            *BATCH_KEYS,
            "batch_rows",
            "if(usable, bigint(successes), 0) AS succeeded",
            "if(usable, batch_rows - successes, 0) AS rejected",
            "if(usable, 0, batch_rows) AS in_doubt",
            "coalesce(responses, 0) AS responses",
        )
    )


def _get_failed_results(responses: DataFrame, *keep_cols: str) -> DataFrame:
    results = responses.select(*keep_cols, posexplode("results").alias("pos", "result"))
    return results.where(~succeeded(col("result"))).select(
        *keep_cols, "pos", "result.errors"
    )


def format_error_lines(responses: DataFrame) -> DataFrame:
    """Return every failed result of every response, with its errors formatted as a single line."""
    return _get_failed_results(responses, "response_id").select(
        "response_id",
        "pos",
        error_message(col("errors")).alias("error_message"),
        coalesce(array_size("errors"), lit(0)).alias("error_count"),
    )


def summarize_errors(responses: DataFrame) -> DataFrame:
    """Count the errors in each batch's latest response by attempt and cause, with an example message for each."""
    failed_results = F.filter("results", lambda result: ~succeeded(result)).alias(
        "results"
    )
    attempt_keys = [*BATCH_KEYS, "attempt"]
    latest = get_latest_per_key(
        responses.select(*attempt_keys, "response_id", failed_results),
        attempt_keys,
        ["response_id"],
    )
    messages = _get_failed_results(latest, "load_id", "attempt").select(
        "load_id", "attempt", explode_outer("errors.message").alias("message")
    )
    return (
        messages.groupBy(
            "attempt", error_cause(col("message")).alias("cause"), "load_id"
        )
        .agg(count("*").alias("errors"), F.min("message").alias("example"))
        .groupBy("attempt", "cause")
        .agg(
            F.sum("errors").alias("error_count"),
            count("*").alias("load_count"),
            F.min("example").alias("example"),
        )
    )


def _truncate_to_hour(timestamp_col: str) -> Column:
    return expr(
        f"timestamp_seconds(unix_seconds({timestamp_col}) - pmod(unix_seconds({timestamp_col}), 3600))"
    )


def compute_hourly_progress(responses: DataFrame) -> DataFrame:
    """Count responses, faults and results per load and UTC hour of ``sent_at``. All counts are additive."""
    successes = count_successes(col("results"))
    return responses.groupBy(
        "load_id", _truncate_to_hour("sent_at").alias("hour_start")
    ).agg(
        count("*").alias("responses"),
        count_if(isnull("results")).alias("faults"),
        F.sum(successes).alias("succeeded"),
        F.sum(coalesce(array_size("results"), lit(0)) - successes).alias("failed"),
    )


def compute_latency_percentiles(jobs: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 response latency by operation and batch size."""
    latencies = responses.where("results IS NOT NULL").selectExpr(
        "response_id",
        "load_id",
        "unix_micros(received_at) - unix_micros(sent_at) AS micros",
    )
    quantiles = [percentile / 100 for percentile in _LATENCY_PERCENTILES]
    latency_ms = expr("(micros - pmod(micros, 1000)) DIV 1000")
    return (
        skew_aware_join(
            latencies, with_defaults(jobs), ["load_id"], ["response_id"], "inner"
        )
        .groupBy("operation", "batch_size")
        .agg(
            count("*").alias("responses"),
            percentile_approx(latency_ms, quantiles, _LATENCY_ACCURACY).alias("found"),
        )
        .selectExpr(
            "* EXCEPT (found)",
            *(f"found[{i}] AS p{p}_ms" for i, p in enumerate(_LATENCY_PERCENTILES)),
        )
    )


def count_hourly_calls(
    pages: DataFrame, responses: DataFrame, period_hours: int = 24
) -> DataFrame:
    """Count pages fetched, batches sent and the rolling ``period_hours`` call total for each UTC hour with API calls.

    Each hour's count is exploded to the following hours, which avoids an unpartitioned window.
    """
    if period_hours < 1:
        raise ValueError(f"The period must be at least one hour, not {period_hours}")
    fetches = deduplicate_pages(pages.select("page_id", "fetched_at")).select(
        _truncate_to_hour("fetched_at"), lit(True)
    )
    calls = fetches.union(
        responses.select(_truncate_to_hour("sent_at"), lit(False))
    ).toDF("hour_start", "is_fetch")
    hourly_counts = calls.groupBy("hour_start").agg(
        count_if("is_fetch").alias("fetched"), count("*").alias("calls")
    )
    return (
        hourly_counts.withColumn(
            "later", explode(sequence(lit(0), lit(period_hours - 1)))
        )
        .groupBy(
            expr(
                "timestamp_seconds(unix_seconds(hour_start) + 3600 * later) AS hour_start"
            )
        )
        .agg(
            expr("sum(fetched) FILTER (WHERE later = 0) AS pages_fetched"),
            expr("sum(calls - fetched) FILTER (WHERE later = 0) AS batches_sent"),
            expr("sum(calls) AS period_calls"),
        )
        .where("pages_fetched IS NOT NULL")
    )
