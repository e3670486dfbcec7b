"""Jobs that process the contact load log: pre-load validation, outcomes, retries and recovery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, struct

from recordsync.functions.payloads import payload
from recordsync.functions.text import field_name
from recordsync.operators import recovery
from recordsync.operators.batches import (
    assign_batches_by_parent,
    assign_load_batches,
    validate_load_requests,
)
from recordsync.operators.extract import concatenate
from recordsync.operators.matching import match_by_email
from recordsync.operators.outcomes import (
    OUTCOME_COLUMNS,
    LoadLog,
    count_outcomes,
    get_final_outcomes,
    with_created_date,
)
from recordsync.operators.preparation import split_valid_invalid
from recordsync.operators.waves import schedule_waves
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.storage import computed_once, resolve_output_folder
from recordsync.sources.table import Table, replace_tables

_OUTCOME_COLUMNS = ("status", "record_id", "error_message")


def _read_load_log(spark: SparkSession, data_dir: str) -> LoadLog:
    return LoadLog.read(DataFolder(spark, data_dir))


def _get_rejected_records(log: LoadLog, outcomes: DataFrame) -> DataFrame:
    rejected = outcomes.where("status = 'rejected'").select(
        "row_id", "load_id", "error_message"
    )
    return log.pick_records(rejected).select(*rejected.columns, "original_record.*")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each opportunity as a JSON load payload, including null fields."""
    columns = ("id", "name", "amount", "close_date", "created_date")
    record = struct(*(col(name).alias(field_name(name)) for name in columns))
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in columns))
    opportunities = DataFolder(spark, data_dir).records("Opportunity")
    return opportunities.select(
        "id", payload(record).alias("payload"), null_count.alias("null_count")
    )


def load_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate load rows against the Contact schema, write the valid rows and quarantine the rest."""
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "validation")
    rows = data.table("load_rows")
    fields = [name for name in rows.columns if name not in ("row_id", "load_id")]
    valid_rows, invalid_rows = split_valid_invalid(
        rows, fields, data.table("object_describes"), "Contact"
    )
    _, quarantined = replace_tables(
        spark, folder, clean=valid_rows, quarantine=invalid_rows
    )
    return quarantined.select("row_id", inline("problems"), "load_id")


def load_match_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match load rows without an id to existing contacts by email, to avoid creating duplicates."""
    data = DataFolder(spark, data_dir)
    matched = match_by_email(
        data.table("load_rows"), data.table("load_jobs"), data.records("Contact")
    )
    return matched.withColumnRenamed("record_id", "contact_id")


def load_batches_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each load's contacts by parent account to reduce lock contention."""
    log = _read_load_log(spark, data_dir)
    batched = assign_batches_by_parent(log.rows, log.loads, "account_id")
    return batched.select(
        "row_id", "load_id", "account_id", "batch_no", "pos", "batch_rows", "contended"
    )


def load_batch_waves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each load's batches with their predecessors and wave; batches in a wave can run in parallel."""
    log = _read_load_log(spark, data_dir)
    batched = assign_load_batches(
        log.rows.select("row_id", "load_id", "id"), log.loads, log.slices
    )
    schedule = Table(spark, resolve_output_folder(spark, out_dir, "schedule")).replace(
        schedule_waves(batched, "id")
    )
    return schedule.selectExpr(
        "load_id",
        "batch_no",
        "bigint(batch_rows) AS batch_rows",
        "bigint(size(predecessors)) AS predecessor_count",
        "int(wave) AS wave",
    )


def load_correlate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each row with its first-attempt outcome by batch number and position."""
    return (
        _read_load_log(spark, data_dir)
        .first_attempt()
        .select("row_id", "load_id", "batch_no", "pos", "status", "record_id")
    )


def stamp_outcomes(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Add the same run timestamp to every row's outcome, defaulting to the current time."""
    return with_created_date(
        _read_load_log(spark, data_dir)
        .first_attempt()
        .select("row_id", "load_id", "status"),
        run_time,
    )


def load_bulk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-row outcomes for valid loads, outcome counts per load, and the invalid load requests."""
    log = _read_load_log(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "loads")
    outcomes, _ = replace_tables(
        spark,
        folder,
        outcomes=with_created_date(
            log.with_records(log.first_attempt().select(*OUTCOME_COLUMNS))
        ),
        refused=validate_load_requests(log.jobs).where("refused IS NOT NULL"),
    )
    with_empty_loads = concatenate([outcomes, log.loads.select("load_id")])
    replace_tables(spark, folder, counts=count_outcomes(with_empty_loads, "load_id"))
    return outcomes.select(
        "row_id",
        "load_id",
        "batch_no",
        "success",
        "in_doubt",
        "record_id",
        "error_message",
        "created_date",
    )


def load_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows accepted on the first attempt with their service-assigned record ids."""
    log = _read_load_log(spark, data_dir)
    if log.has_unique_ids:
        accepted = log.with_records(log.first_attempt().where("success"))
    else:
        # Without a unique join key, these columns must be carried through batching and result correlation.
        accepted = log.first_attempt("id", "last_name", "email").where("success")
    return accepted.selectExpr(
        "row_id",
        "load_id",
        "record_id",
        "original_record.id AS sent_id",
        "original_record.last_name",
        "original_record.email",
    )


def load_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rows rejected on the first attempt with their error messages, for correction."""
    log = _read_load_log(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "rejected-rows")
    written = Table(spark, folder).replace(
        _get_rejected_records(log, log.first_attempt())
    )
    return written.select(
        "row_id",
        "load_id",
        "error_message",
        "id",
        "account_id",
        "last_name",
        "email",
        "birthdate",
    )


def load_retry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the outcomes of the first two attempts and return only those of the second.

    ``resent`` holds the second attempt's batches with the unchanged original records.
    """
    log = _read_load_log(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "retry")
    _, retry_outcomes = log.write_attempts(
        Table(spark, f"{folder}/outcomes"), last_attempt=2
    )
    batched = retry_outcomes.select("row_id", "load_id", "operation", "batch_no")
    replace_tables(
        spark,
        folder,
        resent=log.pick_records(batched),
        counts=count_outcomes(retry_outcomes, "load_id", "attempt"),
    )
    return retry_outcomes.select(*batched.columns, *_OUTCOME_COLUMNS)


def load_final_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each row's final outcome across all attempts, and write the rows that remain rejected."""
    log = _read_load_log(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "attempts")
    outcomes_table = Table(spark, f"{folder}/outcomes")
    log.write_attempts(outcomes_table)
    final_outcomes = get_final_outcomes(
        outcomes_table.read(), "load_id", "record_id", "error_message"
    )
    replace_tables(spark, folder, rejected=_get_rejected_records(log, final_outcomes))
    return final_outcomes.selectExpr(
        "row_id", "load_id", "attempt AS attempts", *_OUTCOME_COLUMNS
    )


def load_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rows with no outcome yet, split into those safe to resend and those needing verification."""
    log = _read_load_log(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "resume")
    columns = ("row_id", "load_id", "batch_no", "reason", "resend")
    with computed_once(
        log.pick_records(
            recovery.find_unfinished_rows(log).select(*columns, "operation", "pos")
        )
    ) as unfinished:
        retryable, needs_verification = replace_tables(
            spark,
            folder,
            resend=unfinished.where("resend"),
            held_back=unfinished.where("NOT resend"),
        )
    return retryable.union(needs_verification).select(*columns)


def load_in_doubt_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether in-doubt creates (sent with no response) already produced contacts, before retrying."""
    data = DataFolder(spark, data_dir)
    matches = recovery.check_in_doubt_creates(
        LoadLog.read(data),
        data.records("Contact"),
        ["last_name", "email", "account_id"],
    )
    return matches.selectExpr(
        "row_id", "load_id", "match_count", "least_id AS contact_id"
    )


def load_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accepted contacts that are missing from the target or differ from the submitted values."""
    data = DataFolder(spark, data_dir)
    return recovery.verify_target(
        LoadLog.read(data), data.records("Contact"), ["last_name", "email", "phone"]
    )


def load_double_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records created when a batch was submitted and processed twice."""
    return recovery.find_duplicate_creates(
        DataFolder(spark, data_dir).table("bulk_results")
    )
