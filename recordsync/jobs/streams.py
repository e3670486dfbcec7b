"""Streaming jobs that write all available input to a table and then stop.

Rerunning a job with the same ``out_dir`` processes only new files. To run one
continuously, instantiate its class from :mod:`recordsync.streaming` and call ``start``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordsync.jobs.feed import SUPPLIED_COLUMNS
from recordsync.jobs.pages import MIRRORED_COLUMNS
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.storage import resolve_output_folder
from recordsync.streaming.feed import FeedUpsert
from recordsync.streaming.pages import MirrorSync, RecordAppender
from recordsync.streaming.responses import OutcomeSync, ProgressSync

OPPORTUNITY_SCHEMA = "Id string, Stage string, Amount decimal(18,2), CloseDate date"


def stream_pages_to_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append records from incoming opportunity pages to a typed table, processing each page once."""
    pages = DataFolder(spark, data_dir).stream("result_pages")
    output_dir = resolve_output_folder(spark, out_dir, "opportunities")
    return RecordAppender(
        pages, "Opportunity", StructType.fromDDL(OPPORTUNITY_SCHEMA), output_dir
    ).catch_up()


def stream_pages_to_mirror(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each account, handling overlapping and late-arriving pages."""
    pages = DataFolder(spark, data_dir).stream("result_pages")
    output_dir = resolve_output_folder(spark, out_dir, "account-mirror")
    latest_accounts = MirrorSync(
        pages, "Account", MIRRORED_COLUMNS, output_dir
    ).catch_up()
    return latest_accounts.select("id", *MIRRORED_COLUMNS, "modified_date", "page_id")


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the streaming feed into the accounts table. Late rows never overwrite newer changes."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir, "accounts")
    accounts = FeedUpsert(
        data.stream("account_feed"),
        data.records("Account"),
        SUPPLIED_COLUMNS,
        output_dir,
    ).catch_up()
    return accounts.select("id", *SUPPLIED_COLUMNS, "last_row_id", "change_time")


def stream_load_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each load row's outcome as responses arrive."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir, "outcomes")
    return OutcomeSync(
        data.stream("bulk_results"),
        data.table("load_jobs"),
        data.table("load_rows"),
        output_dir,
    ).catch_up()


def stream_load_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain counts of responses, faults, successes and failures per load and hour."""
    responses = DataFolder(spark, data_dir).stream("bulk_results")
    return ProgressSync(
        responses, resolve_output_folder(spark, out_dir, "progress")
    ).catch_up()
