"""Jobs that process the raw JSON result pages landed by extracts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordsync.operators import mirror
from recordsync.operators.page_checks import (
    audit_pages,
    infer_field_types,
    find_page_gaps,
)
from recordsync.operators.records import (
    explode_child_records,
    clean_records,
    flatten_parent,
    write_records,
)
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.pages import filter_pages_by_object, parse_pages
from recordsync.sources.storage import resolve_output_folder
from recordsync.sources.table import Table

ACCOUNT_SCHEMA = """
    Id string, Name string, Industry string, AnnualRevenue decimal(18,2), Employees bigint,
    CreatedDate timestamp, ModifiedDate timestamp"""
MIRRORED_COLUMNS = ("name", "industry")
INITIAL_WATERMARK = datetime(2025, 12, 1, tzinfo=timezone.utc)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("result_pages")


def _read_account_observations(
    spark: SparkSession, data_dir: str, columns=MIRRORED_COLUMNS
) -> DataFrame:
    schema = mirror.version_schema(columns)
    return mirror.sightings(
        parse_pages(
            filter_pages_by_object(_read_pages(spark, data_dir), "Account"), schema
        ),
        schema,
    )


def records_to_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the records from account pages to a typed table and quarantine malformed pages."""
    pages = filter_pages_by_object(_read_pages(spark, data_dir), "Account")
    return write_records(
        pages,
        StructType.fromDDL(ACCOUNT_SCHEMA),
        resolve_output_folder(spark, out_dir, "account-records"),
    )


def strip_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all objects as JSON, with service metadata removed at every nesting level."""
    return clean_records(_read_pages(spark, data_dir).select("page_id", "body"))


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each object's schema from all its records, for use when no schema is declared."""
    return infer_field_types(_read_pages(spark, data_dir))


def extract_parent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten contact records and their nested parent account fields."""
    return flatten_parent(
        filter_pages_by_object(_read_pages(spark, data_dir), "Contact"),
        StructType.fromDDL("Id string, LastName string, AccountId string"),
        parent="Account",
        parent_schema=StructType.fromDDL("Name string, Industry string"),
    )


def extract_child_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the opportunities nested in account records into rows, flagging truncated lists."""
    return explode_child_records(
        filter_pages_by_object(_read_pages(spark, data_dir), "Account"),
        parent="Account",
        relation="Opportunities",
        child_schema=StructType.fromDDL(
            "Id string, Stage string, Amount decimal(18,2)"
        ),
    )


def extract_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each query's result pages for completeness before the extract is used."""
    return audit_pages(_read_pages(spark, data_dir))


def extract_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranges of missing or incomplete pages, so that only those are refetched."""
    return find_page_gaps(_read_pages(spark, data_dir))


def extract_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the account mirror with the records changed since its watermark.

    The first run bootstraps the mirror from the landed pages; later runs continue from the previous output.
    """
    return mirror.refresh_mirror(
        Table(spark, resolve_output_folder(spark, out_dir, "account-mirror")),
        DataFolder(spark, data_dir).records("Account"),
        columns=["name"],
        first_mirror=lambda: mirror.get_latest_versions(
            _read_account_observations(spark, data_dir, ["name"])
        ),
        first_watermark=INITIAL_WATERMARK,
    )


def extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile extracted accounts with the source to find missing, stale, mismatched or deleted records."""
    latest_versions = mirror.get_latest_versions(
        _read_account_observations(spark, data_dir)
    )
    return mirror.reconcile(
        latest_versions,
        DataFolder(spark, data_dir).records("Account"),
        MIRRORED_COLUMNS,
    )


def record_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each account's name and industry."""
    history = mirror.build_scd2_history(
        _read_account_observations(spark, data_dir), MIRRORED_COLUMNS
    )
    return Table(
        spark, resolve_output_folder(spark, out_dir, "account-history")
    ).replace(history)
