"""Object extract jobs: full, filtered, range-partitioned and query-based extracts, and file exports."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from recordsync.functions.numbers import MONEY_TYPE
from recordsync.operators.export import describe_files, export, export_objects
from recordsync.operators.extract import Predicate, concatenate, extract, extract_range
from recordsync.operators.paths import Relation, extract_paths
from recordsync.operators.resumable import ResumableExtract, resumable_table_extract
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.schemas import OBJECT_TABLES
from recordsync.sources.storage import resolve_output_folder

RELATIONS = {
    "Contact": {"Account": Relation("AccountId", "Account")},
    "Opportunity": {"Account": Relation("AccountId", "Account")},
    "Account": {"Parent": Relation("ParentId", "Account")},
}
# Pre-aggregate opportunities per account so that large accounts do not skew the join.
DEALS_BY_INDUSTRY_SQL = """
    WITH per_account AS (
        SELECT account_id, year(close_date) AS close_year, count(*) AS deals, sum(amount) AS amount
        FROM Opportunity
        WHERE close_date >= :since AND stage <> :excluded
        GROUP BY ALL
    )
    SELECT industry, close_year, sum(deals) AS opportunity_count, count(*) AS account_count,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
    FROM per_account JOIN Account ON Account.id = per_account.account_id
    GROUP BY ALL
"""


def extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a call list of contacts born before 1980 or without an email."""
    return extract(
        DataFolder(spark, data_dir).records("Contact"),
        [
            "id",
            "account_id",
            "last_name",
            "email",
            "birthdate",
            "call_time",
            "created_date",
        ],
        where="birthdate < DATE '1980-01-01' OR email IS NULL",
    )


def extract_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each account's id, name and external key, pruning all other columns from the scan."""
    return extract(
        DataFolder(spark, data_dir).records("Account"), ["id", "name", "external_key"]
    )


def extract_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all columns for active accounts with at least 100 employees."""
    return extract(
        DataFolder(spark, data_dir).records("Account"),
        where="is_active AND employees >= 100",
    )


def extract_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract opportunities that are won or close in 2025 or later, partitioned into ten ranges by amount."""
    return extract(
        DataFolder(spark, data_dir).records("Opportunity"),
        ["id", "stage", "amount", "close_date"],
        where="stage = 'Won' OR close_date >= DATE '2025-01-01'",
        partition_field="amount",
    )


def extract_query(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 1, 1),
    excluded_stage: str = "Lost",
) -> DataFrame:
    """Aggregate opportunities by industry and close year using a parameterized SQL query."""
    return DataFolder(spark, data_dir).query(
        DEALS_BY_INDUSTRY_SQL, {"since": since, "excluded": excluded_stage}
    )


def range_filter_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract contacts with a missing email or phone within a single ``created_date`` range."""
    return extract_range(
        DataFolder(spark, data_dir).records("Contact"),
        "created_date",
        start=datetime(2021, 3, 14, 2, 20, tzinfo=timezone.utc),
        end=datetime(2024, 1, 1, tzinfo=timezone.utc),
        fields=["id", "email", "phone", "created_date"],
        where="email IS NULL OR phone IS NULL",
    )


def range_filter_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract opportunities in the Won or Proposal stage within a single ``amount`` range."""
    return extract_range(
        DataFolder(spark, data_dir).records("Opportunity"),
        "amount",
        start=Decimal("5000.00"),
        end=Decimal("25000.00"),
        fields=["id", "stage", "amount"],
        where="stage IN ('Won', 'Proposal')",
    )


def range_filter_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract accounts with names in the range from G up to N."""
    return extract_range(
        DataFolder(spark, data_dir).records("Account"), "name", "G", "N", ["id", "name"]
    )


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the extracts of won, large and undated opportunities, keeping duplicates."""
    opportunities = DataFolder(spark, data_dir).records("Opportunity")
    return concatenate(
        [
            extract(opportunities, ["id", "stage", "amount"], "stage = 'Won'"),
            extract(opportunities, ["close_date", "amount", "id"], "amount >= 100000"),
            extract(opportunities, ["amount", "stage", "id"], "close_date IS NULL"),
        ]
    )


def open_orders_by_segment(
    spark: SparkSession, data_dir: str, num_ranges: int = 10
) -> DataFrame:
    """Report open order count and revenue per market segment from a range-partitioned extract."""
    data = DataFolder(spark, data_dir)
    orders = extract(
        data.table("orders"),
        ["o_custkey", "o_totalprice"],
        "o_orderstatus = 'O'",
        "o_orderdate",
        num_ranges,
    )
    customer_totals = orders.groupBy(col("o_custkey").alias("c_custkey")).agg(
        count("*").alias("orders"),
        F.sum(col("o_totalprice").try_cast(MONEY_TYPE)).alias("revenue"),
    )
    return (
        customer_totals.join(data.table("customer"), "c_custkey")
        .groupBy("c_mktsegment")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )


def extract_by_time_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract contacts in ten equal-width ranges of ``call_time``, a time of day stored as a string."""
    contacts = DataFolder(spark, data_dir).records("Contact")
    return extract(
        contacts, ["id", "call_time"], partition_field="call_time", declared_type="time"
    )


def extract_path_fields(
    spark: SparkSession, data_dir: str, where: Predicate = None
) -> DataFrame:
    """Extract contacts with fields from their account and its parent account."""
    paths = [
        "Id",
        "LastName",
        "Account.Name",
        "Account.AnnualRevenue",
        "Account.CreatedDate",
        "Account.Parent.Name",
    ]
    return extract_paths(
        DataFolder(spark, data_dir), "Contact", paths, RELATIONS, where
    )


def extract_to_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each account's id and name to Parquet, partitioned into ten ranges by ``created_date``."""
    folder = resolve_output_folder(spark, out_dir, "account-names")
    return export(
        DataFolder(spark, data_dir),
        "Account",
        folder,
        fields=["id", "name"],
        partition_field="created_date",
    )


def export_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all columns of won opportunities to Parquet without range partitioning."""
    folder = resolve_output_folder(spark, out_dir, "won-opportunities")
    return export(
        DataFolder(spark, data_dir), "Opportunity", folder, where="stage = 'Won'"
    )


def extract_many_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each object to its own folder and return the export manifest."""
    return export_objects(
        DataFolder(spark, data_dir),
        list(OBJECT_TABLES),
        resolve_output_folder(spark, out_dir, "objects"),
    )


def extract_empty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export an empty extract and describe its files to show that the schema is preserved."""
    folder = resolve_output_folder(spark, out_dir, "empty-extract")
    created_date = col("created_date")
    cutoff = datetime(2025, 1, 1, tzinfo=timezone.utc)
    export(
        DataFolder(spark, data_dir),
        "Opportunity",
        folder,
        fields=["id", "amount", "probability", "close_date", "created_date"],
        where=(created_date < cutoff) & (created_date > cutoff),
        partition_field="created_date",
        keep_range_id=False,
    )
    return describe_files(spark, folder)


def start_contact_extract(data: DataFolder, folder: str) -> ResumableExtract:
    """Create a resumable contact extract that continues from any progress saved in ``folder``."""
    return resumable_table_extract(
        data.records("Contact"), folder, ["id", "last_name", "email"], "created_date"
    )


def extract_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ranges_per_step: int = 3,
) -> DataFrame:
    """Extract contacts by range, fetching only the missing ranges if ``out_dir`` holds an interrupted run.

    An interruption loses at most one step of ``ranges_per_step`` ranges. Each step costs one scan.
    """
    folder = resolve_output_folder(spark, out_dir, "contact-extract")
    return start_contact_extract(DataFolder(spark, data_dir), folder).run(
        ranges_per_step
    )
