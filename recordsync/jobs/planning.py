"""Jobs that profile an object's data to plan the range partitioning of its extract."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordsync.functions.times import format_date, format_instant
from recordsync.operators.extract import bounds
from recordsync.operators.profiling import profile_fields
from recordsync.operators.range_planning import plan_compound, summarize_compound_plan
from recordsync.plans.adaptive import plan_adaptive_ranges
from recordsync.plans.ranges import plan_ranges
from recordsync.sources.data_folder import DataFolder


def _build_range_report(
    spark: SparkSession, data_dir: str, object_name: str, field: str, **options
) -> DataFrame:
    records = DataFolder(spark, data_dir).records(object_name)
    return plan_ranges(records, field, **options).report(records)


def field_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max creation time, close date, amount, name and id across opportunities."""
    opportunities = DataFolder(spark, data_dir).records("Opportunity")
    return bounds(
        opportunities,
        created="created_date",
        close="close_date",
        amount="amount",
        name="name",
        id="id",
    )


def partition_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per opportunity field; good partition keys have few nulls and high cardinality."""
    fields = [
        "id",
        "account_id",
        "name",
        "stage",
        "amount",
        "close_date",
        "created_date",
        "modified_date",
    ]
    return profile_fields(DataFolder(spark, data_dir).records("Opportunity"), fields)


def ranges_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition contacts into ten equal-width ``created_date`` ranges and count the rows in each."""
    return _build_range_report(spark, data_dir, "Contact", "created_date")


def ranges_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition opportunities into ten equal-width ``probability`` ranges and count the rows in each."""
    return _build_range_report(spark, data_dir, "Opportunity", "probability")


def ranges_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition accounts by name, with a boundary at every second letter, and count the rows in each range."""
    return _build_range_report(spark, data_dir, "Account", "name")


def ranges_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition contacts into ten id ranges of similar row count, which alphabetic boundaries cannot achieve."""
    return _build_range_report(spark, data_dir, "Contact", "id")


def ranges_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition opportunities on the skewed ``created_date`` column into fifty ranges of similar row count."""
    return _build_range_report(
        spark, data_dir, "Opportunity", "created_date", num_ranges=50, split="balanced"
    )


def ranges_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect ``created_date`` ranges until none contains more than 2% of the opportunities."""
    return plan_adaptive_ranges(
        DataFolder(spark, data_dir).records("Opportunity"),
        "created_date",
        Fraction(1, 50),
    )


def ranges_compound(
    spark: SparkSession, data_dir: str, num_ranges: int = 100
) -> DataFrame:
    """Partition opportunities evenly by ``created_date``, splitting by id where too many share a timestamp."""
    opportunities = DataFolder(spark, data_dir).records("Opportunity")
    return summarize_compound_plan(
        plan_compound(opportunities, "created_date", num_ranges), opportunities
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each opportunity's ``created_date`` and ``close_date`` for use in range predicates."""
    opportunities = DataFolder(spark, data_dir).records("Opportunity")
    return opportunities.select(
        "id",
        format_instant(col("created_date")).alias("created_text"),
        format_date(col("close_date")).alias("close_text"),
    )
