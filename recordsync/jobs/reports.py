"""Jobs that report load metrics, used to tune batch sizes and prioritize fixes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from recordsync.operators import load_reports
from recordsync.operators.outcomes import LoadLog
from recordsync.operators.profiling import find_frequent_values
from recordsync.sources.data_folder import DataFolder


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's total, successful and failed records, or report why the load was rejected."""
    return load_reports.summarize_loads(LoadLog.read(DataFolder(spark, data_dir)))


def load_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows, record results and responses."""
    return load_reports.compute_batch_stats(LoadLog.read(DataFolder(spark, data_dir)))


def error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the errors of each unsuccessful result as a single line."""
    return load_reports.format_error_lines(
        DataFolder(spark, data_dir).table("bulk_results")
    )


def load_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count record rejections by attempt and cause across all loads."""
    return load_reports.summarize_errors(
        DataFolder(spark, data_dir).table("bulk_results")
    )


def batch_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the service's batch latency percentiles by operation and batch size."""
    data = DataFolder(spark, data_dir)
    return load_reports.compute_latency_percentiles(
        data.table("load_jobs"), data.table("bulk_results")
    )


def service_call_usage(
    spark: SparkSession, data_dir: str, period_hours: int = 24
) -> DataFrame:
    """Count service calls per hour and over a rolling ``period_hours`` window, for API quota planning."""
    data = DataFolder(spark, data_dir)
    return load_reports.count_hourly_calls(
        data.table("result_pages"), data.table("bulk_results"), period_hours
    )


def hot_parent_keys(
    spark: SparkSession, data_dir: str, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find accounts referenced by enough load rows to cause lock contention between batches."""
    hot_keys = find_frequent_values(
        DataFolder(spark, data_dir).table("load_rows"), "account_id", min_share
    )
    return hot_keys.withColumnRenamed("row_count", "row_estimate")
