"""Jobs that train models on load history. A model saved in ``out_dir`` is reused instead of retrained."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from recordsync.models.causes import group_messages
from recordsync.models.forecasts import predict_rejection_risk, retry_chance
from recordsync.operators.outcomes import LoadLog
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.storage import resolve_output_folder

# Loads submitted before the cutoff are used for training; the rest are scored.
CUTOFF = datetime(2025, 12, 1, tzinfo=timezone.utc)


def predict_load_rejections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict each row's rejection risk before it is sent, for loads from ``cutoff`` onward."""
    log = LoadLog.read(DataFolder(spark, data_dir))
    return predict_rejection_risk(
        log, cutoff, resolve_output_folder(spark, out_dir, "rejection-model")
    )


def predict_retry_success(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict retry success for rejected rows in loads from ``cutoff`` onward, to choose which to resend."""
    log = LoadLog.read(DataFolder(spark, data_dir))
    return retry_chance(
        log, cutoff, resolve_output_folder(spark, out_dir, "retry-model")
    )


def group_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the service's free-text error messages into at most twenty causes."""
    return group_messages(DataFolder(spark, data_dir).table("bulk_results"))
