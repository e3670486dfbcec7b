"""Jobs that process the service's object schema metadata (describe results)."""

from pyspark.sql import DataFrame, SparkSession

from recordsync.operators.catalog import (
    classify_fields,
    build_field_catalog,
    detect_schema_changes,
)
from recordsync.operators.page_checks import check_conformance
from recordsync.sources.data_folder import DataFolder


def describe_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each object's fields from its latest describe result."""
    return build_field_catalog(DataFolder(spark, data_dir).table("object_describes"))


def classify_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each declared field as a time, number, id or string for range partitioning."""
    return classify_fields(DataFolder(spark, data_dir).table("object_describes"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fields that were added, were removed or changed type between consecutive describe results."""
    return detect_schema_changes(DataFolder(spark, data_dir).table("object_describes"))


def catalog_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undeclared fields in extracted records, and values that do not match their declared type."""
    data = DataFolder(spark, data_dir)
    return check_conformance(data.table("result_pages"), data.table("object_describes"))
