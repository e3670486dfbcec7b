"""SparkSession setup for standalone jobs. The library itself works with any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Applied only to keys not already set by spark-submit or spark-defaults.conf.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The legacy default, INT96, has no statistics, which prevents data skipping on time range filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``overrides`` taking precedence over all other settings."""
    conf = SparkConf().setAll(list((overrides or {}).items()))
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for key, value in DEFAULT_SPARK_CONF.items():
        if key not in (overrides or {}) and not spark.sparkContext.getConf().contains(
            key
        ):
            spark.conf.set(key, value)
    return spark
