"""Read and write CSV, preserving quotes, line breaks, whitespace, and null versus empty strings."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

MALFORMED_COLUMN = "malformed_line"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new folder, encoding nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n", emptyValue='""').csv(folder)


def read_csv(
    spark: SparkSession, folder: str, schema: str, line_end: str = "\n"
) -> DataFrame:
    """Read CSV files whose header must match the declared schema.

    Malformed rows are kept, with their raw text in the ``malformed_line`` column.
    Multiline CSV files are not splittable, so large inputs should be delivered as
    many files.
    """
    read_schema = StructType.fromDDL(schema).add(MALFORMED_COLUMN, StringType())
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "lineSep": line_end,
        "enforceSchema": "false",
        "columnNameOfCorruptRecord": MALFORMED_COLUMN,
        # Spark converts empty fields to this sentinel and then the sentinel to null. With the
        # default sentinel, the empty string, quoted empty strings would become null too.
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(read_schema).options(**options).csv(folder)
