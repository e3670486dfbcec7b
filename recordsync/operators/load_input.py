"""Normalize a load's input to a common schema: an integer ``row_id`` and the ``original_record``."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    raise_error,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from recordsync.functions.payloads import ABSENT_FIELDS_COLUMN, payload
from recordsync.functions.text import named
from recordsync.operators.extract import validate_fields

Records = DataFrame | Sequence[Mapping]


def with_row_id(spark: SparkSession, data: Records, order_by: str | None) -> DataFrame:
    """Return the records with a ``row_id`` that defines their order.

    ``order_by`` names a non-null integer column, which is excluded from the record.
    Without it, a list keeps its order and a DataFrame is numbered in its current order. That
    numbering is non-deterministic, so write the result out before reading it more than once.
    """
    if not isinstance(data, DataFrame):
        columns = _columns(data)
        if order_by is None:
            order_by = "_place"
            columns[order_by] = pa.array(range(len(data)), pa.int64())
        data = spark.createDataFrame(pa.table(columns))
    record = struct(*(named(name) for name in data.columns if name != order_by)).alias(
        "original_record"
    )
    if order_by is None:
        return data.select(monotonically_increasing_id().alias("row_id"), record)
    validate_fields(data.columns, [order_by])
    if not isinstance(data.schema[order_by].dataType, IntegralType):
        raise ValueError(
            f"The order of a load must be an integer column, which {order_by!r} is not"
        )
    row_id = coalesce(
        named(order_by).cast("bigint"), raise_error(f"A row has no {order_by}")
    )
    return data.select(row_id.alias("row_id"), record)


def fingerprint(df: DataFrame, with_order: bool = True) -> str:
    """Return a checksum string that identifies the input rows, independent of partitioning."""
    row_hash = xxhash64(payload(col("original_record")), *["row_id"] * with_order)
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def _columns(records: Sequence[Mapping]) -> dict[str, pa.Array]:
    """Build one Arrow array per key, casting all-null columns to string.

    A missing key must not become a null that clears the field, so if the records
    have different keys, an extra column lists each record's absent fields.
    """
    names = list(dict.fromkeys(name for record in records for name in record)) or ["id"]
    columns = {
        name: pa.array([record.get(name) for record in records]) for name in names
    }
    for name, column in columns.items():
        if pa.types.is_null(column.type):
            columns[name] = column.cast(pa.string())
    if any(len(record) < len(names) for record in records):
        columns[ABSENT_FIELDS_COLUMN] = pa.array(
            [[name for name in names if name not in record] for record in records]
        )
    return columns
