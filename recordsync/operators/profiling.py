"""Column statistics for choosing a partition field and predicting contention in a load."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from recordsync.functions.text import named
from recordsync.operators.extract import validate_fields

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error below 1%.
_SKETCH_BITS = 14


def profile_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per field, in a single scan."""
    validate_fields(records.columns, fields)

    def build_profile(field: str):
        value = named(field)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        return struct(
            lit(field).alias("field_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return records.agg(array(*map(build_profile, fields)).alias("profiles")).select(
        inline("profiles")
    )


def find_frequent_values(
    rows: DataFrame, column: str, min_fraction: Fraction
) -> DataFrame:
    """Return the values that occur in at least ``min_fraction`` of non-null rows, with their exact ``row_count``."""
    non_null_values = rows.select(named(column)).where(named(column).isNotNull())
    min_count = math.ceil(min_fraction * non_null_values.count())
    return (
        non_null_values.groupBy(named(column))
        .agg(count("*").alias("row_count"))
        .where(col("row_count") >= min_count)
    )
