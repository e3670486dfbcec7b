"""Plan balanced range partitions on a field and the id from a copy of the records, without querying the service."""

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, pmod
from pyspark.sql.types import LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from recordsync.functions.text import named
from recordsync.operators.extract import validate_fields, concatenate
from recordsync.operators.sequence import with_group_row_number
from recordsync.operators.skew import get_shuffle_partitions
from recordsync.plans.compound import CompoundPlan
from recordsync.plans.cuts import validate_num_ranges
from recordsync.plans.ranges import (
    DEFAULT_NUM_RANGES,
    RangePlan,
    plan_quantile_ranges,
    collect_boundaries,
    literal_array,
    range_key,
)


def plan_compound(
    records: DataFrame,
    field: str,
    num_ranges: int = DEFAULT_NUM_RANGES,
    key: str = "id",
) -> CompoundPlan:
    """Plan ranges that each stay below twice the target size, even if the field is skewed or mostly null.

    With the records sorted by the field, nulls first, a range starts at the value at each multiple of the target
    size. Any range of at least twice that size is then split evenly into subranges on the unique ``key``.
    """
    validate_num_ranges(num_ranges)
    validate_fields(records.columns, [field, key])
    slices = plan_quantile_ranges(
        records, field, get_shuffle_partitions(records.sparkSession)
    )
    offsets = list(accumulate(slices.sizes(records), initial=0))
    target_size = max(math.ceil(offsets[-1] / num_ranges), 1)
    ranges = RangePlan(
        field,
        slices.data_type,
        _compute_exact_quantiles(records, slices, offsets, target_size),
    )
    subrange_counts = [size // target_size for size in ranges.sizes(records)]
    if max(subrange_counts) < 2:
        return CompoundPlan(ranges)

    num_subranges = get(literal_array(subrange_counts, LongType()), col("range_id"))
    skewed_rows = records.select(
        ranges.range_id().alias("range_id"), named(key).alias("key")
    ).where(num_subranges > 1)
    key_slices = plan_quantile_ranges(
        skewed_rows, "key", get_shuffle_partitions(records.sparkSession)
    )
    numbered = with_group_row_number(
        skewed_rows, skewed_rows.select("range_id").distinct(), "range_id", key_slices
    )
    is_subrange_start = (col("seq") > 0) & (
        col("seq") * num_subranges % col("total_rows") < num_subranges
    )
    id_boundaries = [[] for _ in subrange_counts]
    for range_id, boundary in sorted(
        numbered.where(is_subrange_start).select("range_id", "key").collect()
    ):
        id_boundaries[range_id].append(boundary)
    return CompoundPlan(ranges, tuple(map(tuple, id_boundaries)))


def _compute_exact_quantiles(
    records: DataFrame, slices: RangePlan, offsets: list[int], target_size: int
) -> tuple:
    """Return the boundary value every ``target_size`` rows, using exact ranks from per-slice cumulative counts."""
    value = named(slices.field)
    count = col("_count")
    values = records.select(
        range_key(slices.field, slices.data_type).alias(slices.field)
    )
    value_counts = (
        values.groupBy(value)
        .agg(F.count("*").alias("_count"))
        .withColumn("_slice", slices.range_id())
    )
    offset_in_slice = (
        F.sum(count).over(Window.partitionBy("_slice").orderBy(value)) - count
    )
    ranked = value_counts.withColumn(
        "_before",
        get(literal_array(offsets, LongType()), col("_slice")) + offset_in_slice,
    )
    boundaries = ranked.where(
        (col("_before") > 0) & (pmod(-col("_before"), lit(target_size)) < count)
    )
    return tuple(sorted(collect_boundaries(boundaries.select(value), slices.data_type)))


def summarize_compound_plan(
    plan: CompoundPlan, records: DataFrame, key: str = "id"
) -> DataFrame:
    """Return each range's ``range_id``, ``range_start``, ``range_end``, ``id_start``, ``id_end`` and ``row_count``."""
    schema = StructType().add("range_id", "integer")
    for name in ("range_start", "range_end", "id_start", "id_end"):
        schema.add(
            name,
            records.schema[
                key if name.startswith("id") else plan.ranges.field
            ].dataType,
        )
    rows = [
        dict(zip(schema.names, (range_id, *bounds.values())))
        for range_id, bounds in enumerate(plan.edges())
    ]
    ranges = records.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
    counts = records.groupBy(plan.range_id(key).alias("range_id")).count()
    bounds = (F.max(name).alias(name) for name in schema.names[1:])
    row_count = coalesce(F.sum("count"), lit(0)).alias("row_count")
    return concatenate([ranges, counts]).groupBy("range_id").agg(*bounds, row_count)
