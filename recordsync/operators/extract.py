"""Extract selected fields of filtered records from a table, optionally split into ranges."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from recordsync.functions.text import named
from recordsync.plans.cuts import validate_num_ranges
from recordsync.plans.ranges import DEFAULT_NUM_RANGES, plan_ranges, in_range

Predicate = Column | str | None


def validate_fields(available: Sequence[str], requested: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every requested name exactly matches an available field."""
    unknown = [name for name in requested if name not in available]
    if unknown:
        raise ValueError(
            f"Unknown field {', '.join(map(repr, unknown))}; there are {', '.join(available)}"
        )


def extract(
    records: DataFrame,
    fields: Sequence[str] | None = None,
    where: Predicate = None,
    partition_field: str | None = None,
    num_ranges: int = DEFAULT_NUM_RANGES,
    split: str = "auto",
    declared_type: str | None = None,
) -> DataFrame:
    """Select ``fields``, in the given order, from the records that match the predicate.

    A partition field adds a ``range_id`` column without changing which rows are returned. The
    ranges are planned on the matching records and assigned in the same scan that reads
    them, so the table is not read once per range and nothing is shuffled. ``declared_type``
    is the partition field's type in the object's describe result.
    """
    fields = list(fields or records.columns)
    validate_fields(
        records.columns, [*fields, partition_field] if partition_field else fields
    )
    validate_num_ranges(num_ranges)
    filtered = records if where is None else records.where(where)
    columns = [named(name) for name in fields]
    if partition_field:
        plan = plan_ranges(filtered, partition_field, num_ranges, split, declared_type)
        columns.append(plan.range_id().alias("range_id"))
    return filtered.select(*columns)


def extract_range(
    records: DataFrame,
    field: str,
    start,
    end,
    fields: Sequence[str] | None = None,
    where: Predicate = None,
) -> DataFrame:
    """Return the matching records with ``start <= field < end``. None leaves that side unbounded."""
    validate_fields(records.columns, [field])
    return extract(records.where(in_range(named(field), start, end)), fields, where)


def concatenate(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def bounds(records: DataFrame, **fields: str) -> DataFrame:
    """Return one row with ``row_count``, then ``min_<label>`` and ``max_<label>`` for each ``label=field``."""
    validate_fields(records.columns, list(fields.values()))
    agg_exprs = [
        agg_func(named(field)).alias(f"{agg_func.__name__}_{label}")
        for label, field in fields.items()
        for agg_func in (F.min, F.max)
    ]
    return records.agg(count("*").alias("row_count"), *agg_exprs)
