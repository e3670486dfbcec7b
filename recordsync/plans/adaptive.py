"""Adaptive time ranges, bisected until each is small enough to fetch in one query."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_seconds, unix_seconds
from pyspark.sql.types import LongType

from recordsync.functions.text import named
from recordsync.plans.ranges import RangePlan

_COLUMNS = {
    "range_start": pa.int64(),
    "range_end": pa.int64(),
    "depth": pa.int32(),
    "row_count": pa.int64(),
}


def _bisect_range(
    start: int, end: int, should_split: Callable[[int, int], bool], depth: int = 0
) -> Iterator[tuple[int, int, int]]:
    if end - start > 1 and should_split(start, end):
        midpoint = (start + end) // 2
        yield from _bisect_range(start, midpoint, should_split, depth + 1)
        yield from _bisect_range(midpoint, end, should_split, depth + 1)
    else:
        yield start, end, depth


def _compute_leaf_ranges(
    epoch_seconds: DataFrame, max_fraction: Fraction
) -> list[tuple[int, int, int, int]]:
    # Quantiles are at most max_fraction / 3 apart with a relative error of at most max_fraction / 6,
    # so every oversized range contains one. The sketch returns the exact minimum and maximum.
    steps = math.ceil(3 / max_fraction)
    probabilities = [step / steps for step in range(steps + 1)]
    quantiles = [
        int(second)
        for second in epoch_seconds.approxQuantile("second", probabilities, 0.5 / steps)
    ]
    if not quantiles:
        return []
    lower_bound = quantiles[0]
    upper_bound = quantiles[-1] + 1

    def contains_quantile(start: int, end: int) -> bool:
        return bisect_left(quantiles, start) < bisect_left(quantiles, end)

    boundaries = [
        start
        for start, _, _ in _bisect_range(lower_bound, upper_bound, contains_quantile)
    ] + [upper_bound]
    row_counts = RangePlan("second", LongType(), tuple(boundaries)).sizes(epoch_seconds)
    cumulative_counts = dict(zip(boundaries, accumulate(row_counts)))

    def is_oversized(start: int, end: int) -> bool:
        return (
            cumulative_counts[end] - cumulative_counts[start]
            > max_fraction * cumulative_counts[upper_bound]
        )

    return [
        (start, end, depth, cumulative_counts[end] - cumulative_counts[start])
        for start, end, depth in _bisect_range(lower_bound, upper_bound, is_oversized)
    ]


def plan_adaptive_ranges(
    records: DataFrame, field: str, max_fraction: Fraction
) -> DataFrame:
    """Bisect a timestamp field's span at whole seconds while a range exceeds ``max_fraction`` of the rows.

    Returns ``range_start``, ``range_end``, ``depth`` and ``row_count``. Rows with a null
    timestamp are not counted, and a one-second range may remain oversized.

    Bisecting level by level would scan the column about thirty times. Two scans suffice: a
    quantile sketch finds potentially oversized ranges, and one exact count over their boundaries
    confirms them. The number of boundaries depends on ``max_fraction``, not on the data size.
    """
    if not 0 < max_fraction <= 1:
        raise ValueError(
            f"The share must lie above 0 and be at most 1, not {max_fraction}"
        )
    epoch_seconds = records.select(unix_seconds(named(field)).alias("second")).where(
        "second IS NOT NULL"
    )
    ranges = [
        dict(zip(_COLUMNS, values))
        for values in _compute_leaf_ranges(epoch_seconds, Fraction(max_fraction))
    ]
    plan = records.sparkSession.createDataFrame(
        pa.Table.from_pylist(ranges, pa.schema(_COLUMNS))
    )
    return plan.withColumns(
        {name: timestamp_seconds(name) for name in ("range_start", "range_end")}
    )
