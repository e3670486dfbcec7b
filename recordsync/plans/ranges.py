"""Range plans that assign every row to exactly one range of the partition field.

A value equal to a boundary belongs to the upper range. The first and last ranges are open-ended,
and rows without a valid value (null, NaN, infinite) belong to the first.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timezone
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimeType,
    TimestampNTZType,
    TimestampType,
)

from recordsync.functions.field_types import TYPE_CLASSES
from recordsync.functions.numbers import finite_or_null
from recordsync.functions.text import named
from recordsync.plans.cuts import validate_num_ranges, even_cuts, letter_boundaries

DEFAULT_NUM_RANGES = 10
SPLIT_STRATEGIES = ("auto", "even", "letters", "balanced")

_TIME_TYPES = (TimestampType, TimestampNTZType, DateType, TimeType)
# Times of day are stored as strings, which sort chronologically once the trailing Z is stripped.
TIME_OF_DAY = TimeType()
_TIME_PATTERN = r"\A(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)Z\z"
_FLOAT_TYPES = (FloatType, DoubleType)
# Up to this many boundaries, chained comparisons are faster than a binary search.
_MAX_CHAINED_BOUNDARIES = 16
# Candidates sampled per tolerance interval: a gap wider than the tolerance has probability e^-20.
_CANDIDATE_DENSITY = 20


def _format_boundary(value) -> str:
    return value.isoformat() if isinstance(value, (date, time)) else str(value)


def parse_boundary(text: str, data_type: DataType):
    """Parse a serialized boundary into the Python value for ``data_type``."""
    match data_type:
        case TimestampType():
            return datetime.fromisoformat(text).astimezone(timezone.utc)
        case TimestampNTZType():
            return datetime.fromisoformat(text)
        case DateType():
            return date.fromisoformat(text)
        case TimeType():
            return time.fromisoformat(text).replace(tzinfo=None)
        case DecimalType():
            return Decimal(text)
        case IntegralType():
            return int(Decimal(text))
        case FractionalType():
            return float(text)
    return text


def _normalize_to_utc(value):
    """Convert a datetime to UTC for use in a plan, since Spark collects timestamps in the system time zone."""
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def in_range(value: Column, start=None, end=None) -> Column:
    """Build the predicate ``start <= value < end`` with literal bounds; None means unbounded."""
    predicate = value.isNotNull()
    if start is not None:
        predicate &= value >= lit(start)
    if end is not None:
        predicate &= value < lit(end)
    return predicate


@dataclass(frozen=True)
class RangePlan:
    """A range partitioning of one field, defined by the ascending boundaries in ``cuts``."""

    field: str
    data_type: DataType
    cuts: tuple

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def edges(self) -> list[tuple]:
        """Return ``(start, end)`` for each range; None means unbounded."""
        return list(zip((None, *self.cuts), (*self.cuts, None)))

    def range_id(self) -> Column:
        """Return each row's range index: the number of boundaries at or below its value."""
        value = range_key(self.field, self.data_type)
        if len(self.cuts) > _MAX_CHAINED_BOUNDARIES:
            boundaries = self._cut_array()

            def advance_binary_search(position: Column, step: Column) -> Column:
                return when(
                    get(boundaries, position + step - 1) <= value, position + step
                ).otherwise(position)

            steps = ", ".join(
                str(1 << bit) for bit in reversed(range(len(self.cuts).bit_length()))
            )
            return coalesce(
                aggregate(expr(f"array({steps})"), lit(0), advance_binary_search),
                lit(0),
            )
        cases = [
            when(value >= self._literal(boundary), index)
            for index, boundary in enumerate(self.cuts, 1)
        ]
        return coalesce(*reversed(cases), lit(0))

    def holds(self, first: int, last: int) -> Column:
        """Build a predicate for ranges ``first`` through ``last`` that can be pushed down to the scan."""
        start = self.edges()[first][0]
        end = self.edges()[last][1]
        value = named(self.field)
        in_bounds = in_range(
            value,
            *(
                bound if bound is None else self._literal(bound)
                for bound in (start, end)
            ),
        )
        is_invalid = range_key(self.field, self.data_type).isNull()
        return in_bounds | is_invalid if first == 0 else in_bounds & ~is_invalid

    def sizes(self, records: DataFrame) -> list[int]:
        """Return the exact row count of each range."""
        counts = dict(
            records.groupBy(self.range_id().alias("range_id")).count().collect()
        )
        return [counts.get(range_id, 0) for range_id in range(len(self))]

    def report(self, records: DataFrame) -> DataFrame:
        """Return ``range_id``, ``range_start``, ``range_end`` and ``row_count`` per range, including empty ones."""
        all_ranges = records.sparkSession.range(0, len(self), 1, 1).selectExpr(
            "int(id)", "0"
        )
        rows = records.select(
            self.range_id().alias("range_id"), lit(1).alias("n")
        ).union(all_ranges)
        boundaries = self._cut_array()
        range_id = col("range_id")
        return (
            rows.groupBy("range_id")
            .agg(F.sum("n").alias("row_count"))
            .select(
                range_id,
                get(boundaries, range_id - 1).alias("range_start"),
                get(boundaries, range_id).alias("range_end"),
                "row_count",
            )
        )

    def to_json(self) -> dict:
        field = StructField(self.field, self.data_type)
        return {
            "field": field.jsonValue(),
            "cuts": [_format_boundary(boundary) for boundary in self.cuts],
        }

    @classmethod
    def from_json(cls, data: dict) -> "RangePlan":
        field = StructField.fromJson(data["field"])
        return cls(
            field.name,
            field.dataType,
            tuple(
                parse_boundary(boundary, field.dataType) for boundary in data["cuts"]
            ),
        )

    def _literal(self, boundary) -> Column:
        return lit(_format_boundary(boundary)).cast(self._column_type())

    def _cut_array(self) -> Column:
        return literal_array(self.cuts, self._column_type())

    def _column_type(self) -> DataType:
        return StringType() if self.data_type == TIME_OF_DAY else self.data_type


def literal_array(values: Sequence, data_type: DataType) -> Column:
    """Build a constant array from a single JSON string, since creating one literal per element is slow."""
    values_json = json.dumps([_format_boundary(value) for value in values])
    return F.from_json(lit(values_json), "array<string>").cast(ArrayType(data_type))


def range_key(field: str, data_type: DataType) -> Column:
    """Return a row's partition key, or null if its value cannot be compared with the boundaries."""
    if data_type == TIME_OF_DAY:
        return nullif(regexp_extract(named(field), _TIME_PATTERN, 1), lit(""))
    return (
        finite_or_null(named(field))
        if isinstance(data_type, _FLOAT_TYPES)
        else named(field)
    )


def collect_boundaries(df: DataFrame, data_type: DataType) -> list:
    """Collect a small DataFrame of boundaries to the driver, in the representation used by plans."""
    values = [value for row in df.collect() for value in row]
    if data_type == TIME_OF_DAY:
        return [value and parse_boundary(value, data_type) for value in values]
    return (
        [_normalize_to_utc(value) for value in values]
        if isinstance(data_type, TimestampType)
        else values
    )


def plan_ranges(
    records: DataFrame,
    field: str,
    num_ranges: int = DEFAULT_NUM_RANGES,
    split: str = "auto",
    declared_type: str | None = None,
) -> RangePlan:
    """Build a range plan that partitions ``records`` on ``field``.

    ``even`` creates equal-width temporal or numeric ranges, ``letters`` splits alphabetically,
    and ``balanced`` creates ranges with similar row counts. ``auto`` chooses by data type:
    even for times and numbers, balanced for ids, otherwise letters. A string field is treated as
    a time of day or an id based on ``declared_type``; without one, ids are inferred from the field name.
    """
    validate_num_ranges(num_ranges)
    if field not in records.columns:
        raise ValueError(f"Unknown partition field {field!r}")
    if split not in SPLIT_STRATEGIES:
        raise ValueError(
            f"Unknown split {split!r}; there are {', '.join(SPLIT_STRATEGIES)}"
        )
    data_type = records.schema[field].dataType
    if declared_type == "time" and isinstance(data_type, StringType):
        data_type = TIME_OF_DAY
    is_string = isinstance(data_type, StringType)
    if not is_string and not isinstance(data_type, (NumericType, *_TIME_TYPES)):
        raise ValueError(
            f"Cannot split on {field!r}, which is {data_type.simpleString()}"
        )
    if split == "auto":
        is_id = (
            declared_type in TYPE_CLASSES["id"]
            if declared_type
            else field == "id" or field.endswith(("_id", "Id"))
        )
        split = "even" if not is_string else "balanced" if is_id else "letters"
    if split == ("even" if is_string else "letters"):
        raise ValueError(
            f"The {split} split does not suit {field!r}, which is {data_type.simpleString()}"
        )

    if num_ranges == 1:
        return RangePlan(field, data_type, ())
    if split == "letters":
        return RangePlan(field, data_type, tuple(letter_boundaries(num_ranges)))
    if split == "balanced":
        return plan_quantile_ranges(records, field, num_ranges)
    value = range_key(field, data_type)
    low, high = collect_boundaries(records.agg(F.min(value), F.max(value)), data_type)
    boundaries = even_cuts(low, high, num_ranges, getattr(data_type, "scale", 0))
    return RangePlan(field, data_type, tuple(boundaries))


def plan_quantile_ranges(
    records: DataFrame, field: str, num_ranges: int, tolerance: float | None = None
) -> RangePlan:
    """Build a plan with quantile boundaries drawn from the field's values. Equal values are never split.

    Each boundary's rank error is at most ``tolerance`` of all rows, by default a tenth of a
    range. Unlike quantile sketches, which are numeric only, this supports any orderable type: it
    samples candidates, with the sample size set by the tolerance, and selects among them by exact counts.
    """
    data_type = records.schema[field].dataType
    values = records.select(range_key(field, data_type).alias(field)).where(
        named(field).isNotNull()
    )
    total_rows = values.count()
    if total_rows == 0:
        return RangePlan(field, data_type, ())
    sample_size = _CANDIDATE_DENSITY / (tolerance or 0.1 / num_ranges)
    sample = values.sample(min(1.0, sample_size / total_rows), seed=0)
    candidate_plan = RangePlan(
        field, data_type, tuple(sorted(set(collect_boundaries(sample, data_type))))
    )
    cumulative_counts = list(accumulate(candidate_plan.sizes(values)))[:-1]
    selected_indices = (
        bisect_right(cumulative_counts, total_rows * i / num_ranges) - 1
        for i in range(1, num_ranges)
    )
    return RangePlan(
        field,
        data_type,
        tuple(candidate_plan.cuts[max(index, 0)] for index in selected_indices),
    )
