"""Range boundaries computed from a field's minimum and maximum, for sources that cannot be sampled.

``k`` ascending boundaries define ``k + 1`` ranges. Boundaries have the field's data type, so range
predicates need no cast and can be pushed down to the scan.
"""

import logging
import math
import string
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import pairwise
from os.path import commonprefix

_MICROSECOND = timedelta(microseconds=1)
# The base-62 alphabet of record ids, in code point order.
_ID_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ID_PLACES = 8

logger = logging.getLogger("recordsync")


def validate_num_ranges(num_ranges: int) -> None:
    if (
        isinstance(num_ranges, bool)
        or not isinstance(num_ranges, int)
        or num_ranges < 1
    ):
        raise ValueError(
            f"The number of ranges must be a whole number of at least 1, not {num_ranges!r}"
        )


def even_cuts(low, high, num_ranges: int, scale: int = 0) -> list:
    """Return equal-width range boundaries between two timestamps, times of day, dates or numbers.

    Times are truncated to whole seconds and floats use floating-point arithmetic. Dates,
    integers and decimals of the given ``scale`` are rounded up to the nearest representable
    value, which partitions them the same way as the exact boundary. Equal or missing bounds
    produce no boundaries.
    """
    if low is None or high is None or low == high:
        return []
    if isinstance(low, time):
        datetime_bounds = (datetime.combine(date.min, bound) for bound in (low, high))
        return [boundary.time() for boundary in even_cuts(*datetime_bounds, num_ranges)]
    steps = range(1, num_ranges)
    if isinstance(low, datetime):
        span_micros = (high - low) // _MICROSECOND
        return [
            (low + span_micros * i // num_ranges * _MICROSECOND).replace(microsecond=0)
            for i in steps
        ]
    if isinstance(low, float):
        width = (high - low) / num_ranges
        return [low + width * i for i in steps]
    if isinstance(low, date):
        return [
            date.fromordinal(day)
            for day in even_cuts(low.toordinal(), high.toordinal(), num_ranges)
        ]
    exact_boundaries = [
        Fraction(low) + (Fraction(high) - Fraction(low)) * i / num_ranges for i in steps
    ]
    if isinstance(low, Decimal):
        return [
            Decimal(f"{math.ceil(boundary * 10**scale)}E-{scale}")
            for boundary in exact_boundaries
        ]
    return [math.ceil(boundary) for boundary in exact_boundaries]


def letter_boundaries(num_ranges: int) -> list[str]:
    """Return evenly spaced uppercase letters. ``num_ranges`` is a hint: requesting 10 ranges gives 13."""
    step = max(1, len(string.ascii_uppercase) // num_ranges)
    return list(string.ascii_uppercase[step::step])


def id_cuts(low: str | None, high: str | None, num_ranges: int) -> list[str]:
    """Return evenly spaced boundaries between two ids, parsed as base-62 numbers after their common prefix."""
    if low is None or high is None:
        return []
    prefix = commonprefix([low, high])
    base = len(_ID_DIGITS)
    weights = [base**place for place in reversed(range(_ID_PLACES))]

    def decode_id(record_id: str) -> int:
        weighted_digits = zip(record_id[len(prefix) :], weights)
        return sum(
            max(_ID_DIGITS.find(character), 0) * weight
            for character, weight in weighted_digits
        )

    def encode_id(number: int) -> str:
        return prefix + "".join(
            _ID_DIGITS[number // weight % base] for weight in weights
        )

    return sorted(
        {
            encode_id(number)
            for number in even_cuts(decode_id(low), decode_id(high), num_ranges)
        }
    )


def _warn_unsplittable(size: int, first, last) -> None:
    logger.warning(
        "The %d records from %s to %s cannot be split further", size, first, last
    )


def split_oversized_ranges(
    low,
    high,
    boundaries: Sequence,
    split_range: Callable,
    count_rows_below: Callable,
    *,
    share: int | None = None,
    bounds: Callable | None = None,
    when_stuck: Callable | None = _warn_unsplittable,
) -> list:
    """Rebalance boundaries for skewed data: bisect ranges with more than ``share`` rows, then merge small ones.

    ``split_range(start, end, 2)`` gives a range's midpoint. ``count_rows_below(value)`` counts the rows
    below a value, or all rows for None. The optional ``bounds(start, end)`` returns a range's minimum and
    maximum, which avoids bisecting empty intervals. Rows with the same value, or within the same second,
    are never split; if such a range is oversized, ``when_stuck`` is called and logs a warning by default.
    """
    count_rows_below = cache(count_rows_below)
    share = share or math.ceil(count_rows_below(None) / (len(boundaries) + 1))

    def count_rows(start, end) -> int:
        return count_rows_below(end) - (0 if start is None else count_rows_below(start))

    leaf_ends = []
    pending_ranges = list(pairwise([None, *boundaries, None]))[::-1]
    while pending_ranges:
        start, end = pending_ranges.pop()
        if count_rows(start, end) > share:
            lower_bound, upper_bound = low if start is None else start, (
                high if end is None else end
            )
            min_value, max_value = (
                bounds(start, end) if bounds else (lower_bound, upper_bound)
            )
            candidates = split_range(min_value, max_value, 2)
            midpoint = next(
                (
                    value
                    for value in candidates
                    if max(lower_bound, min_value) < value < upper_bound
                ),
                None,
            )
            if midpoint is not None:
                pending_ranges += [(midpoint, end), (start, midpoint)]
                continue
            if when_stuck:
                when_stuck(count_rows(start, end), min_value, max_value)
        leaf_ends.append(end)
    merged_boundaries = [None]
    for boundary, next_boundary in pairwise(leaf_ends):
        if (
            count_rows(merged_boundaries[-1], boundary) > 0
            and count_rows(merged_boundaries[-1], next_boundary) > share
        ):
            merged_boundaries.append(boundary)
    return merged_boundaries[1:]
