import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from recordsync.jobs import planning
from recordsync.plans.adaptive import plan_adaptive_ranges
from recordsync.plans.cuts import (
    even_cuts,
    id_cuts,
    letter_boundaries,
    split_oversized_ranges,
)
from recordsync.plans.ranges import RangePlan, plan_ranges
from tests.helpers import connect_duckdb, collect_dicts, make_df, collect_tuples, utc


def range_ids(spark, values, data_type, num_ranges, **options):
    df = make_df(spark, list(enumerate(values)), f"place int, value {data_type}")
    plan = plan_ranges(df, "value", num_ranges, **options)
    return [
        range_id
        for _, range_id in sorted(collect_tuples(df.select("place", plan.range_id())))
    ]


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1), min_size=3, max_size=3),
    st.integers(1, 40),
)
def test_integer_boundaries_partition_like_exact_fractions(numbers, num_ranges):
    low, value, high = sorted(numbers)
    exact_boundaries = (
        [low + Fraction(i * (high - low), num_ranges) for i in range(1, num_ranges)]
        if low < high
        else []
    )
    assert bisect_right(even_cuts(low, high, num_ranges), value) == bisect_right(
        exact_boundaries, value
    )


@given(
    st.lists(st.text("09AZaz", min_size=1, max_size=15), min_size=2, max_size=2),
    st.integers(1, 40),
)
def test_id_boundaries_are_strictly_increasing(ids, num_ranges):
    boundaries = id_cuts(*sorted(ids), num_ranges)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) < num_ranges


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 10**12), min_size=1, max_size=80),
    st.integers(2, 12),
)
def test_oversized_ranges_are_split_unless_single_valued(values, num_ranges):
    values.sort()
    low, high = values[0], values[-1] + 1
    even_boundaries = sorted(set(even_cuts(low, high, num_ranges)))

    def count_rows_below(end):
        return len(values) if end is None else bisect_left(values, end)

    boundaries = split_oversized_ranges(
        low, high, even_boundaries, even_cuts, count_rows_below
    )
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= 2 * num_ranges
    for start, end in pairwise([0, *map(count_rows_below, boundaries), len(values)]):
        assert (
            end - start <= math.ceil(len(values) / (len(even_boundaries) + 1))
            or values[start] == values[end - 1]
        )


def test_boundaries_by_data_type():
    assert "".join(letter_boundaries(10)) == "CEGIKMOQSUWY"
    assert (
        "".join(letter_boundaries(4)) == "GMSY"
        and len(letter_boundaries(100)) == 25
        and letter_boundaries(1) == []
    )
    assert even_cuts(Decimal("-0.05"), Decimal("0.05"), 4, 2) == [
        Decimal("-0.02"),
        Decimal("0.00"),
        Decimal("0.03"),
    ]
    assert even_cuts(date(2024, 1, 1), date(2024, 1, 4), 2) == [date(2024, 1, 3)]
    assert even_cuts(utc("1969-12-31T23:59:57.9"), utc("1970-01-01T00:00:00.5"), 2) == [
        utc("1969-12-31T23:59:59")
    ]
    assert id_cuts("7Co0", "7CoA", 2) == ["7Co50000000"]


def test_max_value_and_nulls_are_assigned_a_range(spark):
    assert range_ids(spark, [0, 25, 50, 75, 100, None], "int", 4) == [0, 1, 2, 3, 3, 0]


def test_non_finite_floats_are_treated_as_null(spark):
    values = [0.0, 10.0, float("nan"), float("inf"), float("-inf"), None]
    assert range_ids(spark, values, "double", 2) == [0, 1, 0, 0, 0, 0]


def test_letter_ranges_cover_all_strings(spark):
    names = ["", "9x", "Acme", "Mid", "Zed", "acme", "É", None]
    assert range_ids(spark, names, "string", 2) == [0, 0, 0, 0, 1, 1, 1, 0]


@pytest.mark.parametrize("values", [[7, 7], [None, None], []])
@pytest.mark.parametrize("split", ["even", "balanced"])
def test_degenerate_bounds_preserve_all_rows(spark, values, split):
    df = make_df(spark, [(value,) for value in values], "value int")
    report = collect_dicts(plan_ranges(df, "value", 5, split).report(df))
    assert sum(row["row_count"] for row in report) == len(values)
    assert len(report) == (5 if split == "balanced" and 7 in values else 1)


SAMPLES = {
    "bigint": [2**62 + step for step in range(0, 300, 7)],
    "decimal(38,18)": [
        Decimal("12345678901234567890") + Decimal(step) / 8 for step in range(40)
    ],
    "float": [step / 3 for step in range(40)],
    "double": [step * 0.1 for step in range(40)],
    "date": [date(1999, 12, 1) + timedelta(days=step * 3) for step in range(40)],
    "timestamp": [
        utc("2021-11-07T07:00:00.5") + timedelta(minutes=step * 7) for step in range(40)
    ],
    "timestamp_ntz": [
        datetime(2021, 3, 14, 1) + timedelta(minutes=step * 7) for step in range(40)
    ],
    "string": [chr(60 + step) + "'\",\\" for step in range(40)] + ["😀", "￿"],
}


@pytest.mark.parametrize("data_type", SAMPLES)
@pytest.mark.parametrize(("num_ranges", "split"), [(4, "auto"), (30, "balanced")])
def test_range_ids_and_predicates_agree_for_every_type(
    spark, data_type, num_ranges, split
):
    df = make_df(
        spark, [(value,) for value in [*SAMPLES[data_type], None]], f"value {data_type}"
    )
    plan = RangePlan.from_json(plan_ranges(df, "value", num_ranges, split).to_json())
    spans = [(0, 0), (1, len(plan) - 2), (len(plan) - 1, len(plan) - 1)]
    actual = collect_tuples(
        df.select(
            "value",
            plan.range_id(),
            *(plan.holds(*span).alias(str(span)) for span in spans),
        )
    )
    for value, range_id, *predicate_results in actual:
        assert range_id == (0 if value is None else bisect_right(plan.cuts, value))
        assert [bool(in_span) for in_span in predicate_results] == [
            first <= range_id <= last for first, last in spans
        ]


@pytest.mark.parametrize(
    "arguments",
    [
        ("missing", 2),
        ("text", 0),
        ("text", 2.0),
        ("flag", 2),
        ("text", 2, "even"),
        ("text", 2, "odd"),
    ],
)
def test_invalid_arguments_are_rejected(spark, arguments):
    with pytest.raises(ValueError):
        plan_ranges(make_df(spark, [], "text string, flag boolean"), *arguments)


def assert_balanced(report, values, num_ranges, tolerance):
    report = sorted(report, key=lambda row: row["range_id"])
    boundaries = [row["range_end"] for row in report[:-1]]
    assert len(report) == num_ranges and boundaries == sorted(boundaries) == [
        row["range_start"] for row in report[1:]
    ]
    offsets = [
        0,
        *(bisect_left(values, boundary) for boundary in boundaries),
        len(values),
    ]
    assert [row["row_count"] for row in report] == [
        end - start for start, end in pairwise(offsets)
    ]
    for i, boundary in enumerate(boundaries, 1):
        assert (
            bisect_left(values, boundary)
            <= (i / num_ranges + tolerance) * len(values) + 1
        )
        assert (
            bisect_right(values, boundary)
            >= (i / num_ranges - tolerance) * len(values) - 1
        )
        assert values[bisect_left(values, boundary)] == boundary


def test_balanced_jobs_stay_within_tolerance(spark, any_dir):
    def query_sorted_values(sql):
        return sorted(
            connect_duckdb(any_dir).sql(sql).to_arrow_table().column(0).to_pylist()
        )

    assert_balanced(
        collect_dicts(planning.ranges_id(spark, any_dir)),
        query_sorted_values("SELECT id FROM contacts"),
        10,
        0.01,
    )
    created_dates = query_sorted_values("SELECT created_date FROM opportunities")
    assert_balanced(
        collect_dicts(planning.ranges_balanced(spark, any_dir)),
        created_dates,
        50,
        0.002,
    )


def test_sampled_balanced_boundaries_handle_skew(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, 1000, id * id) AS value")
    values = sorted(
        1000 if number % 3 == 0 else number * number for number in range(90_000)
    )
    assert_balanced(
        collect_dicts(plan_ranges(df, "value", 20, "balanced").report(df)),
        values,
        20,
        0.005,
    )


def reference_bisect(seconds, start, end, depth, max_rows):
    in_range = [second for second in seconds if start <= second < end]
    if len(in_range) > max_rows and end - start > 1:
        midpoint = (start + end) // 2
        return reference_bisect(
            in_range, start, midpoint, depth + 1, max_rows
        ) + reference_bisect(in_range, midpoint, end, depth + 1, max_rows)
    return [(start, end, depth, len(in_range))]


@pytest.mark.parametrize("size", [0, 1, 7, 20_000])
def test_adaptive_ranges_match_recursive_bisection(spark, size):
    rng = random.Random(size)
    spreads = [0, 3_600, 10**8]
    micros = [int(rng.uniform(-1, 1) * rng.choice(spreads) * 1e6) for _ in range(size)]
    df = make_df(spark, [(None,), *((ts,) for ts in micros)], "at bigint").repartition(
        3
    )
    plan_df = plan_adaptive_ranges(
        df.selectExpr("timestamp_micros(at) AS at"), "at", Fraction(1, 50)
    )
    actual = collect_tuples(
        plan_df.selectExpr(
            "unix_seconds(range_start)", "unix_seconds(range_end)", "depth", "row_count"
        )
    )
    seconds = [ts // 10**6 for ts in micros]
    assert sorted(actual) == (
        reference_bisect(seconds, min(seconds), max(seconds) + 1, 0, size / 50)
        if size
        else []
    )
