import json
import random
import re
import time
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DecimalType, StringType

from recordsync.functions.field_types import column_type, type_class
from recordsync.functions.json_values import without_metadata
from recordsync.functions.numbers import parse_decimal, parse_double, parse_long
from recordsync.functions.payloads import new_id, payload
from recordsync.functions.results import count_successes, error_cause, error_message
from recordsync.functions.text import column_name, field_name, normal_text, normal_phone
from recordsync.functions.times import (
    format_date,
    format_instant,
    parse_date,
    parse_instant,
)
from recordsync.sources.schemas import RESULTS_TYPE
from tests.helpers import make_df, collect_tuples, utc


def apply(spark, column_fn, values, data_type="string"):
    """Apply ``column_fn`` to each value, repartitioning so that it runs as generated code and is not constant-folded."""
    df = make_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    ).repartition(1)
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("place", column_fn(col("value"))))
        )
    ]


def test_parse_instant_requires_strict_format_and_valid_timestamp(spark):
    valid_cases = {
        "2021-03-14T02:20:00Z": utc("2021-03-14T02:20:00"),
        "2025-01-01T05:30:00.5+05:30": utc("2025-01-01T00:00:00.5"),
        "2025-01-01T00:00:00.000001-0800": utc("2025-01-01T08:00:00.000001"),
        "2024-02-29T18:00:00+18:00": utc("2024-02-29T00:00:00"),
        "1582-10-10T00:00:00Z": utc("1582-10-10T00:00:00"),
    }
    invalid_inputs = [
        "2025-01-01T00:00:00+18:01",
        "2025-01-01T00:00:00+0560",
        "2025-01-01T00:00:00+05",
        "2025-11-31T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T23:59:60Z",
        "2025-01-01T00:00:00",
        "2025-01-01t00:00:00z",
        "2025-01-01T00:00:00.Z",
        "2025-01-01T00:00:00.1234567Z",
        "2025-01-01T00:00:00Z\n",
        " 2025-01-01T00:00:00Z",
        "２０２５-01-01T00:00:00Z",
        "2025-01-01",
        "now",
        "",
        None,
    ]
    assert apply(spark, parse_instant, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_parse_date_requires_strict_format(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29T00:00:00Z",
        "0000-01-01",
        "",
        None,
    ]
    assert apply(spark, parse_date, inputs) == [date(2024, 2, 29), *[None] * 7]


def test_formatting_truncates_to_seconds_and_ignores_daylight_saving(spark):
    timestamps = [
        utc("2021-03-14T02:20:59.999999"),
        utc("2021-11-07T01:30:00"),
        utc("1969-12-31T23:59:59.5"),
        None,
    ]
    assert apply(spark, format_instant, timestamps, "timestamp") == [
        "2021-03-14T02:20:59.000Z",
        "2021-11-07T01:30:00.000Z",
        "1969-12-31T23:59:59.000Z",
        None,
    ]
    assert apply(spark, format_date, [date(2099, 12, 31), None], "date") == [
        "2099-12-31T00:00:00.000Z",
        None,
    ]


def generate_numeric_strings():
    edge_cases = """12 12.0 3e2 12.5 +7 -0 .5 5. . - e5 1e 1e+ 1,000 12d 0x1F NaN Infinity １２ 1_000 1.2.3
        9007199254740993 9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809
        9.223372036854775807e18 0.9999999999999999999 1.0000000000000000000000000000000000000000001 1e400 1e-400
        0e999999999999 1e-999999999 1e999999999 1.005 -1.005 0.005 0.004999 9999999999999999.994
        9999999999999999.995 1234567890123456.785 000000000000000000000000000000000000000000012""".split()
    rng = random.Random(1)
    random_cases = [
        "".join(rng.choices("0011599..eE+- ", k=rng.randint(1, 9))) for _ in range(3000)
    ]
    return [
        *edge_cases,
        " 42 ",
        "\t42",
        "42\n",
        "",
        "1" + "0" * 60 + "e-58",
        *random_cases,
    ]


def reference_decimal(text):
    is_number = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return Decimal(text.strip()) if is_number else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsers_match_decimal_reference(spark, setting, ansi):
    inputs = generate_numeric_strings()
    with setting("spark.sql.ansi.enabled", ansi):
        results = zip(
            *(
                apply(spark, parse, inputs)
                for parse in (parse_double, parse_long, parse_decimal)
            )
        )
    with localcontext(prec=200, Emax=10**15, Emin=-(10**15)):
        for text, actual in zip(inputs, results):
            value = reference_decimal(text)
            if value is None:
                assert actual == (None, None, None), text
                continue
            as_float = float(text)
            fits_long = -(2**63) <= value < 2**63 and value == value.to_integral_value()
            fits_decimal = abs(value) < Decimal("9999999999999999.995")
            assert actual == (
                as_float if abs(as_float) != float("inf") else None,
                int(value) if fits_long else None,
                (
                    value.quantize(Decimal("0.01"), ROUND_HALF_UP)
                    if fits_decimal
                    else None
                ),
            ), text


def test_error_messages_preserve_order_and_default_to_unknown_error(spark):
    errors = [
        [{"message": "a"}, {"message": None}, None, {"message": ""}, {"message": "a"}],
        [],
        None,
    ]
    assert apply(spark, error_message, errors, "array<struct<message: string>>") == [
        "a; Unknown error; Unknown error; ; a",
        "",
        "",
    ]
    assert apply(spark, error_cause, ["Rule 12 of 3: x: y", ":", "", None]) == [
        "Rule # of #",
        "",
        "",
        "Unknown error",
    ]


def test_count_successes_counts_only_explicit_successes(spark):
    results = [
        [
            {"success": True},
            {"success": False},
            {"success": None},
            None,
            {"success": True},
        ],
        [],
        None,
    ]
    assert apply(spark, count_successes, results, RESULTS_TYPE) == [2, 0, 0]


def test_type_mapping_requires_exact_type_names(spark):
    declared_types = [
        "time",
        "percent",
        "reference",
        "DateTime",
        "int ",
        "boolean",
        None,
    ]
    assert apply(spark, type_class, declared_types) == [
        "datetime",
        "number",
        "id",
        "string",
        "string",
        "string",
        "string",
    ]
    assert column_type(
        {"type": "currency", "precision": 12, "scale": 0}
    ) == DecimalType(12, 0)
    assert column_type(
        {"type": "currency", "precision": 99, "scale": 2}
    ) == DecimalType(18, 2)
    assert column_type({"type": "time"}) == column_type({}) == StringType()


def test_name_conversion_and_text_normalization(spark):
    assert (
        column_name("AccountId") == "account_id"
        and field_name("created_date") == "CreatedDate"
    )
    assert apply(spark, normal_text, [" Ann@X.example ", "É\t", "  ", None]) == [
        "ann@x.example",
        "É\t",
        None,
        None,
    ]
    assert apply(spark, normal_phone, ["+999 (1) 2-3", "１２", "", None]) == [
        "999123",
        None,
        None,
        None,
    ]


def test_payload_preserves_nulls_decimal_precision_and_nesting(spark):
    schema = "Text string, Amount decimal(18,2), At timestamp, Clock timestamp_ntz, Day date, Inner struct<Gone: int>"
    timestamp = utc("2021-03-14T02:20:00.123999")
    timestamp_ntz = datetime(2021, 3, 14, 2, 20)
    row = (
        'é"\n',
        Decimal("9999999999999999.99"),
        timestamp,
        timestamp_ntz,
        None,
        {"Gone": None},
    )
    ((payload_json,),) = collect_tuples(
        make_df(spark, [row], schema).select(payload(struct("*")))
    )
    assert json.loads(payload_json, parse_float=Decimal) == {
        "Text": 'é"\n',
        "Amount": Decimal("9999999999999999.99"),
        "At": "2021-03-14T02:20:00.123Z",
        "Clock": "2021-03-14T02:20:00.000Z",
        "Day": None,
        "Inner": {"Gone": None},
    }


def test_new_id_is_deterministic_and_distinguishes_null_from_empty(spark):
    first_id, repeated_id, empty_input_id, null_input_id = apply(
        spark, new_id, ["a", "a", "", None]
    )
    assert (
        first_id == repeated_id and len({first_id, empty_input_id, null_input_id}) == 3
    )


def strip(value):
    """Recursively remove ``attributes`` metadata keys and return the cleaned value and the number removed."""
    if isinstance(value, dict):
        members = {
            name: strip(member)
            for name, member in value.items()
            if name != "attributes"
        }
        removed_count = ("attributes" in value) + sum(
            count for _, count in members.values()
        )
        return {name: member for name, (member, _) in members.items()}, removed_count
    if isinstance(value, list):
        elements = [strip(element) for element in value]
        return [element for element, _ in elements], sum(count for _, count in elements)
    return value, 0


def generate_json(rng, depth):
    edge_cases = [
        "attributes",
        "attributes",
        "Attributes",
        "a",
        '"attributes',
        ',"attributes":{',
        "\\",
        "}",
        "x,",
    ]
    type_selector = rng.random() if depth else 1
    if type_selector < 0.5:
        return {
            name: generate_json(rng, depth - 1)
            for name in rng.choices(edge_cases, k=rng.randint(0, 4))
        }
    if type_selector < 0.65:
        return [generate_json(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return rng.choice([None, True, -1.5, 7, "", *edge_cases])


def test_removes_only_metadata_at_any_depth(spark):
    rng = random.Random(2)
    values = [{"r": generate_json(rng, 5)} for _ in range(3000)]
    values.append(
        {"long": 'x\\"' * 50_000, "n": {"attributes": {"url": '\\"' * 50_000}}}
    )
    json_strings = [json.dumps(value, separators=(",", ":")) for value in values]
    for value, cleaned in zip(values, apply(spark, without_metadata, json_strings)):
        assert (json.loads(cleaned["text"]), cleaned["removed"]) == strip(value), value


def test_removes_duplicate_metadata_keys_and_their_commas(spark):
    # Synthetic JSON with duplicate keys.
    json_strings = [
        '{"attributes":[1],"attributes":{"a":{}},"n":1,"attributes":[]}',
        '{"attributes":[],"attributes":[]}',
    ]
    assert [
        tuple(cleaned.values())
        for cleaned in apply(spark, without_metadata, json_strings)
    ] == [('{"n":1}', 3), ("{}", 2)]


def test_nested_metadata_is_removed_in_linear_time(spark):
    def measure_runtime(num_children):
        value = {
            "list": [
                {"attributes": {"urls": [n]}, "Name": "x" * 60}
                for n in range(num_children)
            ]
        }
        text = json.dumps(value, separators=(",", ":"))
        start = time.perf_counter()
        (cleaned,) = apply(spark, without_metadata, [text])
        elapsed_seconds = time.perf_counter() - start
        assert (json.loads(cleaned["text"]), cleaned["removed"]) == strip(value)
        return elapsed_seconds

    assert measure_runtime(50_000) < 20 * measure_runtime(5_000)
