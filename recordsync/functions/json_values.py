"""Cast and clean JSON values individually, so that one invalid value does not affect the others.

JSON parsers convert numbers to floats or reject long ones. To avoid this, each page is first *tagged*:
the number ``1e400`` becomes the string ``"1e400:"``, and an ambiguous string such as ``"true"``
becomes ``":true"``. Every value can then be read as a string without losing precision, and its first
or last character identifies its type. Most strings need no tag and are left unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    from_json,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from recordsync.functions.numbers import parse_decimal, parse_double, parse_long
from recordsync.functions.times import parse_date, parse_instant

# The field that holds the service's metadata about a record rather than business data.
METADATA_FIELD = "attributes"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_KEY_PATTERN = rf'"{_STRING_BODY_PATTERN}"\s*+:'
# A string without escapes that cannot be mistaken for an object, array, boolean or tagged value.
_PLAIN_STRING_PATTERN = r'"(?![:{\[]|true"|false")[^"\\]*+(?<!:)"'


def tag_json(json_text: Column) -> Column:
    """Tag the numbers and ambiguous strings in JSON text. Invalid JSON remains invalid."""
    skip_pattern = rf'\G((?:{_PLAIN_STRING_PATTERN}|[^"0-9-]++|{_KEY_PATTERN})*+)'
    return regexp_replace(
        json_text,
        rf'{skip_pattern}(?:"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?!\s*+:))',
        '$1"$3:$2"',
    )


def untag_json(json_text: Column) -> Column:
    """Reverse :func:`tag_json`, even if a parser has since escaped some characters."""
    skip_pattern = rf'\G((?:[^"]++|"(?!:|{_NUMBER_PATTERN}:"){_STRING_BODY_PATTERN}"|{_KEY_PATTERN})*+)'
    return regexp_replace(
        json_text,
        rf'{skip_pattern}(?:("):({_STRING_BODY_PATTERN}")|"({_NUMBER_PATTERN}):")',
        "$1$2$3$4",
    )


def build_raw_schema(schema: StructType) -> StructType:
    """Build the all-string schema used to read tagged records."""
    return StructType([StructField(field.name, StringType()) for field in schema])


def cast_tagged_value(raw: Column, data_type: DataType) -> Column:
    """Cast a tagged value to ``data_type``, or null if invalid. Non-strings cast to string keep their JSON text."""
    scalar = (
        when(raw.startswith(":"), substr(raw, lit(2)))
        .when(raw.endswith(":"), substring_index(raw, ":", 1))
        .otherwise(raw)
    )
    match data_type:
        case StringType():
            return when(
                raw.startswith("{") | raw.startswith("["), untag_json(raw)
            ).otherwise(scalar)
        case TimestampType():
            return parse_instant(scalar)
        case DateType():
            return parse_date(scalar)
        case IntegralType():
            return parse_long(scalar).try_cast(data_type)
        case DecimalType():
            return parse_decimal(scalar, data_type)
        case FractionalType():
            return parse_double(scalar).cast(data_type)
        case BooleanType():
            return when(raw.isin("true", "false"), raw == "true")
        case StructType():
            record = array(members(raw, data_type))
            fields = transform(
                record, lambda parsed: struct(*cast_tagged_fields(parsed, data_type))
            )
            return when(raw.startswith("{"), fields[0])
        case ArrayType(elementType=element_type):
            return transform(
                parse_array_elements(raw),
                lambda element: cast_tagged_value(element, element_type),
            )
    raise ValueError(f"JSON values cannot be read as {data_type.simpleString()}")


def members(raw: Column, schema: StructType) -> Column:
    """Parse the schema's fields from a tagged object, keeping their tags. Return null for non-objects."""
    return when(raw.startswith("{"), from_json(raw, build_raw_schema(schema)))


def parse_array_elements(raw: Column) -> Column:
    """Parse the elements of a tagged array, keeping their tags. Return null for non-arrays."""
    return when(raw.startswith("["), from_json(raw, "array<string>"))


def cast_tagged_fields(record: Column, schema: StructType) -> list[Column]:
    """Return one typed column per field of a record read with :func:`build_raw_schema`."""
    return [
        cast_tagged_value(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def infer_value_type(raw: Column) -> Column:
    """Infer a tagged value's type: null, boolean, bigint, double, string, struct or array.

    A number is ``bigint`` if it has no decimal point or exponent and fits in 64 bits, otherwise ``double``.
    """
    return (
        when(raw.isNull(), "null")
        .when(raw.startswith(":"), "string")
        .when(raw.startswith("{"), "struct")
        .when(raw.startswith("["), "array")
        .when(raw.isin("true", "false"), "boolean")
        .when(~raw.endswith(":"), "string")
        .when(
            when(
                raw.rlike(r"\A-?[0-9]+:"), cast_tagged_value(raw, LongType())
            ).isNotNull(),
            "bigint",
        )
        .otherwise("double")
    )


def extract_compact_elements(json_object: Column, field_name: str) -> Column:
    """Return an array field's elements as tagged JSON text without whitespace or redundant escapes."""
    return from_json(tag_json(json_object), f"`{field_name}` array<string>")[field_name]


# In compact JSON a quote that follows a brace or comma is never escaped, so this matches
# metadata keys without false positives inside string values.
_METADATA_KEY_PATTERN = f'"{METADATA_FIELD}":(?<=[{{,]"{METADATA_FIELD}":)'
_STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'
_FLAT_VALUE_PATTERN = rf'(?:\{{(?:{_STRING_PATTERN}(?<!"{METADATA_FIELD}")|[^"{{}}]++)*+\}}|{_STRING_PATTERN}|[^"{{}}\[\],]++)'
# A token is a metadata key with an optional leading comma, a bracket, a comma, or the text between them.
_TOKEN_PATTERN = (
    rf',?"{METADATA_FIELD}":|[{{}}\[\],]|(?:{_STRING_PATTERN}|[^"{{}}\[\],]++)++'
)
# Tokens are scanned in nested chunks of these sizes, outermost first.
_TOKEN_CHUNK_SIZES = (64**4, 64**3, 64**2, 64)
# Marks where an object's first field was removed. Safe because JSON has no unescaped control characters.
_GAP_MARKER = "\x01"


def without_metadata(compact_json: Column) -> Column:
    """Strip metadata fields at any depth from compact JSON and return ``struct(text, removed)``.

    Metadata is almost always a flat object, which a regex can remove. Anything more deeply
    nested falls back to a token-by-token scan.
    """
    # Remove each field with its leading comma, or its trailing comma if it is first in the object.
    stripped = regexp_replace(
        compact_json, f",{_METADATA_KEY_PATTERN}{_FLAT_VALUE_PATTERN}", ""
    )
    stripped = regexp_replace(
        stripped, f"{_METADATA_KEY_PATTERN}{_FLAT_VALUE_PATTERN},?", ""
    )
    removed_count = regexp_count(compact_json, lit(_METADATA_KEY_PATTERN))
    fast_path = struct(stripped.alias("text"), removed_count.alias("removed"))
    return when(
        compact_json.rlike(f"{_METADATA_KEY_PATTERN}(?!{_FLAT_VALUE_PATTERN})"),
        _strip_metadata_tokens(compact_json),
    ).otherwise(fast_path)


def _strip_metadata_tokens(compact_json: Column) -> Column:
    """Rebuild the JSON token by token, skipping metadata fields."""

    def scan_tokens(tokens: Column) -> Column:
        return _fold_token_chunks(
            tokens, lit(None).cast("int"), _TOKEN_CHUNK_SIZES, finalize
        )

    def finalize(state: Column) -> Column:
        text = regexp_replace(state["text"], f"{_GAP_MARKER},?", "")
        return struct(text.alias("text"), state["removed"].alias("removed"))

    return transform(
        array(regexp_extract_all(compact_json, lit(_TOKEN_PATTERN), lit(0))),
        scan_tokens,
    )[0]


def _fold_token_chunks(
    tokens: Column,
    depth: Column,
    chunk_sizes: Sequence[int],
    finish: Callable[[Column], Column],
) -> Column:
    """Fold tokens into a scan state and apply ``finish``. ``depth`` is null outside a metadata field.

    Appending copies the string, so each chunk builds its own and no string is appended to more than 64 times.
    """
    initial_state = _build_scan_state(lit(""), lit(0), depth)
    if not chunk_sizes:
        return aggregate(tokens, initial_state, _advance_scan_state, finish)

    def append_chunk(state: Column, start: Column) -> Column:
        def merge_state(chunk: Column) -> Column:
            return _build_scan_state(
                concat(state["text"], chunk["text"]),
                state["removed"] + chunk["removed"],
                chunk["depth"],
            )

        return _fold_token_chunks(
            F.slice(tokens, start, chunk_sizes[0]),
            state["depth"],
            chunk_sizes[1:],
            merge_state,
        )

    return aggregate(
        sequence(lit(1), size(tokens), lit(chunk_sizes[0])),
        initial_state,
        append_chunk,
        finish,
    )


def _advance_scan_state(state: Column, token: Column) -> Column:
    depth = state["depth"]
    metadata_key = f'"{METADATA_FIELD}":'
    is_outside = depth.isNull() | (
        (depth == 0) & token.isin(",", "}", f",{metadata_key}")
    )
    starts_metadata = is_outside & token.isin(metadata_key, f",{metadata_key}")
    output = (
        when(~is_outside | (token == f",{metadata_key}"), "")
        .when(starts_metadata, _GAP_MARKER)
        .otherwise(token)
    )
    depth_delta = token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int")
    next_depth = when(starts_metadata, 0).when(~is_outside, depth + depth_delta)
    return _build_scan_state(
        concat(state["text"], output),
        state["removed"] + starts_metadata.cast("int"),
        next_depth,
    )


def _build_scan_state(text: Column, removed_count: Column, depth: Column) -> Column:
    return struct(
        text.alias("text"), removed_count.alias("removed"), depth.alias("depth")
    )
