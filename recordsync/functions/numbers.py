"""Parse numeric strings. Malformed or overflowing values become null.

A valid number has an optional sign, ASCII digits with at most one decimal point, an optional
exponent and optional surrounding spaces. Spark's built-in casts also accept values such as
``NaN`` and ``12d``, so input is validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, length, lit, regexp_replace, when
from pyspark.sql.types import DecimalType

_NUMBER_PATTERN = r"\A *+[+-]?(?=\.?[0-9])[0-9]*+\.?[0-9]*+([eE][+-]?[0-9]++)? *+\z"
_SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_MAX_LONG_DIGITS = 19

MONEY_TYPE = DecimalType(18, 2)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_double(text: Column) -> Column:
    """Parse text as the nearest 64-bit float."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_long(text: Column) -> Column:
    """Parse text as an exact 64-bit integer: ``12.0`` and ``3e2`` are valid, while ``12.5`` becomes null."""
    significant_digits = length(
        btrim(regexp_replace(text, r"[eE].*|[^0-9]", ""), lit("0"))
    )
    # With at most 19 significant digits and a magnitude in this range, the decimal cast is exact.
    fits_decimal = (significant_digits <= _MAX_LONG_DIGITS) & F.abs(
        text.try_cast("double")
    ).between(1, 1e19)
    decimal_value = text.try_cast("decimal(38,19)")
    return (
        when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(significant_digits == 0, 0)
        .when(
            fits_decimal, when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
        )
    )


def parse_decimal(text: Column, data_type: DecimalType = MONEY_TYPE) -> Column:
    """Parse text as a decimal at the type's scale, rounding half away from zero."""
    # Handle extreme exponents as doubles: rescaling them as decimals takes minutes.
    magnitude = F.abs(text.try_cast("double"))
    value = when(magnitude < 1e-39, lit(0).cast(data_type)).when(
        magnitude < 1e39, text.try_cast(data_type)
    )
    return when(text.rlike(_NUMBER_PATTERN), value)
