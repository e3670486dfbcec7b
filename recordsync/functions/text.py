"""Field name conversion and text normalization for record matching."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)


def column_name(field_name: str) -> str:
    """Convert a service field name to a column name, e.g. ``CreatedDate`` to ``created_date``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field_name).lower()


def field_name(column: str) -> str:
    """Convert a column name to a service field name, e.g. ``created_date`` to ``CreatedDate``."""
    return "".join(word.capitalize() for word in column.split("_"))


def named(column: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as nested fields."""
    return col("`" + column.replace("`", "``") + "`")


def normal_text(text: Column) -> Column:
    """Normalize an email address or name: trim spaces, lowercase ASCII letters, and return null if empty."""
    # Skip the slow translate call where possible; most addresses are already lowercase.
    lowercased = when(
        text.rlike("[A-Z]"),
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
    )
    return nullif(trim(coalesce(lowercased, text)), lit(""))


def normal_phone(phone: Column) -> Column:
    """Normalize a phone number to its ASCII digits, or null if it has none."""
    return nullif(regexp_replace(phone, "[^0-9]+", ""), lit(""))
