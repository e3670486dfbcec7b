"""Map the service's declared field types to range partitioning classes and Spark types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

# The service's declared types, grouped by the class that determines how ranges are split.
# Names must match exactly; all other types fall back to the "string" class.
TYPE_CLASSES = {
    "datetime": ("datetime", "date", "time"),
    "number": ("int", "double", "currency", "percent", "decimal"),
    "id": ("id", "reference"),
}
DEFAULT_CLASS = "string"

_COLUMN_TYPES = {
    "datetime": TimestampType(),
    "date": DateType(),
    "int": LongType(),
    "double": DoubleType(),
    "percent": DoubleType(),
    "currency": DecimalType(18, 2),
    "decimal": DecimalType(38, 18),
    "boolean": BooleanType(),
}


def type_class(declared: Column) -> Column:
    """Classify a declared type as ``datetime``, ``number``, ``id`` or ``string``. Never returns null."""
    classes = [
        when(declared.isin(*type_names), name)
        for name, type_names in TYPE_CLASSES.items()
    ]
    return coalesce(*classes, lit(DEFAULT_CLASS))


def column_type(field: Mapping) -> DataType:
    """Return the Spark type for a field, given its metadata."""
    data_type = _COLUMN_TYPES.get(field.get("type"), StringType())
    precision = field.get("precision")
    scale = field.get("scale")
    if isinstance(data_type, DecimalType) and precision and scale is not None:
        return (
            DecimalType(precision, scale)
            if 0 <= scale <= precision <= 38
            else data_type
        )
    return data_type
