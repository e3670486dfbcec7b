"""Column expressions for the per-record results in the service's batch response."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    lit,
    regexp_replace,
    substring_index,
)

# Error formatting: the placeholder for a missing message and the separator between messages.
UNKNOWN_ERROR = "Unknown error"
MESSAGE_SEPARATOR = "; "


def succeeded(result: Column) -> Column:
    """Return true only for an explicit success; a null result or flag counts as a failure."""
    return result["success"].eqNullSafe(True)


def count_successes(results: Column) -> Column:
    """Count the successful results in an array, returning 0 for a null array."""
    return coalesce(
        array_size(array_compact(array_remove(results["success"], False))), lit(0)
    )


def error_message(errors: Column) -> Column:
    """Concatenate the error messages in order, returning an empty string if there are none."""
    return coalesce(
        array_join(errors["message"], MESSAGE_SEPARATOR, UNKNOWN_ERROR), lit("")
    )


def error_cause(message: Column) -> Column:
    """Return the message up to its first colon, with each number replaced by ``#``."""
    prefix = substring_index(message, ":", 1)
    return coalesce(regexp_replace(prefix, "[0-9]+", "#"), lit(UNKNOWN_ERROR))
