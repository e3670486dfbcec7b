"""Build JSON request payloads and record ids for loads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    struct,
    substr,
    substring,
    to_json,
    when,
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "dateFormat": "yyyy-MM-dd",
}
_NEW_ID_LENGTH = 32

# Lists the fields a record omits, as opposed to those it explicitly sets to null.
ABSENT_FIELDS_COLUMN = "_absent"


def payload(record: Column) -> Column:
    """Serialize a struct as a JSON object. Nulls are included because a null clears the field."""
    return to_json(record, _JSON_OPTIONS)


def build_partial_payload(record: Column, fields: Sequence[str]) -> Column:
    """Serialize ``fields`` like :func:`payload`, omitting those listed in :data:`ABSENT_FIELDS_COLUMN`."""

    def serialize_field(name: str) -> Column:
        field_json = payload(struct(record[name].alias(name)))
        return when(
            ~array_contains(record[ABSENT_FIELDS_COLUMN], name),
            substr(field_json, lit(2), length(field_json) - 2),
        )

    body = concat_ws(
        ",", *(serialize_field(name) for name in fields if name != ABSENT_FIELDS_COLUMN)
    )
    return concat(lit("{"), body, lit("}"))


def new_id(*origin: Column) -> Column:
    """Generate a deterministic 128-bit record id by hashing the ``origin`` columns.

    Task retries and reruns therefore assign the same ids.
    """
    return substring(sha2(payload(struct(*origin)), 256), 1, _NEW_ID_LENGTH)
