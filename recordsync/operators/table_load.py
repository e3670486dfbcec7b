"""Insert, update and upsert into a table, with one outcome per input row.

The result is equivalent to applying the rows sequentially in input order:

=========  ==============  ================  ================  ==============
operation  key is null     key is in target  key is unknown    duplicate key
=========  ==============  ================  ================  ==============
insert     key generated   ``duplicate id``  inserted          first row wins
update     ``missing id``  updated           ``id not found``  last row wins
upsert     key generated   updated           inserted          last row wins
=========  ==============  ================  ================  ==============

Supplied fields overwrite existing values, even with null; other fields are unchanged.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    first,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from recordsync.functions.payloads import ABSENT_FIELDS_COLUMN, new_id
from recordsync.functions.results import MESSAGE_SEPARATOR
from recordsync.functions.text import named
from recordsync.operators.batches import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_OPERATION,
    validate_load_args,
    assign_batches,
    record_key,
)
from recordsync.operators.extract import validate_fields, concatenate
from recordsync.operators.load_input import Records, with_row_id
from recordsync.operators.outcomes import mark_superseded, with_created_date
from recordsync.operators.preparation import deduplicate_feed
from recordsync.operators.report import LoadReport
from recordsync.operators.skew import get_latest_per_key, skew_aware_join
from recordsync.sources.buckets import DEFAULT_BUCKET_RECORDS, BucketedTable
from recordsync.sources.storage import stage
from recordsync.sources.table import Table

# Audit columns are stored with each record and describe the last load that wrote it.
# These defaults apply to records that a load did not modify.
_AUDIT_DEFAULTS = {
    "_action": "kept",
    "_last_row_id": None,
    "_rows_applied": 0,
    "_key_generated": False,
}
AUDIT_COLUMNS = (*_AUDIT_DEFAULTS, "_written_by")

# A validation rule: a failure condition over the input columns, and its error message.
Rule = tuple[Column, str]


@dataclass(frozen=True)
class TableLoadSpec:
    """Configuration for one load; ``values`` maps each supplied field to its expression."""

    operation: str
    batch_size: int
    key: str
    values: Mapping[str, Column]
    rules: Sequence[Rule]
    source_name: str
    folder: str


@dataclass(frozen=True)
class _Changes:
    """The change set of one load attempt; ``values`` holds the new field and audit values per key."""

    report: LoadReport[TableLoadSpec]
    values: DataFrame


class TableLoader:
    """Loads records into ``folder/records`` and stores each load's outcomes under ``folder/loads``.

    Before the first load, the target contains ``initial``. The first load hash-partitions the target
    by key into buckets of about ``bucket_records`` records. Later loads read only the buckets
    for their keys, and rewrite only those with changed records.

    A load writes its outcomes first, derives the changes from the written outcomes, and commits last.
    This keeps the table consistent with the report, and an interrupted run leaves the table unchanged.
    """

    def __init__(
        self,
        initial: DataFrame,
        folder: str,
        key: str = "id",
        bucket_records: int = DEFAULT_BUCKET_RECORDS,
    ):
        validate_fields(initial.columns, [key])
        self.records = BucketedTable(
            initial.sparkSession, f"{folder}/records", key, bucket_records
        )
        self._initial = initial
        self._folder = folder
        self._key = key
        self._pending: list[_Changes] | None = None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current target, including pending changes, without audit columns.

        A single-column ``keys`` DataFrame prunes the read to those keys' buckets, so other records may be omitted.
        """
        records = self._stored(keys)
        if self._pending:
            rows = concatenate([records, _combine_load_changes(self._pending)])
            records = _apply_changes(
                len(self._pending), rows, Window.partitionBy(named(self._key))
            )
        return records.drop(*AUDIT_COLUMNS)

    def audited(self, report: LoadReport[TableLoadSpec]) -> DataFrame:
        """Return the committed target, with audit values for the records last written by this attempt.

        ``_action`` is ``inserted``, ``updated`` or, for all other records, ``kept``.
        """
        written_by_attempt = col("_written_by") == _attempt_name(report)
        audit_columns = {
            name: when(written_by_attempt, col(name)).otherwise(default)
            for name, default in _AUDIT_DEFAULTS.items()
        }
        return self.records.read().withColumns(audit_columns).drop("_written_by")

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all loads in a ``with`` block together, rewriting each bucket once.

        Each load sees earlier loads' changes. If the block raises, nothing is committed, regardless of the reports.
        """
        if self._pending is not None:
            raise RuntimeError("This loader is already in a transaction")
        self._pending = []
        try:
            yield
            if self._pending:
                self._commit(self._pending)
        finally:
            self._pending = None

    def load(
        self,
        data: Records,
        operation: str = DEFAULT_OPERATION,
        batch_size: int = DEFAULT_BATCH_SIZE,
        *,
        order_by: str | None = None,
        fields: Sequence[str] | Mapping[str, Column] | None = None,
        rules: Sequence[Rule] = (),
        add_fields: bool = False,
        source_name: str = "",
        run_time: datetime | None = None,
    ) -> LoadReport[TableLoadSpec]:
        """Apply the input rows to the target and return a load report.

        ``order_by`` names an integer column; rows with the same value are duplicates. When it is set, the
        input is scanned once in full and once for its ids, so materialize it first if it is expensive.
        ``fields`` lists the input columns to load (all by default), or maps fields
        to expressions. A row that violates ``rules`` fails with the message of each violated rule.
        ``add_fields`` allows new columns in the target schema. Generated keys are derived from ``source_name``,
        the row's position and its values, so reloading the same rows does not create duplicates.
        """
        validate_load_args(operation, batch_size)
        rows = with_row_id(self.records.spark, data, order_by)
        input_columns = rows.schema["original_record"].dataType.names
        if ABSENT_FIELDS_COLUMN in input_columns and operation != "insert":
            raise ValueError(
                "Give all records the same keys: a missing one would clear its field"
            )
        if not isinstance(fields, Mapping):
            validate_fields(input_columns, fields or [])
            fields = {name: named(name) for name in fields or input_columns}
        values = {
            name: value
            for name, value in fields.items()
            if name not in (self._key, ABSENT_FIELDS_COLUMN)
        }
        if not add_fields:
            validate_fields(self._schema().names, list(values))
        if order_by is None:
            rows = stage(rows, "load-input")
        folder = f"{self._folder}/loads/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        spec = TableLoadSpec(
            operation, batch_size, self._key, values, rules, source_name, folder
        )
        return self._attempt(spec, 1, rows, run_time)

    def retry(
        self, report: LoadReport[TableLoadSpec], rules: Sequence[Rule] | None = None
    ) -> LoadReport[TableLoadSpec]:
        """Retry a report's failed rows with the same settings, optionally overriding the validation rules.

        Rows superseded by a later successful row of the same load are skipped and reported in ``held_back``.
        """
        spec = report.load if rules is None else replace(report.load, rules=rules)
        successes = Table(self.records.spark, spec.folder).read().where("success")
        failures = report.failures.select("row_id", "original_record")
        marked_failures = stage(
            mark_superseded(failures, successes, record_key(failures, spec.key)),
            "retry",
        )
        retry_rows = marked_failures.where("superseded_by IS NULL").drop(
            "superseded_by"
        )
        retry_report = self._attempt(spec, report.attempt + 1, retry_rows, None)
        return replace(
            retry_report, held_back=marked_failures.where("superseded_by IS NOT NULL")
        )

    def _attempt(
        self,
        spec: TableLoadSpec,
        attempt: int,
        rows: DataFrame,
        run_time: datetime | None,
    ) -> LoadReport:
        target_schema = self._schema()
        validated_rows = _validate_rows(rows, target_schema, spec)
        ids = stage(
            validated_rows.selectExpr(
                "row_id", "record_id", "problems IS NULL AS passes"
            ).distinct(),
            "load-ids",
        )
        stored_keys = self._stored(ids.where("passes").select("record_id")).select(
            named(spec.key).alias("record_id")
        )
        pending_inserts = (
            changes.report.outcomes.where("action = 'inserted'")
            for changes in self._pending or ()
        )
        existing_keys = concatenate(
            [
                stored_keys,
                *(outcomes.select("record_id") for outcomes in pending_inserts),
            ]
        )
        outcomes = _assign_verdicts(
            validated_rows, ids, existing_keys, spec
        ).withColumn("attempt", lit(attempt))
        written_outcomes = Table(self.records.spark, spec.folder).append(
            with_created_date(outcomes, run_time)
        )
        report = LoadReport.of(spec, attempt, written_outcomes)
        changes = _Changes(report, _get_latest_changes(report, target_schema))
        if self._pending is None:
            self._commit([changes])
        else:
            self._pending.append(changes)
        return report

    def _stored(self, keys: DataFrame | None) -> DataFrame:
        if not self.records.exists():
            return self._initial
        if keys is None:
            return self.records.read()
        return self.records.read_around(
            keys.select(keys[0].try_cast(self._schema()[self._key].dataType))
        )

    def _schema(self) -> StructType:
        """Return the target schema without listing its files."""
        columns = [
            *(self.records.read([]) if self.records.exists() else self._initial).schema
        ]
        columns += [
            column
            for changes in self._pending or ()
            for column in changes.values.schema["_change"].dataType
        ]
        columns_by_name = {
            column.name: column
            for column in columns
            if column.name not in AUDIT_COLUMNS
        }
        return StructType(list(columns_by_name.values()))

    def _commit(self, change_sets: Sequence[_Changes]) -> None:
        successes = (changes.report.successes for changes in change_sets)
        keys = concatenate(
            [
                rows.selectExpr("record_id AS key", "action = 'inserted' AS is_new")
                for rows in successes
            ]
        )
        last_report = change_sets[-1].report
        last_load = {
            "outcomes": last_report.load.folder,
            "attempt": last_report.attempt,
            **last_report.counts(),
        }
        self.records.merge(
            _combine_load_changes(change_sets),
            keys,
            partial(_apply_changes, len(change_sets)),
            self._initial,
            last_load=last_load,
        )


def _unpack_records(rows: DataFrame) -> DataFrame:
    """Flatten ``original_record`` for the caller's expressions, nesting internal columns under ``_row``."""
    return rows.selectExpr("struct(*) AS _row", "original_record.*")


def _validate_rows(
    rows: DataFrame, target_schema: StructType, spec: TableLoadSpec
) -> DataFrame:
    """Add each row's target ``record_id`` and the validation errors (``problems``) that need no target lookup."""
    records = _unpack_records(rows)
    key_type = target_schema[spec.key].dataType
    input_key = named(spec.key) if spec.key in records.columns else lit(None)
    record_id = input_key.try_cast(key_type)
    if spec.operation != "update" and isinstance(key_type, StringType):
        id_components = (
            lit(spec.source_name).alias("source"),
            col("_row.row_id"),
            col("_row.original_record"),
        )
        record_id = coalesce(record_id, new_id(*id_components))

    input_schema = records.select(
        *(value.alias(name) for name, value in spec.values.items())
    ).schema
    cast_checks = [
        (
            value.isNotNull() & value.try_cast(target_schema[name].dataType).isNull(),
            f"bad {name}",
        )
        for name, value in spec.values.items()
        if name in target_schema.names
        and input_schema[name].dataType != target_schema[name].dataType
    ]
    checks = [*spec.rules, *cast_checks, (record_id.isNull(), "missing id")]
    errors = concat_ws(
        MESSAGE_SEPARATOR,
        *(when(is_invalid, message) for is_invalid, message in checks),
    )
    return records.select(
        "_row.*",
        record_id.alias("record_id"),
        input_key.isNull().alias("key_generated"),
        nullif(errors, lit("")).alias("problems"),
    )


def _assign_verdicts(
    validated_rows: DataFrame,
    ids: DataFrame,
    existing_keys: DataFrame,
    spec: TableLoadSpec,
) -> DataFrame:
    """Determine each row's outcome from the ids alone, then join back to the wide rows on ``row_id``."""
    valid_ids = ids.where("passes").select("row_id", "record_id")
    if spec.operation == "update":
        marked_ids = skew_aware_join(
            valid_ids, existing_keys, ["record_id"], ["row_id"], "semi"
        )
        action_sql = "if(marked, 'updated', NULL)"
        rejection_reason = "id not found"
    else:
        first_rows = valid_ids.groupBy("record_id").agg(F.min("row_id").alias("row_id"))
        marked_ids = first_rows.join(existing_keys, "record_id", "anti")
        fallback_sql = "'updated'" if spec.operation == "upsert" else "NULL"
        action_sql = f"if(marked, 'inserted', {fallback_sql})"
        rejection_reason = "duplicate id"
    return (
        deduplicate_feed(validated_rows)
        .join(
            assign_batches(ids, spec.batch_size).select("row_id", "batch_no"), "row_id"
        )
        .join(marked_ids.selectExpr("row_id", "true AS marked"), "row_id", "left")
        .withColumn("action", expr(f"if(problems IS NULL, {action_sql}, NULL)"))
        .selectExpr(
            "row_id",
            f"'{spec.operation}' AS operation",
            "batch_no",
            "action IS NOT NULL AS success",
            "false AS in_doubt",
            "action",
            "if(action IS NOT NULL, record_id, NULL) AS record_id",
            "action IS NOT NULL AND key_generated AS key_generated",
            f"if(action IS NULL, coalesce(problems, '{rejection_reason}'), NULL) AS error_message",
            "original_record",
        )
    )


def _attempt_name(report: LoadReport[TableLoadSpec]) -> str:
    return f"{report.load.folder.rpartition('/')[2]}/{report.attempt}"


def _get_latest_changes(
    report: LoadReport[TableLoadSpec], target_schema: StructType
) -> DataFrame:
    """Return one ``_change`` struct per key, with its latest successful row's values and the audit columns."""
    spec = report.load
    values = (
        (
            value.try_cast(target_schema[name].dataType)
            if name in target_schema.names
            else value
        ).alias(name)
        for name, value in spec.values.items()
    )
    audit_columns = (
        col("_row.action").alias("_action"),
        col("_row.row_id").alias("_last_row_id"),
        expr("1L AS _rows_applied"),
        col("_row.key_generated").alias("_key_generated"),
    )
    changes = _unpack_records(report.successes).select(
        col("_row.record_id").alias("key"),
        struct(*values, *audit_columns).alias("_change"),
    )
    change = col("_change").withField("_written_by", lit(_attempt_name(report)))
    if spec.operation != "insert":
        aggregates = (
            expr("bool_or(_change._action = 'inserted') AS is_new"),
            count("*").alias("applied"),
        )
        changes = get_latest_per_key(
            changes, ["key"], ["_change._last_row_id"], *aggregates
        )
        change = change.withField("_action", expr("if(is_new, 'inserted', 'updated')"))
        change = change.withField("_rows_applied", col("applied"))
    return changes.select(col("key").alias(spec.key), change.alias("_change"))


def _combine_load_changes(change_sets: Sequence[_Changes]) -> DataFrame:
    """Union the change sets, with the i-th load's changes in the column ``_change<i>``."""
    return concatenate(
        [
            changes.values.withColumnRenamed("_change", f"_change{i}")
            for i, changes in enumerate(change_sets)
        ]
    )


def _apply_changes(n_loads: int, rows: DataFrame, same_key: WindowSpec) -> DataFrame:
    """Merge changes into the stored records in load order. Each key has at most one change per load."""
    change_columns = [f"_change{i}" for i in range(n_loads)]
    # Insert rows become new records; other change rows are dropped once their values are propagated.
    is_record = coalesce(
        *(col(name)["_action"] == "inserted" for name in change_columns), lit(True)
    )
    propagated_changes = {
        name: first(name, ignorenulls=True).over(same_key) for name in change_columns
    }
    columns = {name: named(name) for name in rows.columns if name not in change_columns}
    for name in change_columns:
        for field in rows.schema[name].dataType.names:
            columns[field] = when(isnotnull(name), col(name)[field]).otherwise(
                columns.get(field)
            )
    records = (
        rows.withColumn("_is_record", is_record)
        .withColumns(propagated_changes)
        .where("_is_record")
    )
    return records.select(*(value.alias(name) for name, value in columns.items()))
