"""Main entry point for the remote service: extract, query, mirror, load and retry."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from recordsync.functions.field_types import column_type
from recordsync.operators.answers import read_deduplicated, require_complete
from recordsync.operators.batches import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_OPERATION,
    validate_load_args,
    creates_record,
    record_key,
)
from recordsync.operators.extract import Predicate, validate_fields
from recordsync.operators.load_input import Records, fingerprint, with_row_id
from recordsync.operators.mirror import commit_changes, read_watermark
from recordsync.operators.outcomes import mark_superseded
from recordsync.operators.paths import Relations
from recordsync.operators.preparation import deduplicate_feed
from recordsync.operators.records import clean_records
from recordsync.operators.report import LoadReport
from recordsync.operators.resumable import ResumableExtract
from recordsync.operators.service_extract import (
    plan_service_ranges,
    build_range_requests,
    service_pages,
    get_boundary_type,
)
from recordsync.operators.service_load import (
    plan_batches,
    plan_waves,
    send_attempt,
    stored_lanes,
)
from recordsync.operators.skew import get_latest_per_key
from recordsync.plans.compound import CompoundPlan
from recordsync.plans.cuts import validate_num_ranges
from recordsync.plans.ranges import DEFAULT_NUM_RANGES, RangePlan, parse_boundary
from recordsync.sources.client import (
    DEFAULT_CONCURRENCY,
    MODIFIED_FIELD,
    SERVICE_KEY,
    Connect,
    Request,
    literal,
)
from recordsync.sources.pages import (
    parse_pages,
    explode_typed_records,
    with_column_names,
)
from recordsync.sources.storage import Folder, resolve_output_folder, scratch_folder
from recordsync.sources.table import Table

_SINGLE_RANGE_PLAN = CompoundPlan(RangePlan(SERVICE_KEY, StringType(), ()))
# Ranges per session between commits; enough to smooth out skew in range sizes.
_RANGES_PER_SESSION = 4


@dataclass(frozen=True)
class ServiceLoad:
    """Configuration for one load, including the folder that stores its input, journal and outcomes."""

    object_name: str
    operation: str
    batch_size: int
    parent_field: str | None
    consecutive: bool
    lanes: int
    folder: str

    def written_record(self, df: DataFrame) -> Column:
        """Return the id of the existing record each row modifies. Null for inserts, even if the row has an id."""
        return lit(None) if self.operation == "insert" else record_key(df, SERVICE_KEY)


class Connector:
    """Transfers records between Spark and the service using a caller-supplied client.

    Logs in on construction to fail fast on bad credentials. The driver session only fetches object
    metadata and bounds; records are transferred by at most ``concurrency`` sessions on executors.
    """

    def __init__(
        self,
        spark: SparkSession,
        connect: Connect,
        concurrency: int = DEFAULT_CONCURRENCY,
    ):
        if concurrency < 1:
            raise ValueError(f"The concurrency must be at least 1, not {concurrency}")
        self.spark, self.concurrency = spark, concurrency
        self._connect, self._client = connect, connect()
        self._descriptions: dict[str, dict[str, Mapping]] = {}

    def describe(self, object_name: str) -> dict[str, Mapping]:
        """Return the object's field metadata keyed by name, cached until :meth:`clear_caches`."""
        if object_name not in self._descriptions:
            entries = self._client.describe(object_name)
            self._descriptions[object_name] = {
                entry["name"]: entry for entry in entries if entry and entry.get("name")
            }
        return self._descriptions[object_name]

    def clear_caches(self) -> None:
        self._descriptions.clear()

    def extract(
        self,
        object_name: str,
        fields: Sequence[str] | None = None,
        where: str | None = None,
        partition_field: str | None = None,
        num_ranges: int = DEFAULT_NUM_RANGES,
        *,
        balance: bool = False,
        cuts: Sequence | CompoundPlan | None = None,
        relations: Relations | None = None,
        folder: str | None = None,
        ranges_per_step: int | None = None,
    ) -> DataFrame:
        """Extract matching records, with columns in ``fields`` order and types from the object's metadata.

        ``where`` uses the service's query language. A path such as ``Account.Name`` becomes a column of that
        name, with the target field's type if ``relations`` resolves the path and string otherwise. If any
        field is a subquery, the schema is inferred as in :meth:`query`.

        With a ``partition_field``, each range runs as one query in one task. Ranges have equal width
        unless ``cuts`` supplies boundaries or ``balance`` runs count queries to even out their sizes.
        Balancing also splits records that share a partition value by id. Passing ``cuts`` built from a
        local copy by :func:`plan_compound` does the same without count queries.
        Ranges are read at different times, so partition on an immutable field.

        Malformed pages are retried, and a result that remains incomplete raises ``IncompleteQueryResultError``.
        If ``Id`` is selected, records are deduplicated across pages and ranges.

        Pages are checkpointed to ``folder``, ``ranges_per_step`` ranges at a time. Passing the folder
        of an interrupted extract fetches only the missing steps; passing that of a completed extract
        starts a new one alongside it.
        """
        validate_num_ranges(num_ranges)
        field_metadata = self.describe(object_name)
        fields = tuple(fields or field_metadata)
        direct_fields = [name for name in fields if name.isidentifier()]
        validate_fields(
            list(field_metadata),
            [*direct_fields, partition_field] if partition_field else direct_fields,
        )
        paths = [name.split(".") for name in fields]
        is_flat = all(segment.isidentifier() for path in paths for segment in path)
        types = (
            [self._path_type(object_name, path, relations or {}) for path in paths]
            if is_flat
            else []
        )
        request = Request(object_name, fields, where, partition_field)

        def make_plan() -> CompoundPlan:
            if partition_field is None or (num_ranges == 1 and cuts is None):
                return _SINGLE_RANGE_PLAN
            field = field_metadata[partition_field]
            if isinstance(cuts, CompoundPlan):
                return cuts
            if cuts is not None:
                return CompoundPlan(
                    RangePlan(
                        partition_field,
                        get_boundary_type(field),
                        tuple(sorted(set(cuts))),
                    )
                )
            return plan_service_ranges(
                self._client, request, field, num_ranges, balance
            )

        by_id = SERVICE_KEY in fields
        pages = self._land(request, make_plan, folder, ranges_per_step, by_id)
        parse = (
            partial(_parse_typed_records, _build_nested_schema(list(zip(paths, types))))
            if is_flat
            else clean_records
        )
        records = read_deduplicated(pages, parse) if by_id else parse(pages)
        if not is_flat:
            return _parse_with_inferred_schema(records)
        columns = (
            reduce(Column.getField, path[1:], col(path[0])).alias(".".join(path))
            for path in paths
        )
        return records.select(*columns)

    def query(
        self,
        text: str,
        schema: StructType | str | None = None,
        *,
        folder: str | None = None,
    ) -> DataFrame:
        """Send a query to the service unchanged and return the resulting records.

        If no schema is given, it is inferred from all records, including nested ones. An empty
        result then has only an ``Id`` column, since there is nothing to infer from.
        """
        pages = self._land(Request(statement=text), lambda: _SINGLE_RANGE_PLAN, folder)
        if schema is None:
            return _parse_with_inferred_schema(clean_records(pages))
        return _parse_typed_records(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema, pages
        ).drop("page_id", "pos")

    def mirror(
        self,
        object_name: str,
        fields: Sequence[str],
        folder: str,
        partition_field: str | None = None,
        num_ranges: int = DEFAULT_NUM_RANGES,
    ) -> DataFrame:
        """Incrementally sync a local copy of the fields, fetching only records changed since the last call.

        Returns the copy with table-style column names and the ``action`` this call applied to
        each record. Any refetched record is marked ``updated``. Deletes in the service are
        not propagated.
        """
        validate_fields(list(self.describe(object_name)), [*fields, MODIFIED_FIELD])
        table = Table(self.spark, folder)
        watermark = read_watermark(table)
        where = watermark and f"{MODIFIED_FIELD} >= {literal(watermark)}"
        # Capture the watermark first so a record modified after its range is read is refetched next run.
        _, max_modified = self._client.bounds(
            Request(object_name, where=where, partition_field=MODIFIED_FIELD)
        )
        extract_fields = list(dict.fromkeys([SERVICE_KEY, *fields, MODIFIED_FIELD]))
        changes_df = with_column_names(
            self.extract(
                object_name, extract_fields, where, partition_field, num_ranges
            )
        )
        next_watermark = (
            watermark
            if max_modified is None
            else parse_boundary(str(max_modified), TimestampType())
        )
        return commit_changes(
            table,
            get_latest_per_key(changes_df, ["id"], ["modified_date"]),
            next_watermark,
            only_newer=False,
        )

    def load(
        self,
        object_name: str,
        data: Records,
        operation: str = DEFAULT_OPERATION,
        batch_size: int = DEFAULT_BATCH_SIZE,
        *,
        order_by: str | None = None,
        parent_field: str | None = None,
        consecutive: bool = False,
        lanes: int | None = None,
        folder: str | None = None,
    ) -> LoadReport[ServiceLoad]:
        """Insert, update or upsert rows in batches. Column names must match the service's fields.

        ``order_by`` names an integer sort column, which is not sent. Rows for the same record are
        sent in that order. To preserve it, records with multiple rows are batched separately across
        ``lanes`` parallel lanes, by default one per session. With ``consecutive``, batches are instead
        contiguous slices of the input, sent in waves: each batch waits for those containing earlier
        rows for its records. Rows with the same ``parent_field`` value are batched together to
        reduce lock contention on the parent.

        The input, journal and outcomes are stored in ``folder``. Pass the same rows and folder
        to resume an interrupted load. A folder that belongs to a different load is rejected.
        """
        validate_load_args(operation, batch_size)
        if consecutive and parent_field:
            raise ValueError("Batches cannot be both consecutive and grouped by parent")
        request = [object_name, operation, batch_size, parent_field, consecutive]
        df = with_row_id(self.spark, data, order_by)
        validate_fields(
            df.schema["original_record"].dataType.names,
            [parent_field] if parent_field else [],
        )
        load_folder = Folder(
            self.spark, resolve_output_folder(self.spark, folder, "load")
        )
        load = ServiceLoad(
            *request,
            stored_lanes(load_folder, lanes, self.concurrency),
            load_folder.path,
        )
        df = df if order_by is None else deduplicate_feed(df)
        input_table = Table(self.spark, f"{load.folder}/input")
        has_order = order_by is not None or not isinstance(data, DataFrame)
        if not input_table.exists():
            input_table.replace(df, request=request)
        elif input_table.notes()["request"] != request or fingerprint(
            input_table.read(), has_order
        ) != fingerprint(df, has_order):
            raise ValueError(
                f"{load.folder} holds another load or other rows: {input_table.notes()['request']}"
            )
        return self._send(load, 1, input_table.read(), f"{load.folder}/attempt-1")

    def retry(
        self,
        report: LoadReport[ServiceLoad],
        batch_size: int | None = None,
        *,
        where: Predicate = None,
        operation: str | None = None,
        risk_duplicates: bool = False,
    ) -> LoadReport[ServiceLoad]:
        """Retry a report's failed rows, optionally filtered by ``where``, and report on those rows only.

        The operation and batch size default to those of the report. In-doubt rows that would
        create a record are skipped unless ``risk_duplicates`` is set. Rows that have since been
        accepted, or are superseded by a later accepted row for the same record, are never resent.
        """
        overrides = {"batch_size": batch_size, "operation": operation}
        load = replace(
            report.load,
            **{name: value for name, value in overrides.items() if value is not None},
        )
        validate_load_args(load.operation, load.batch_size)
        failures = report.failures if where is None else report.failures.where(where)
        if not risk_duplicates:
            retry_operation = lit(load.operation)
            may_duplicate = creates_record(failures, SERVICE_KEY) | creates_record(
                failures, SERVICE_KEY, retry_operation
            )
            failures = failures.where(~(col("in_doubt") & may_duplicate))
        failures = failures.select("row_id", "original_record")

        # The folder name is deterministic, so rerunning the same retry resumes it instead of repeating it.
        attempt = report.attempt + 1
        attempt_folder = f"{load.folder}/attempt-{attempt}-{load.operation}-{load.batch_size}-{fingerprint(failures)}"
        input_table = Table(self.spark, f"{attempt_folder}/input")
        if not input_table.exists():
            accepted_df = self._accepted(load)
            pending_df = failures.join(accepted_df, "row_id", "anti")
            input_table.replace(
                mark_superseded(pending_df, accepted_df, load.written_record(failures))
            )
        retry_report = self._send(
            load,
            attempt,
            input_table.read().where("superseded_by IS NULL").drop("superseded_by"),
            attempt_folder,
        )
        return replace(
            retry_report,
            held_back=input_table.read().where("superseded_by IS NOT NULL"),
        )

    def _accepted(self, load: ServiceLoad) -> DataFrame:
        attempts = (
            name
            for name in Folder(self.spark, load.folder).names()
            if name.startswith("attempt-")
        )
        tables = (
            Table(self.spark, f"{load.folder}/{name}/outcomes") for name in attempts
        )
        accepted_dfs = (
            table.read().where("success") for table in tables if table.exists()
        )
        return reduce(
            DataFrame.union,
            (df.select("row_id", "original_record") for df in accepted_dfs),
        )

    def _path_type(
        self, object_name: str, path: Sequence[str], relations: Relations
    ) -> DataType:
        for segment in path[:-1]:
            if segment not in relations.get(object_name, {}):
                return StringType()
            object_name = relations[object_name][segment].target
        validate_fields(list(self.describe(object_name)), path[-1:])
        return column_type(self.describe(object_name)[path[-1]])

    def _land(
        self,
        request: Request,
        make_plan: Callable[[], CompoundPlan],
        folder: str | None,
        ranges_per_step: int | None = None,
        by_id: bool = False,
    ) -> DataFrame:
        def fetch_pages(plan: CompoundPlan, first: int, last: int) -> DataFrame:
            requests = build_range_requests(request, plan, first, last)
            return service_pages(self.spark, self._connect, requests, self.concurrency)

        folder = resolve_output_folder(self.spark, folder, "pages")
        tables = (
            Table(self.spark, f"{folder}/extract-{number}") for number in count(1)
        )
        table = next(table for table in tables if not table.notes().get("done"))
        identity = {"query": request.text(), "field": request.partition_field}
        extractor = ResumableExtract(
            table,
            identity,
            make_plan,
            fetch_pages,
            partial(require_complete, by_id=by_id),
            CompoundPlan,
        )
        pages = extractor.run(ranges_per_step or _RANGES_PER_SESSION * self.concurrency)
        return pages.where("NOT garbled").select("query_id", "page_id", "body")

    def _send(
        self, load: ServiceLoad, attempt: int, df: DataFrame, attempt_folder: str
    ) -> LoadReport[ServiceLoad]:
        df = df.withColumn("load_id", lit(0).cast("bigint"))
        loads = self.spark.range(1).selectExpr(
            "id AS load_id",
            f"'{load.operation}' AS operation",
            f"{load.batch_size:d} AS batch_size",
            "0 AS turn",
        )
        key = load.written_record(df)
        if load.consecutive:
            steps = plan_waves(df, loads, key)
        else:
            parent_key = (
                col("original_record")[load.parent_field] if load.parent_field else None
            )
            steps = [plan_batches(df, loads, key, load.lanes, parent_key)]
        outcomes = send_attempt(
            steps,
            load.object_name,
            self._connect,
            attempt_folder,
            attempt,
            self.concurrency,
        )
        return LoadReport.of(load, attempt, outcomes.drop("load_id"))


def _build_nested_schema(
    fields: Sequence[tuple[Sequence[str], DataType]],
) -> StructType:
    """Build a nested schema from ``(path, data_type)`` pairs."""
    schema = StructType()
    for name in dict.fromkeys(path[0] for path, _ in fields):
        subfields = [
            (path[1:], data_type) for path, data_type in fields if path[0] == name
        ]
        schema.add(
            name,
            _build_nested_schema(subfields) if subfields[0][0] else subfields[0][1],
        )
    return schema


def _parse_typed_records(schema: StructType, pages: DataFrame) -> DataFrame:
    return explode_typed_records(parse_pages(pages, schema), schema)


def _parse_with_inferred_schema(cleaned_df: DataFrame) -> DataFrame:
    jsonl_folder = scratch_folder(cleaned_df.sparkSession, "records")
    cleaned_df.select("record").write.text(jsonl_folder)
    records = cleaned_df.sparkSession.read.json(jsonl_folder)
    return (
        records
        if records.columns
        else records.select(lit(None).cast("string").alias(SERVICE_KEY))
    )
