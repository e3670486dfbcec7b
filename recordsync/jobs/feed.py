"""Jobs that prepare the upstream account feed and load it into the account table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, trim

from recordsync.functions.numbers import parse_double, parse_long
from recordsync.functions.times import parse_instant
from recordsync.operators.batches import (
    DEFAULT_BATCH_SIZE,
    validate_load_args,
    assign_batches,
)
from recordsync.operators.preparation import (
    get_changed_rows,
    deduplicate_feed,
    find_write_conflicts,
    assign_dependency_waves,
    resolve_ids,
    resolve_parents,
)
from recordsync.operators.report import LoadReport
from recordsync.operators.table_load import TableLoader
from recordsync.operators.two_way import synchronise
from recordsync.operators.undo import back_up_before_update, undo
from recordsync.sources.buckets import DEFAULT_BUCKET_RECORDS
from recordsync.sources.csv_files import MALFORMED_COLUMN, read_csv
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.schemas import TABLE_SCHEMAS
from recordsync.sources.storage import resolve_output_folder, stage
from recordsync.sources.table import Table

SUPPLIED_COLUMNS = ("name", "industry", "annual_revenue")
SECOND_LOAD_CUTOFF = datetime(2025, 12, 1, tzinfo=timezone.utc)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("account_feed")


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).records("Account")


def _load_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    operation: str,
    batch_size: int,
    records_per_bucket: int,
) -> tuple[LoadReport, DataFrame]:
    validate_load_args(operation, batch_size)
    feed = _read_feed(spark, data_dir)
    loader = TableLoader(
        _read_accounts(spark, data_dir),
        resolve_output_folder(spark, out_dir, "accounts"),
        "id",
        records_per_bucket,
    )
    report = loader.load(
        feed,
        operation,
        batch_size,
        order_by="row_id",
        fields=SUPPLIED_COLUMNS,
        source_name="account_feed",
    )
    return report, loader.audited(report)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's ``changed_at`` as a timestamp, or null if invalid."""
    feed = deduplicate_feed(_read_feed(spark, data_dir).select("row_id", "changed_at"))
    return feed.withColumn("changed_ts", parse_instant(col("changed_at")))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's free-text employee count as both a double and a long."""
    feed = deduplicate_feed(_read_feed(spark, data_dir).select("row_id", "employees"))
    employees = col("employees")
    return feed.withColumns(
        {"as_double": parse_double(employees), "as_long": parse_long(employees)}
    )


def load_batches(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Assign feed rows to consecutive fixed-size batches."""
    return assign_batches(_read_feed(spark, data_dir), batch_size)


def load_changed_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write only the feed rows that would change an account, to reduce the number of rows sent."""
    changed = get_changed_rows(
        _read_feed(spark, data_dir), _read_accounts(spark, data_dir), SUPPLIED_COLUMNS
    )
    written = Table(
        spark, resolve_output_folder(spark, out_dir, "changed-feed")
    ).replace(changed)
    return written.select("row_id", "id", "operation", "changed_fields")


def load_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed rows that would overwrite a newer account update, for manual review."""
    conflicts = find_write_conflicts(
        _read_feed(spark, data_dir), _read_accounts(spark, data_dir), SUPPLIED_COLUMNS
    )
    written = Table(spark, resolve_output_folder(spark, out_dir, "conflicts")).replace(
        conflicts
    )
    return written.select(
        "row_id", "id", "change_time", "modified_date", "changed_fields"
    )


def load_resolve_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the feed's external parent keys to account ids."""
    return resolve_parents(_read_feed(spark, data_dir), _read_accounts(spark, data_dir))


def load_parent_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the feed's new accounts to dependency waves so that no child loads before its parent."""
    return assign_dependency_waves(
        _read_feed(spark, data_dir), _read_accounts(spark, data_dir)
    )


def load_insert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    records_per_bucket: int = DEFAULT_BUCKET_RECORDS,
) -> DataFrame:
    """Insert the feed into the account table and return each row's outcome."""
    report, _ = _load_feed(
        spark, data_dir, out_dir, "insert", batch_size, records_per_bucket
    )
    return report.outcomes.select(
        "row_id", "batch_no", "success", "error_message", "record_id", "created_date"
    )


def load_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    records_per_bucket: int = DEFAULT_BUCKET_RECORDS,
) -> DataFrame:
    """Update existing accounts from the feed and return the accounts with audit columns."""
    _, accounts = _load_feed(
        spark, data_dir, out_dir, "update", batch_size, records_per_bucket
    )
    return accounts.selectExpr(
        "id",
        *SUPPLIED_COLUMNS,
        "employees",
        "_last_row_id AS last_row_id",
        "_rows_applied AS rows_applied",
    )


def load_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    records_per_bucket: int = DEFAULT_BUCKET_RECORDS,
) -> DataFrame:
    """Upsert the feed into the account table and return the accounts with the action applied to each.

    ``record_key`` identifies a record by its id or, if the id was generated, by its source row id.
    """
    _, accounts = _load_feed(
        spark, data_dir, out_dir, "upsert", batch_size, records_per_bucket
    )
    return accounts.selectExpr(
        "if(_key_generated, concat('row:', _last_row_id), concat('id:', id)) AS record_key",
        "id",
        *SUPPLIED_COLUMNS,
        "employees",
        "_action AS action",
        "_last_row_id AS last_row_id",
    )


def load_upsert_by_external_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed by external key instead of id and return each row's outcome.

    This lets a source system without account ids update its accounts instead of creating duplicates.
    """
    loader = TableLoader(
        _read_accounts(spark, data_dir),
        resolve_output_folder(spark, out_dir, "accounts"),
    )
    report = loader.load(
        stage(resolve_ids(_read_feed(spark, data_dir), loader.read()), "resolved-feed"),
        "upsert",
        order_by="row_id",
        fields=["external_key", *SUPPLIED_COLUMNS],
        rules=[
            (isnull("external_key"), "missing external key"),
            (col("match_count") > 1, "shared external key"),
        ],
    )
    return report.outcomes.selectExpr(
        "row_id",
        "original_record.external_key",
        "if(original_record.match_count = 1, record_id, NULL) AS matched_id",
        "success",
        "action",
        "error_message",
    )


def load_from_files(
    spark: SparkSession, data_dir: str, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a CSV feed into the account table and return each row's outcome.

    Rows that fail validation are written to ``quarantine`` with their error messages. Lines that
    cannot be parsed or have no ``row_id`` are written to ``malformed``.
    """
    folder = resolve_output_folder(spark, out_dir, "accounts")
    # Stage the input: a load scans it several times, and CSV is slow to parse and has no column pruning.
    raw_feed = stage(read_csv(spark, csv_dir, TABLE_SCHEMAS["account_feed"]), "csv")
    is_well_formed = col(MALFORMED_COLUMN).isNull() & col("row_id").isNotNull()
    Table(spark, f"{folder}/malformed").replace(raw_feed.where(~is_well_formed))

    employees = trim("employees")
    report = TableLoader(_read_accounts(spark, data_dir), folder).load(
        raw_feed.where(is_well_formed).drop(MALFORMED_COLUMN),
        "upsert",
        order_by="row_id",
        fields={
            **{name: col(name) for name in SUPPLIED_COLUMNS},
            "employees": employees.try_cast("bigint"),
        },
        rules=[
            (isnull("name") | (trim("name") == ""), "missing name"),
            (~employees.rlike(r"\A[0-9]{1,18}\z"), "bad employees"),
            (col("annual_revenue") < 0, "negative revenue"),
        ],
        source_name="account_feed",
    )
    Table(spark, f"{folder}/quarantine").replace(
        report.failures.select("row_id", "original_record.*", "error_message")
    )
    return report.outcomes.select(
        "row_id", "original_record.name", "success", "error_message", "action"
    )


def load_undo(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = SECOND_LOAD_CUTOFF,
) -> DataFrame:
    """Update accounts from the feed in two loads split at ``cutoff``, then roll back the first load.

    Fields that the second load changed again are not restored, and are written to ``conflicts``.
    Both loads and the rollback commit in one transaction, so the table is written once.
    """
    folder = resolve_output_folder(spark, out_dir, "accounts")
    loader = TableLoader(DataFolder(spark, data_dir).records("Account"), folder)
    feed = _read_feed(spark, data_dir)
    is_first_load = col("received_at") < cutoff
    first_load, second_load = (
        feed.where(predicate).select("row_id", "id", *SUPPLIED_COLUMNS)
        for predicate in (is_first_load, ~is_first_load)
    )
    backup = back_up_before_update(
        loader, first_load, SUPPLIED_COLUMNS, "row_id", Table(spark, f"{folder}/backup")
    )
    with loader.transaction():
        for updates in (first_load, second_load):
            loader.load(updates, "update", order_by="row_id")
        counts = undo(loader, backup, Table(spark, f"{folder}/conflicts"))
    accounts = loader.read().select("id", *SUPPLIED_COLUMNS).join(counts, "id", "left")
    return accounts.fillna(0, ["restored_count", "conflict_count"])


def sync_both_ways(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a field-level three-way merge of the accounts and the feed, with ``accounts_before`` as the base.

    Upstream changes are upserted, and local changes are written out for upstream. If both sides
    changed a field, the account keeps its value and the conflict is written out.
    """
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "accounts")
    loader = TableLoader(data.records("Account"), folder)
    counts = synchronise(
        loader,
        data.table("accounts_before"),
        data.table("account_feed"),
        SUPPLIED_COLUMNS,
        folder,
    )
    return (
        loader.read()
        .select("id", *SUPPLIED_COLUMNS)
        .join(counts, "id", "left")
        .fillna(0, counts.columns[1:])
    )
