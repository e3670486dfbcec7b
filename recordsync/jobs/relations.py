"""Jobs that analyze relationships across records and objects, then prepare or load the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from recordsync.functions.text import normal_text, normal_phone
from recordsync.operators.extract import extract
from recordsync.operators.migration import migrate_accounts
from recordsync.operators.relations import (
    find_duplicate_groups,
    merge_duplicate_groups,
    find_orphans,
    top_parents,
)
from recordsync.operators.restore import restore_deleted
from recordsync.operators.skew import skew_aware_join
from recordsync.operators.table_load import TableLoader
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.storage import resolve_output_folder, stage
from recordsync.sources.table import Table, replace_tables

MERGED_COLUMNS = (
    "account_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "birthdate",
)
# Each object's foreign key column that references an account.
ACCOUNT_FOREIGN_KEYS = {
    "Account": "parent_id",
    "Contact": "account_id",
    "Opportunity": "account_id",
}


def account_top_parents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each account's top-level parent and hierarchy depth as input for an update load."""
    hierarchy = top_parents(DataFolder(spark, data_dir).records("Account"))
    return Table(spark, resolve_output_folder(spark, out_dir, "top-parents")).replace(
        hierarchy
    )


def contact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contacts transitively by shared email or phone and pick each group's surviving record."""
    contacts = DataFolder(spark, data_dir).records("Contact")
    return find_duplicate_groups(
        contacts, [normal_text(col("email")), normal_phone(col("phone"))]
    )


def merge_duplicate_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each group of duplicate contacts into its surviving record as input for an update load.

    For groups whose last names match, ``updates`` contains the survivors with newly filled fields
    and ``redirects`` maps the duplicates to their ``keep_id``. ``merged`` contains all groups.
    """
    contacts = DataFolder(spark, data_dir).records("Contact")
    output_dir = resolve_output_folder(spark, out_dir, "merges")
    groups = stage(
        contact_duplicate_groups(spark, data_dir).where("group_size > 1"), "groups"
    )
    merge_results = merge_duplicate_groups(
        contacts, groups, MERGED_COLUMNS, must_agree=normal_text(col("last_name"))
    )
    merged = Table(spark, f"{output_dir}/merged").replace(merge_results)
    auto_merged = merged.where("NOT needs_review")
    duplicates = groups.where("id <> keep_id").select("id", "keep_id")
    replace_tables(
        spark,
        output_dir,
        updates=auto_merged.where("filled_fields <> ''").select("id", *MERGED_COLUMNS),
        redirects=skew_aware_join(
            duplicates,
            auto_merged.selectExpr("id AS keep_id"),
            ["keep_id"],
            ["id"],
            "semi",
        ),
    )
    return merged


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, contacts and opportunities that reference a nonexistent account."""
    data = DataFolder(spark, data_dir)
    references = {
        name: (data.records(name), column)
        for name, column in ACCOUNT_FOREIGN_KEYS.items()
    }
    return find_orphans(data.records("Account"), references)


def restore_deleted_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore accounts that exist only in ``accounts_before`` and update the foreign keys that reference them.

    Each object's new table is written to ``<out_dir>/<object>/records``. Returns every written record with
    the account it now represents or references. Rerunning with the same output folder is a no-op.
    """
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir, "restore")
    loaders = {
        name: TableLoader(data.records(name), f"{output_dir}/{name}")
        for name in ACCOUNT_FOREIGN_KEYS
    }
    written = restore_deleted(
        data.table("accounts_before"),
        "Account",
        loaders,
        ACCOUNT_FOREIGN_KEYS,
        output_dir,
    )
    account_columns = ("name", "industry", "annual_revenue")
    accounts = (
        loaders["Account"]
        .read(written.select("new_id"))
        .selectExpr("id AS new_id", *account_columns)
    )
    return skew_aware_join(written, accounts, ["new_id"], ["id"], "inner").selectExpr(
        "object_name",
        "id",
        "action",
        "old_id AS old_account_id",
        "new_id AS new_account_id",
        *account_columns,
    )


def migrate_with_new_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate accounts and contacts to a new target with new ids and return each contact's outcome."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir, "migration")
    outcomes = migrate_accounts(
        data.records("Account"), data.records("Contact"), output_dir
    )
    return outcomes.select(
        "old_id", "success", "new_id", "new_account_id", "account_name"
    )


def rollup_write_back(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate won opportunities per account and load the totals into two new account fields."""
    data = DataFolder(spark, data_dir)
    won = extract(
        data.records("Opportunity"),
        ["account_id", "amount"],
        "stage = 'Won' AND account_id IS NOT NULL",
    )
    totals = won.groupBy(col("account_id").alias("id")).agg(
        count("*").alias("won_count"), F.sum("amount").alias("won_amount")
    )
    loader = TableLoader(
        data.records("Account"), resolve_output_folder(spark, out_dir, "accounts")
    )
    return loader.load(totals, "update", add_fields=True).outcomes.selectExpr(
        "original_record.id AS account_id",
        "original_record.won_count",
        "original_record.won_amount",
        "success",
        "error_message",
    )
