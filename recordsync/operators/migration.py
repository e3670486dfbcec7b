"""Migrate parent and child records into an empty target that assigns every record a new id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from recordsync.functions.payloads import new_id
from recordsync.operators.skew import skew_aware_join
from recordsync.sources.storage import stage
from recordsync.sources.table import Table, replace_tables


def _generate_migrated_id(object_name: str, old_id_column: str) -> Column:
    return new_id(lit(object_name).alias("object"), col(old_id_column).alias("old_id"))


def migrate_accounts(
    accounts: DataFrame, contacts: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``accounts``, ``contacts``, ``id_map`` and ``failed_contacts`` under ``output_dir``.

    Returns one outcome per contact. Contacts are remapped to their account's new id, and fail
    if the referenced account does not exist. Parent references between accounts are not migrated.

    Each new id is a hash of the object name and the old id, so a rerun generates the same ids
    and the id map is only an output, not a lookup table to join against.
    """
    spark = accounts.sparkSession
    migrated_accounts = Table(spark, f"{output_dir}/accounts").replace(
        accounts.withColumns(
            {
                "id": _generate_migrated_id("Account", "id"),
                "parent_id": lit(None).cast("string"),
            }
        )
    )
    new_account_id = when(
        col("account_id").isNotNull(), _generate_migrated_id("Account", "account_id")
    )
    contact_rows = contacts.select(
        col("id").alias("old_id"),
        new_account_id.alias("new_account_id"),
        struct("*").alias("original_record"),
    )
    account_lookup = migrated_accounts.selectExpr(
        "id AS new_account_id", "name AS account_name", "true AS found"
    )
    joined = skew_aware_join(
        contact_rows, account_lookup, ["new_account_id"], ["old_id"]
    ).withColumn("success", expr("new_account_id IS NULL OR found IS NOT NULL"))
    success = col("success")
    outcomes = stage(
        joined.select(
            "old_id",
            success,
            when(success, _generate_migrated_id("Contact", "old_id")).alias("new_id"),
            when(success, col("new_account_id")).alias("new_account_id"),
            "account_name",
            when(~success, "account not found").alias("error_message"),
            "original_record",
        ),
        "migration",
    )

    migrated_contacts = outcomes.where(success)
    record_with_new_id = col("original_record").withField("id", col("new_id"))
    migrated_record = record_with_new_id.withField("account_id", col("new_account_id"))
    account_id_map = accounts.select(
        lit("Account").alias("object_name"),
        col("id").alias("old_id"),
        _generate_migrated_id("Account", "id").alias("new_id"),
    )
    replace_tables(
        spark,
        output_dir,
        contacts=migrated_contacts.select(migrated_record.alias("record")).select(
            "record.*"
        ),
        failed_contacts=outcomes.where(~success).select(
            "original_record.*", "error_message"
        ),
        id_map=account_id_map.union(
            migrated_contacts.select(lit("Contact"), "old_id", "new_id")
        ),
    )
    return outcomes
