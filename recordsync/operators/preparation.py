"""Prepare a load's input: validate and deduplicate rows, detect changes, resolve ids and order by dependency."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    struct,
    when,
)

from recordsync.functions.payloads import new_id
from recordsync.functions.text import field_name, named
from recordsync.functions.times import parse_date, parse_instant
from recordsync.operators.catalog import get_declared_fields
from recordsync.operators.graph import find_roots
from recordsync.operators.skew import get_latest_per_key, skew_aware_join
from recordsync.sources.storage import stage


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``row_id``; rows that share one are assumed to be identical."""
    return feed.dropDuplicates(["row_id"])


def split_valid_invalid(
    rows: DataFrame, columns: Sequence[str], describes: DataFrame, object_name: str
) -> tuple[DataFrame, DataFrame]:
    """Validate text columns against the object's schema; return valid rows, and invalid rows with their ``problems``.

    Each problem pairs a ``field_name`` with ``required``, ``too long`` or ``bad date``. Only these
    columns' field definitions are collected, and they are inlined as literals to avoid a join.
    """
    column_by_field = {field_name(column): column for column in columns}
    declared_fields = get_declared_fields(
        describes.where(col("object_name") == object_name)
    )
    field_definitions = declared_fields.where(
        col("field_name").isin(*column_by_field)
    ).collect()
    checks: dict[tuple[str, str], Column] = {}
    for field in sorted(
        field_definitions,
        key=lambda field: columns.index(column_by_field[field.field_name]),
    ):
        value = named(column_by_field[field.field_name])
        if field.required:
            checks[field.field_name, "required"] = value.isNull() | (value == "")
        if field.field_length is not None:
            checks[field.field_name, "too long"] = length(value) > field.field_length
        if field.field_type == "date":
            checks[field.field_name, "bad date"] = (
                value.isNotNull() & parse_date(value).isNull()
            )
    is_invalid = reduce(or_, checks.values(), lit(False)).eqNullSafe(True)
    problem_exprs = [
        when(check_failed, struct(*map(lit, problem)))
        for problem, check_failed in checks.items()
    ]
    problems = array_compact(
        array(*problem_exprs).cast("array<struct<field_name: string, problem: string>>")
    )
    return rows.where(~is_invalid), rows.where(is_invalid).withColumn(
        "problems", problems
    )


def get_changed_rows(
    feed: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the feed rows to upsert: the latest row per id, if it is new or changes any of the columns.

    Adds ``operation`` and, for updates, ``changed_fields``. Rows with a null id are
    always inserts; they bypass the join, where they would form a single hot key.
    """
    target_values = target.select("id", struct(*columns).alias("_stored"))
    keyed_rows = get_latest_per_key(
        feed.where("id IS NOT NULL"), ["id"], ["row_id"]
    ).join(target_values, "id", "left")
    candidates = keyed_rows.unionByName(
        deduplicate_feed(feed.where("id IS NULL")), allowMissingColumns=True
    )
    exists_in_target = col("_stored").isNotNull()
    return candidates.select(
        *feed.columns,
        when(exists_in_target, "update").otherwise("insert").alias("operation"),
        when(exists_in_target, _changed_fields(columns)).alias("changed_fields"),
    ).where("NOT changed_fields <=> ''")


def change_time() -> Column:
    """Return a feed row's event time: ``changed_at`` if it can be parsed, otherwise ``received_at``."""
    return coalesce(parse_instant(col("changed_at")), col("received_at"))


def find_write_conflicts(
    feed: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose upsert would overwrite a newer edit: they differ from a record modified after them.

    Only the latest row per id is checked. Adds ``change_time``, the target record's ``modified_date``
    and ``changed_fields``.
    """
    latest_rows = get_latest_per_key(
        feed.where("id IS NOT NULL"), ["id"], ["row_id"]
    ).withColumn("change_time", change_time())
    target_values = target.select(
        "id", struct(*columns).alias("_stored"), "modified_date"
    )
    return (
        latest_rows.join(target_values, "id")
        .withColumn("changed_fields", _changed_fields(columns))
        .where("change_time < modified_date AND changed_fields <> ''")
        .drop("_stored")
    )


def _changed_fields(columns: Sequence[str]) -> Column:
    return concat_ws(
        ",",
        *(
            when(~named(name).eqNullSafe(col("_stored")[name]), name)
            for name in columns
        ),
    )


def _match_external_keys(
    feed: DataFrame, target: DataFrame, join_key: str
) -> DataFrame:
    """Join the deduplicated feed to the target's ``external_key``, adding ``match_count`` and ``owner_id``."""
    key_lookup = (
        target.where("external_key IS NOT NULL")
        .groupBy(col("external_key").alias(join_key))
        .agg(count("*").alias("match_count"), F.min("id").alias("owner_id"))
    )
    return skew_aware_join(
        deduplicate_feed(feed), key_lookup, [join_key], ["row_id"], sample_from=feed
    )


def resolve_ids(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Resolve each row's ``id`` from its ``external_key``, replacing any existing id.

    A key with one match gets that record's id; an unmatched key gets a new id shared by all its rows.
    The id is null if the key is null or ambiguous (``match_count`` greater than one).
    """
    rows = _match_external_keys(feed.drop("id"), target, "external_key").fillna(
        {"match_count": 0}
    )
    match_count = col("match_count")
    key = col("external_key")
    record_id = when(match_count == 1, col("owner_id")).when(
        (match_count == 0) & key.isNotNull(), new_id(key)
    )
    return rows.withColumn("id", record_id).drop("owner_id")


def resolve_parents(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Resolve each row's ``parent_key`` to a record id, if exactly one record has that ``external_key``."""
    return _match_external_keys(
        feed.select("row_id", "parent_key"), target, "parent_key"
    ).selectExpr(
        "row_id",
        """CASE WHEN parent_key IS NULL THEN 'none'
                WHEN match_count IS NULL THEN 'unknown'
                WHEN match_count = 1 THEN 'resolved'
                ELSE 'ambiguous' END AS status""",
        "coalesce(match_count, 0) AS match_count",
        "if(match_count = 1, owner_id, NULL) AS parent_id",
    )


def assign_dependency_waves(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Order the feed's new keys topologically, so that loading by ascending ``wave`` sends parents first.

    Keys in wave 0 do not depend on a new parent. The wave is null if the parent chain ends at an
    unknown key or contains a cycle.
    """
    existing_keys = (
        target.select("external_key").where("external_key IS NOT NULL").distinct()
    )
    keyed_rows = feed.where("external_key IS NOT NULL").select(
        "external_key", "row_id", "parent_key"
    )
    new_keys = get_latest_per_key(keyed_rows, ["external_key"], ["row_id"]).join(
        existing_keys, "external_key", "anti"
    )
    existing_parents = existing_keys.selectExpr(
        "external_key AS parent_key", "true AS parent_exists"
    )
    nodes = stage(
        skew_aware_join(
            new_keys,
            existing_parents,
            ["parent_key"],
            ["row_id"],
            sample_from=keyed_rows,
        ).selectExpr(
            "external_key AS node",
            "row_id",
            "if(parent_exists, NULL, parent_key) AS target",
        ),
        "new-keys",
    )
    chains = find_roots(nodes.where("target IS NOT NULL"))
    roots = nodes.where("target IS NULL").selectExpr("node AS end")
    resolved_chains = skew_aware_join(chains, roots, ["end"], ["node"], "semi")
    return nodes.join(resolved_chains, "node", "left").selectExpr(
        "node AS external_key", "row_id", "if(target IS NULL, 0, int(steps)) AS wave"
    )
