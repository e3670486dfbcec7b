"""Operations on record relationships that service queries cannot traverse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    max_by,
    struct,
    when,
)

from recordsync.functions.text import named
from recordsync.operators.extract import concatenate
from recordsync.operators.graph import connected_components, find_roots
from recordsync.operators.skew import skew_aware_join
from recordsync.sources.storage import stage


def top_parents(records: DataFrame, parent_column: str = "parent_id") -> DataFrame:
    """Return each record's root ancestor (``top_id``) and ``depth``; both are null if its ancestry has a cycle.

    A record whose parent is null or does not exist is its own root.
    """
    children = records.selectExpr("id AS node", f"`{parent_column}` AS target").where(
        "target IS NOT NULL"
    )
    edges = skew_aware_join(
        children, records.selectExpr("id AS target"), ["target"], ["node"], "semi"
    )
    roots = find_roots(edges).selectExpr(
        "node AS id", "end", "steps", "true AS has_parent"
    )
    return (
        records.select("id")
        .join(roots, "id", "left")
        .selectExpr(
            "id",
            "if(has_parent, end, id) AS top_id",
            "if(has_parent, int(steps), 0) AS depth",
        )
    )


def find_duplicate_groups(
    records: DataFrame, identifiers: Sequence[Column]
) -> DataFrame:
    """Group records that are transitively connected by equal, non-null values of any identifier.

    Returns ``id``, the group's ``keep_id`` (earliest created, then smallest id) and
    ``group_size``. To avoid pairwise comparison, records sharing the first identifier collapse
    into one node, and nodes sharing any other identifier get an edge to the smallest of those nodes.
    """
    primary_identifier, *secondary_identifiers = identifiers
    secondary_names = [f"identifier_{i}" for i in range(len(secondary_identifiers))]
    node = coalesce(
        concat(lit("value "), primary_identifier), concat(lit("record "), "id")
    ).alias("node")
    secondary_columns = [
        identifier.alias(name)
        for identifier, name in zip(secondary_identifiers, secondary_names)
    ]
    # Materialise the identifiers: they are expensive to normalise and are read several times.
    nodes = stage(
        records.select("id", "created_date", node, *secondary_columns), "nodes"
    )

    def build_edges(name: str) -> DataFrame:
        nodes_with_value = nodes.where(col(name).isNotNull()).select(
            name, "id", col("node").alias("a")
        )
        shared_values = (
            nodes_with_value.groupBy(name)
            .agg(F.min("a").alias("b"), F.max("a").alias("last"))
            .where("b <> last")
        )
        return skew_aware_join(
            nodes_with_value, shared_values.select(name, "b"), [name], ["id"], "inner"
        ).select("a", "b")

    members = nodes.select("id", "created_date", "node")
    if secondary_names:
        components = connected_components(
            concatenate([build_edges(name) for name in secondary_names])
        )
        joined = skew_aware_join(members, components, ["node"], ["id"])
        members = stage(
            joined.selectExpr(
                "id", "created_date", "coalesce(component, node) AS node"
            ),
            "members",
        )
    groups = members.groupBy("node").agg(
        F.min(struct("created_date", "id"))["id"].alias("keep_id"),
        count("*").alias("group_size"),
    )
    return skew_aware_join(
        members, groups.where("group_size > 1"), ["node"], ["id"]
    ).selectExpr(
        "id",
        "coalesce(keep_id, id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
    )


def merge_duplicate_groups(
    records: DataFrame, groups: DataFrame, columns: Sequence[str], must_agree: Column
) -> DataFrame:
    """Return one merged record for each multi-member group from :func:`find_duplicate_groups`.

    The surviving record keeps its values, and its null ``columns`` are filled from the most
    recently modified member with a non-null value; ``filled_fields`` lists those columns. A shared
    placeholder value can link unrelated records, so ``needs_review`` flags groups whose members
    have different non-null values of ``must_agree``.
    """
    members = records.join(groups.where("group_size > 1"), "id")
    is_survivor = col("id") == col("keep_id")
    priority = struct(is_survivor, "modified_date", "id")
    merged_columns = [
        max_by(name, when(named(name).isNotNull(), priority)).alias(name)
        for name in columns
    ]
    filled_fields = [
        when(bool_or(is_survivor & named(name).isNull()) & (count(name) > 0), name)
        for name in columns
    ]
    return members.groupBy(col("keep_id").alias("id")).agg(
        count("*").alias("group_size"),
        (~F.min(must_agree).eqNullSafe(F.max(must_agree))).alias("needs_review"),
        concat_ws(",", *filled_fields).alias("filled_fields"),
        *merged_columns,
    )


def find_orphans(
    parents: DataFrame, children: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return records that reference a missing parent, with the number of references to that parent.

    ``children`` maps each object name to its records and its foreign key column.
    """
    references = concatenate(
        [
            records.select(
                lit(name).alias("object_name"),
                "id",
                col(foreign_key).alias("missing_id"),
            )
            for name, (records, foreign_key) in children.items()
        ]
    ).where("missing_id IS NOT NULL")
    reference_counts = references.groupBy("missing_id").agg(
        count("*").alias("shared_by")
    )
    missing_parents = reference_counts.join(
        parents.selectExpr("id AS missing_id"), "missing_id", "anti"
    )
    orphans = skew_aware_join(
        references, missing_parents, ["missing_id"], ["id"], "inner"
    )
    return orphans.select("object_name", "id", "missing_id", "shared_by")
