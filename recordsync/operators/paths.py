"""Extract fields from related records using relationship paths such as ``Account.Parent.Name``."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recordsync.functions.text import column_name, named
from recordsync.operators.extract import Predicate, validate_fields
from recordsync.operators.skew import skew_aware_join
from recordsync.sources.data_folder import DataFolder


class Relation(NamedTuple):
    """A relationship in a path: the foreign key field and the object it references."""

    field: str
    target: str


# Object name -> relation name -> relation.
Relations = Mapping[str, Mapping[str, Relation]]


def extract_paths(
    source: DataFolder,
    object_name: str,
    paths: Sequence[str],
    relations: Relations,
    predicate: Predicate = None,
) -> DataFrame:
    """Return one row per matching record, with a column per path: ``Account.Name`` becomes ``account_name``.

    Each column has the type of its path's last field, even if no records match.
    A null or unmatched foreign key makes all fields beyond it null. Each relation is joined once,
    with only the requested fields, using a skew-aware join to handle heavily referenced records.
    """
    records = source.records(object_name)
    resolved = _resolve_paths(
        source,
        object_name,
        records if predicate is None else records.where(predicate),
        paths,
        relations,
    )
    return resolved.select(
        *(
            named(path).alias("_".join(map(column_name, path.split("."))))
            for path in paths
        )
    )


def _resolve_paths(
    source: DataFolder,
    object_name: str,
    records: DataFrame,
    paths: Sequence[str],
    relations: Relations,
) -> DataFrame:
    """Recursively join related objects, returning each record's ``_id`` and a column named after each path."""
    direct_fields, subpaths_by_relation = [], {}
    for segment, is_relation, subpath in (
        path.partition(".") for path in dict.fromkeys(paths)
    ):
        (
            subpaths_by_relation.setdefault(segment, [])
            if is_relation
            else direct_fields
        ).append(subpath or segment)
    object_relations = relations.get(object_name, {})
    validate_fields(list(object_relations), list(subpaths_by_relation))
    columns = {name: name for name in direct_fields} | {
        f"_to_{segment}": object_relations[segment].field
        for segment in subpaths_by_relation
    }
    validate_fields(records.columns, [column_name(field) for field in columns.values()])

    resolved = records.select(
        col("id").alias("_id"),
        *(named(column_name(field)).alias(alias) for alias, field in columns.items()),
    )
    base_records = resolved
    for segment, subpaths in subpaths_by_relation.items():
        target = object_relations[segment].target
        related = _resolve_paths(
            source, target, source.records(target), subpaths, relations
        )
        fields = (named(subpath).alias(f"{segment}.{subpath}") for subpath in subpaths)
        related = related.select(col("_id").alias(f"_to_{segment}"), *fields)
        resolved = skew_aware_join(
            resolved, related, [f"_to_{segment}"], ["_id"], sample_from=base_records
        )
    return resolved
