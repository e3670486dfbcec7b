"""A table hash-bucketed by key, so that a merge rewrites only the affected buckets.

It is a :class:`Table` whose parts are the partition folders written by Spark::

    accounts/000000001/_bucket=0 ... _bucket=63     initial layout
    accounts/000000002/_bucket=17                   small update: replaces bucket 17
    accounts/000000003/_bucket=40                   insert: appends to bucket 40
"""

import math
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql.functions import count, count_if, every, lit, pmod, xxhash64

from recordsync.functions.text import named
from recordsync.sources.table import StagedPart, Table

DEFAULT_BUCKET_RECORDS = 200_000
_BUCKET_COLUMN = "_bucket"
_MIN_BUCKETS = 4
# A bucket with this many folders is compacted into one on its next write.
_MOST_FOLDERS = 8

# Merges the union of existing records and changes, given a window partitioned by key. Must preserve unknown columns.
CombineFn = Callable[[DataFrame, WindowSpec], DataFrame]


class BucketedTable(Table):
    """Stores about ``bucket_records`` records per bucket, with each file sorted by key.

    A merge that would push the average bucket past twice that size rebuckets all records.
    A growing table is therefore fully rewritten only when its size doubles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        bucket_records: int = DEFAULT_BUCKET_RECORDS,
    ):
        if bucket_records < 1:
            raise ValueError(
                f"A bucket takes at least one record, not {bucket_records}"
            )
        super().__init__(spark, path)
        self._key = key
        self._bucket_records = bucket_records

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets that the given keys hash to, without listing any other bucket folder.

        ``keys_df`` must have a single column of the key's type.
        """
        num_buckets = self._layout().get("buckets")
        if num_buckets is None:
            return self.read()
        bucket_ids = {
            bucket
            for (bucket,) in keys_df.toDF(self._key)
            .select(self._bucket(num_buckets))
            .distinct()
            .collect()
        }
        return self.read(self._paths_of(bucket_ids))

    def merge(
        self,
        changes_df: DataFrame,
        keys_df: DataFrame,
        combine_fn: CombineFn,
        initial: DataFrame,
        **notes,
    ) -> None:
        """Merge changes into the existing records (``initial`` for a new table) using ``combine_fn``, and commit.

        ``keys_df`` holds each change's ``key`` and ``is_new`` flag. A bucket that receives only new keys is appended
        to without being read. The merge takes one shuffle and one sort, which the file layout requires anyway.
        """
        layout = self._layout()
        replaced_paths = self._paths_to_replace(keys_df, layout) if layout else None
        if replaced_paths is None:
            current_df = self.read() if self.exists() else initial
            untouched_count = 0
            record_count = (
                current_df.select().union(keys_df.where("is_new").select()).count()
            )
            num_buckets = max(
                math.ceil(record_count / self._bucket_records), _MIN_BUCKETS
            )
        else:
            current_df = self.read(replaced_paths)
            num_buckets = layout["buckets"]
            untouched_count = layout["records"] - current_df.count()

        union_df = current_df.unionByName(
            changes_df, allowMissingColumns=True
        ).withColumn(_BUCKET_COLUMN, self._bucket(num_buckets))
        merged_df = combine_fn(
            union_df.repartition(_BUCKET_COLUMN),
            Window.partitionBy(_BUCKET_COLUMN, named(self._key)),
        )
        part, written_count = self._write_buckets(merged_df)
        layout = {
            "key": self._key,
            "buckets": num_buckets,
            "records": untouched_count + written_count,
        }
        self.commit(
            part,
            True if replaced_paths is None else replaced_paths,
            layout=layout,
            **notes,
        )

    def _paths_to_replace(self, keys_df: DataFrame, layout: dict) -> list[str] | None:
        """Return the bucket paths to rewrite, or None if the new keys require rebucketing the table."""
        by_bucket = keys_df.groupBy(self._bucket(layout["buckets"], "key"))
        bucket_stats = by_bucket.agg(count_if("is_new"), every("is_new")).collect()
        if (
            layout["records"] + sum(inserts for _, inserts, _ in bucket_stats)
            > 2 * layout["buckets"] * self._bucket_records
        ):
            return None
        folder_counts = Counter(map(_parse_bucket_id, self.paths()))
        stale_buckets = {
            bucket
            for bucket, _, insert_only in bucket_stats
            if not insert_only or folder_counts[bucket] >= _MOST_FOLDERS
        }
        return self._paths_of(stale_buckets)

    def _write_buckets(self, records: DataFrame) -> tuple[StagedPart, int]:
        observation = Observation()
        sorted_df = records.sortWithinPartitions(
            _BUCKET_COLUMN, named(self._key)
        ).observe(observation, count("*").alias("rows"))
        name = self.write(sorted_df, [_BUCKET_COLUMN]).name
        folders = [
            folder
            for folder in self.folder.names(name)
            if folder.startswith(f"{_BUCKET_COLUMN}=")
        ]
        return StagedPart(
            name,
            records.drop(_BUCKET_COLUMN).schema,
            sorted(folders, key=_parse_bucket_id),
        ), observation.get.get("rows", 0)

    def _layout(self) -> dict:
        """Return the bucket layout, or an empty dict if the table is not currently bucketed by this key."""
        layout = self.notes().get("layout", {})
        is_current = layout.get("key") == self._key and all(
            f"/{_BUCKET_COLUMN}=" in path for path in self.paths()
        )
        return layout if is_current else {}

    def _bucket(self, buckets: int, key: str | None = None) -> Column:
        return pmod(xxhash64(named(key or self._key)), lit(buckets))

    def _paths_of(self, buckets: Collection[int]) -> list[str]:
        return [path for path in self.paths() if _parse_bucket_id(path) in buckets]


def _parse_bucket_id(path: str) -> int:
    return int(path.rpartition("=")[2])
