"""A Parquet output table with atomic commits.

Plain Parquet cannot be replaced safely: an overwrite deletes the old data before writing
the new. Each write therefore goes to a new numbered subfolder (a *part*) and becomes
visible only once a small commit file references it::

    accounts/000000001/part-*.parquet
    accounts/000000002/part-*.parquet
    accounts/_commits/000000002.json schema, live parts, notes

An interrupted run leaves the previous snapshot readable, and a job may read the table that
it is replacing. Nothing is ever deleted. A table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordsync.sources.storage import Folder, run_concurrent_writes


def _commit_file(version: int) -> str:
    return f"_commits/{version:09d}.json"


@dataclass(frozen=True)
class StagedPart:
    """A part that is written but not yet visible to readers. Any listed ``subfolders`` can be replaced individually."""

    name: str
    schema: StructType
    subfolders: Sequence[str] | None = None

    def names(self) -> list[str]:
        return (
            [self.name]
            if self.subfolders is None
            else [f"{self.name}/{folder}" for folder in self.subfolders]
        )


class Table:
    """A versioned Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        return self.folder.has(_commit_file(1))

    def notes(self) -> dict:
        """Return the metadata committed together with the data, such as a watermark."""
        head = self._head()
        return head["notes"] if head else {}

    def paths(self) -> list[str]:
        """Return the plain Parquet folders in the current snapshot, oldest first."""
        return self._live_paths(self._required_head())

    def superseded_paths(self) -> list[str]:
        """Return the paths of older parts that the current snapshot does not reference, for a retention job."""
        live_parts = set(self._required_head()["parts"])
        live_roots = {name.partition("/")[0] for name in live_parts}
        latest_root = max(live_roots, default="")
        stale_roots = [
            name
            for name in self.folder.names()
            if name.isdigit() and name < latest_root and name not in live_roots
        ]
        partitions = [
            f"{name}/{folder}"
            for name in live_roots - live_parts
            for folder in self.folder.names(name)
            if "=" in folder
        ]
        return [
            self._path(name)
            for name in sorted(stale_roots + partitions)
            if name not in live_parts
        ]

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or a subset of its :meth:`paths`. Later commits do not affect the result."""
        head = self._required_head()
        schema = StructType.fromJson(head["schema"])
        return self.spark.read.schema(schema).parquet(
            *(self._live_paths(head) if paths is None else paths)
        )

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and read them back."""
        return self.commit(self.write(df, partition_by), replace=True, **notes)

    def append(self, df: DataFrame, **notes) -> DataFrame:
        """Append ``df`` to the table and read back only the appended rows."""
        return self.commit(self.write(df), replace=False, **notes)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StagedPart:
        """Write the files of a new part without committing them."""
        head = self._head()
        candidate_names = (
            f"{number:09d}" for number in count(head["number"] + 1 if head else 1)
        )
        name = next(name for name in candidate_names if not self.folder.has(name))
        df.write.parquet(self._path(name), partitionBy=list(partition_by) or None)
        return StagedPart(name, df.schema)

    def extend(self, part: StagedPart, df: DataFrame) -> None:
        """Append rows to an uncommitted part."""
        df.write.parquet(self._path(part.name), mode="append")

    def commit(
        self, part: StagedPart, replace: bool | int | Sequence[str], **notes
    ) -> DataFrame:
        """Commit a staged part, making it visible to readers.

        ``replace`` selects the parts it supersedes: all (True), none (False), the latest N (an int),
        or those at the given paths. Notes from earlier commits carry over unless overridden.
        """
        head = self._head() or {"number": 0, "parts": [], "notes": {}}
        if isinstance(replace, int):
            retained_parts = (
                [] if replace is True else head["parts"][: len(head["parts"]) - replace]
            )
        else:
            replaced_paths = set(replace)
            retained_parts = [
                name for name in head["parts"] if self._path(name) not in replaced_paths
            ]
        commit = {
            "number": head["number"] + 1,
            "parts": [*retained_parts, *part.names()],
            "notes": {**head["notes"], **notes},
            "schema": part.schema.jsonValue(),
        }
        self.folder.create_json(_commit_file(commit["number"]), commit)
        return self.read_part(part)

    def read_part(self, part: StagedPart) -> DataFrame:
        """Read a single part, whether or not it is committed."""
        return self.spark.read.schema(part.schema).parquet(
            *map(self._path, part.names())
        )

    def _path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"

    def _live_paths(self, head: dict) -> list[str]:
        return [self._path(name) for name in head["parts"]]

    def _head(self) -> dict | None:
        """Return the latest commit, if any. Versions are contiguous, so an exponential search avoids listing them."""
        version, step = 0, 1
        while self.folder.has(_commit_file(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            version += step * self.folder.has(_commit_file(version + step))
        return self.folder.read_json(_commit_file(version)) if version else None

    def _required_head(self) -> dict:
        head = self._head()
        if head is None:
            raise FileNotFoundError(
                f"No table has been committed in {self.folder.path}"
            )
        return head


def replace_tables(
    spark: SparkSession, folder: str, **dfs_by_name: DataFrame
) -> list[DataFrame]:
    """Concurrently replace the table at ``folder/<name>`` for each name, and read the tables back."""
    write_fns = [
        partial(Table(spark, f"{folder}/{name}").replace, df)
        for name, df in dfs_by_name.items()
    ]
    return run_concurrent_writes(spark, *write_fns)
