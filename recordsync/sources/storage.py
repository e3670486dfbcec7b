"""Shared storage utilities for scratch data and the small state files stored next to tables."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

_MAX_CONCURRENT_WRITES = 4
Written = TypeVar("Written")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, not yet created folder under ``spark.checkpoint.dir``, which all executors share."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordsync-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/recordsync/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return ``folder`` if given, otherwise a new scratch path."""
    return str(folder) if folder else scratch_folder(spark, prefix)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise ``df`` as Parquet in a scratch folder and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it
    also gives downstream steps column pruning and accurate size statistics for join planning.
    """
    folder = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage_with_metrics(
    df: DataFrame, prefix: str, *metrics: Column
) -> tuple[DataFrame, list[int]]:
    """Like :func:`stage`, but also collect integer aggregates during the write. Null metrics are returned as 0."""
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation, *(metric.alias(f"m{i}") for i, metric in enumerate(metrics))
        ),
        prefix,
    )
    return staged_df, [observation.get.get(f"m{i}") or 0 for i in range(len(metrics))]


def stage_with_count(
    df: DataFrame, prefix: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also count the rows matching ``condition`` (all by default) during the write."""
    staged_df, (row_count,) = stage_with_metrics(
        df, prefix, count_if(lit(True) if condition is None else condition)
    )
    return staged_df, row_count


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame that feeds several outputs. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrent_writes(
    spark: SparkSession, *write_fns: Callable[[], Written]
) -> list[Written]:
    """Run independent writes concurrently, so that straggler tasks in one do not leave executors idle.

    The writes inherit the caller's job group, and all finish before any error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    return [future.result() for future in futures]


class Folder:
    """A folder on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def names(self, subfolder: str = ".") -> list[str]:
        """List the entry names in the folder or a subfolder. Return an empty list if it does not exist."""
        path = self._child(subfolder)
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def beside(self) -> tuple[str, str]:
        """Return this folder's parent path and base name."""
        path = self._files.makeQualified(self._hadoop_path(self.path))
        if path.isRoot():
            raise ValueError(f"{self.path} lies in no other folder")
        return path.getParent().toString(), path.getName()

    def rename(self, source: str, target: str) -> None:
        """Rename or move a file or subfolder within this folder."""
        self._files.mkdirs(self._child(target).getParent())
        if self.has(target) or not self._files.rename(
            self._child(source), self._child(target)
        ):
            raise OSError(
                f"Could not move {self.path}/{source} to {self.path}/{target}"
            )

    def read_json(self, name: str) -> dict | None:
        """Read a JSON state file, or return None if it does not exist."""
        path = self._child(name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a JSON state file, never overwriting an existing one."""
        path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(path) or not self._files.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")
