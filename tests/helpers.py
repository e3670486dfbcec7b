"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordsync.sources.schemas import TABLE_SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples in schema order or from dicts, where omitted columns become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema), StructType.fromDDL(schema))


def write_table(data_dir: Path, name: str, rows, part: int = 0) -> None:
    """Write one Parquet part file to a table under ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow(rows, TABLE_SCHEMAS[name])
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts via Arrow, so timestamps are in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_tuples(df, *columns))


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_rows(actual_df: DataFrame, expected_sql: str, data_dir) -> int:
    """Assert multiset equality with a DuckDB query on the columns it selects, and return the row count."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", actual_df.toArrow())
    connection.sql(f"CREATE TABLE expected AS {expected_sql}")
    columns = ", ".join(f'"{name}"' for name in connection.table("expected").columns)
    unexpected = connection.sql(
        f"SELECT {columns} FROM actual EXCEPT ALL FROM expected"
    ).to_arrow_table()
    missing = connection.sql(
        f"FROM expected EXCEPT ALL SELECT {columns} FROM actual"
    ).to_arrow_table()
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected.to_pylist()[:3]}, missing {missing.to_pylist()[:3]}"
    return connection.sql("SELECT count(*) FROM expected").fetchall()[0][0]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames that are written as Parquet within a ``with`` block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


def measure_shuffle(df: DataFrame, column: str) -> tuple[int, int]:
    """Execute ``df`` and return the total rows and bytes shuffled by exchanges whose subplan references ``column``."""
    df.collect()
    num_rows = 0
    num_bytes = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and f"{column}#" in node.toString():
            num_rows += node.metrics().apply("shuffleRecordsWritten").value()
            num_bytes += node.metrics().apply("dataSize").value()
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return num_rows, num_bytes
