"""A folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from recordsync.sources.schemas import OBJECT_TABLES, TABLE_SCHEMAS
from recordsync.sources.storage import Folder

# Enough to keep a large cluster busy, while an interruption during a long backlog loses only one micro-batch of work.
FILES_PER_INCREMENT = 20_000


class DataFolder:
    """Reads tables and objects by name, with their declared schemas.

    ``objects`` maps additional object names to table names, e.g. ``{"Lead": "leads"}``.
    """

    def __init__(
        self, spark: SparkSession, path: str, objects: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.objects = {**OBJECT_TABLES, **(objects or {})}

    def table(self, name: str) -> DataFrame:
        """Read a table as a static DataFrame, inferring the schema from its files if none is declared."""
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(f"{self.path}/{name}.parquet")

    def records(self, object_name: str) -> DataFrame:
        """Read all records of an object, such as ``Account``."""
        if object_name not in self.objects:
            raise ValueError(
                f"Unknown object {object_name!r}; there are {', '.join(self.objects)}"
            )
        return self.table(self.objects[object_name])

    def stream(
        self, name: str, files_per_increment: int = FILES_PER_INCREMENT
    ) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_increment
        )
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.path}/{name}.parque[t]")

    def query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Register each available object as a temporary view of the same name and run a Spark SQL query.

        Parameters are bound to ``:name`` markers and never interpolated into the SQL.
        """
        entry_names = Folder(self.spark, self.path).names()
        for object_name, table_name in self.objects.items():
            if f"{table_name}.parquet" in entry_names:
                self.table(table_name).createOrReplaceTempView(object_name)
        return self.spark.sql(sql, args=dict(parameters or {}))
