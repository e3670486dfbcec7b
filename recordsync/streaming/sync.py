"""Base class for streaming jobs, covering the output folder layout and query lifecycle."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recordsync.sources.table import Table
from recordsync.streaming.incremental import IncrementalTable, MergeSpec

# Spark's micro-batch IDs start at 0. This sentinel ID is used when the source is still empty.
_BEFORE_FIRST = -1


class StreamingSync(ABC):
    """Keeps ``folder/table`` up to date from a stream, resuming from ``folder/checkpoint``.

    Other jobs can read the table at any time through :meth:`IncrementalTable.open`.
    """

    def __init__(self, stream_df: DataFrame, folder: str, merge: MergeSpec | None):
        self._stream, self._folder = stream_df, folder
        self.output = self._table("table", merge)

    @abstractmethod
    def process(self, batch_df: DataFrame, increment: int) -> None:
        """Process the micro-batch with ID ``increment``. Spark may replay the same ID after a restart."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``; without one, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._stream.writeStream.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        return writer.foreachBatch(self.process).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        if not self.output.table.exists():
            self.process(
                self._stream.sparkSession.createDataFrame([], self._stream.schema),
                _BEFORE_FIRST,
            )
        return self.output.read()

    def _table(self, name: str, merge: MergeSpec | None = None) -> IncrementalTable:
        return IncrementalTable(
            Table(self._stream.sparkSession, f"{self._folder}/{name}"), merge
        )
