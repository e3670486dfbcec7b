"""Streaming jobs over extract result pages. Unreadable pages go to ``folder/quarantine``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from recordsync.operators.mirror import VERSION_ORDER, sightings, version_schema
from recordsync.sources.pages import (
    deduplicate_pages,
    filter_pages_by_object,
    parse_pages,
    explode_typed_records,
    filter_unreadable_pages,
    with_column_names,
)
from recordsync.sources.storage import computed_once
from recordsync.streaming.incremental import MergeSpec
from recordsync.streaming.sync import StreamingSync

_PARSED_COLUMNS = ("page_id", "readable", "records", "body")


class RecordAppender(StreamingSync):
    """Appends each page's typed records exactly once, no matter how late a duplicate page arrives.

    Processed page IDs are tracked in a ledger table. The ledger is committed last, so a
    replayed micro-batch identifies the same pages as new.
    """

    def __init__(
        self, pages: DataFrame, object_name: str, schema: StructType, folder: str
    ):
        super().__init__(filter_pages_by_object(pages, object_name), folder, merge=None)
        self._schema = schema
        self._quarantine = self._table("quarantine")
        self._ledger = self._table("ledger", MergeSpec(["page_id"]))

    def process(self, batch_df: DataFrame, increment: int) -> None:
        parsed_df = deduplicate_pages(
            parse_pages(batch_df, self._schema).select(*_PARSED_COLUMNS)
        )
        with computed_once(
            parsed_df.join(
                self._ledger.known_keys(batch_df, "page_id"), "page_id", "anti"
            )
        ) as new_pages_df:
            self.output.add(
                with_column_names(explode_typed_records(new_pages_df, self._schema)),
                increment,
            )
            self._quarantine.add(filter_unreadable_pages(new_pages_df), increment)
            self._ledger.add(new_pages_df.select("page_id"), increment, merged=True)


class MirrorSync(StreamingSync):
    """Maintains the latest version of each record, ignoring older versions that arrive late."""

    def __init__(
        self, pages: DataFrame, object_name: str, columns: Sequence[str], folder: str
    ):
        super().__init__(
            filter_pages_by_object(pages, object_name),
            folder,
            MergeSpec(["id"], newest_by=VERSION_ORDER),
        )
        self._schema = version_schema(columns)
        self._quarantine = self._table("quarantine", MergeSpec(["page_id"]))

    def process(self, batch_df: DataFrame, increment: int) -> None:
        with computed_once(
            parse_pages(batch_df, self._schema).select(*_PARSED_COLUMNS)
        ) as parsed_df:
            self.output.add(sightings(parsed_df, self._schema), increment)
            self._quarantine.add(filter_unreadable_pages(parsed_df), increment)
