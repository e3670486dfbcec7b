"""Tables that a stream writes to incrementally, one micro-batch at a time."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, expr, lit

from recordsync.operators.skew import get_latest_per_key
from recordsync.sources.storage import Folder
from recordsync.sources.table import Table

_KEY_RANGES = 32
# A part is compacted with the newer parts only if it is at most this many times their combined size.
_COMPACTION_RATIO = 2


def key_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a range predicate covering all integer keys in ``df``, for data skipping on a table sorted by that key."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    ranges_df = df.groupBy(
        expr(f"{key} DIV {(max_key - min_key) // _KEY_RANGES + 1}")
    ).agg(F.min(key), F.max(key))
    return reduce(
        Column.__or__,
        (col(key).between(lower, upper) for _, lower, upper in ranges_df.collect()),
    )


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging rows with equal ``keys``, independent of how the rows are batched or ordered.

    ``summed`` columns are summed, and ``kept`` columns take their single non-null value.
    All other columns come from the latest row by ``newest_by``. Without ``newest_by``, the
    rows are treated as duplicates and those columns come from an arbitrary row.
    """

    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    summed: Sequence[str] = ()
    kept: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        agg_exprs = [F.sum(name).alias(name) for name in self.summed]
        agg_exprs += [any_value(name, True).alias(name) for name in self.kept]
        other_columns = [
            name
            for name in df.columns
            if name not in (*self.keys, *self.summed, *self.kept)
        ]
        if self.newest_by:
            merged_df = get_latest_per_key(
                df, self.keys, self.newest_by, *agg_exprs, columns=other_columns
            )
        elif agg_exprs:
            merged_df = df.groupBy(*self.keys).agg(
                *agg_exprs, *(any_value(name).alias(name) for name in other_columns)
            )
        else:
            merged_df = df.dropDuplicates(list(self.keys))
        return merged_df.select(*df.columns)


class IncrementalTable:
    """A table that micro-batches are appended to or, given a :class:`MergeSpec`, merged into.

    Writes are idempotent: the micro-batch ID (``increment``) is committed with its rows, so a
    replay after a restart is skipped. Rewriting a large table for every micro-batch would be too
    expensive, so micro-batches are stored as parts and merged on read. Once there are more than
    ``most_parts``, the latest parts are compacted into one, along with older parts of a similar size.
    A large part is therefore not rewritten until enough newer data has accumulated.
    """

    def __init__(
        self, table: Table, merge: MergeSpec | None = None, most_parts: int = 16
    ):
        self.table = table
        self._merge = merge
        self._most_parts = most_parts

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "IncrementalTable":
        """Open a table for reading, using the merge spec stored by its writer."""
        table = Table(spark, path)
        merge_config = table.notes().get("merge")
        return cls(table, MergeSpec(**merge_config) if merge_config else None)

    def add(self, df: DataFrame, increment: int, merged: bool = False) -> None:
        """Commit a micro-batch. Pass ``merged=True`` if its keys are already unique, to avoid a shuffle."""
        last_increment = self.table.notes().get("increment")
        if last_increment is not None and last_increment >= increment:
            return
        merge_config = self._merge and asdict(self._merge)
        self.table.append(
            df if merged else self._merged(df), increment=increment, merge=merge_config
        )
        if len(paths := self.table.paths()) > self._most_parts:
            sizes = [Folder(self.table.spark, path).size() for path in paths]
            num_to_compact = 2
            while num_to_compact < len(paths) and sizes[
                -num_to_compact - 1
            ] <= _COMPACTION_RATIO * sum(sizes[-num_to_compact:]):
                num_to_compact += 1
            self._fold(paths[-num_to_compact:])

    def known_keys(self, df: DataFrame, key: str) -> DataFrame:
        """Return previously committed integer keys, regardless of age, that fall within the key ranges of ``df``."""
        if not self.table.exists():
            return df.select(key).limit(0)
        # Keys are mostly increasing, so the range predicate lets the scan skip nearly all of a large table.
        return self.table.read().select(key).where(key_range_predicate(df, key))

    def fold(self) -> None:
        """Compact the table into a single part that any Parquet reader can read directly."""
        self._fold(self.table.paths())

    def _fold(self, latest_paths: Sequence[str]) -> None:
        self.table.commit(
            self.table.write(self._merged(self.table.read(latest_paths))),
            replace=len(latest_paths),
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df if self._merge is None else self._merge.apply(df)

    def read(self) -> DataFrame:
        """Read the table, merging only the rows whose key appears in a part newer than the base part."""
        base_path, *recent_paths = self.table.paths()
        if self._merge is None or not recent_paths:
            return self.table.read([base_path, *recent_paths])
        base_df = self.table.read([base_path])
        recent_df = self.table.read(recent_paths)
        keys = list(self._merge.keys)
        changed_keys_df = recent_df.select(*keys)
        merged_df = self._merge.apply(
            base_df.join(changed_keys_df, keys, "semi").unionByName(recent_df)
        )
        return (
            base_df.join(changed_keys_df, keys, "anti")
            .unionByName(merged_df)
            .select(*base_df.columns)
        )
