"""Prefilter wide rows with a Bloom filter on their keys, to avoid shuffling rows that are not needed.

Spark only injects a runtime Bloom filter for a few megabytes of keys that come directly from a filtered
scan. This one accepts any keys. It is a table of 256-bit blocks, built by an aggregation and applied by a
broadcast join, so neither keys nor rows leave the JVM.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructField

from recordsync.functions.text import named
from recordsync.operators.skew import is_broadcastable
from recordsync.sources.storage import stage_with_count

_WORDS_PER_BLOCK = 4
# Gives a false positive rate of about 1 in 300.
_KEYS_PER_BLOCK = 16
# Caps the broadcast bit array at 32 MB, regardless of the number of keys.
MOST_BLOCKS = 1 << 20
# Above this many keys, the false positive rate would exceed 50%.
_MAX_FILTER_KEYS = 8 * _KEYS_PER_BLOCK * MOST_BLOCKS


@dataclass(frozen=True)
class KeyFilter:
    """Split-block Bloom filter: no false negatives, few false positives. A key sets one bit per word of its block."""

    key: StructField
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame, key: str, n_keys: int) -> "KeyFilter":
        n_blocks = min(max(math.ceil(n_keys / _KEYS_PER_BLOCK), 1), MOST_BLOCKS)
        block, masks = _place(named(key), n_blocks)
        words = (bit_or(mask).alias(f"_word{i}") for i, mask in enumerate(masks))
        return cls(
            keys_df.schema[key],
            keys_df.groupBy(block.alias("_block")).agg(*words),
            n_blocks,
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sift(df, "semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(df, "anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        block, masks = _place(
            named(self.key.name).try_cast(self.key.dataType), self.n_blocks
        )
        bit_checks = (
            col(f"_word{i}").bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
        )
        return df.join(
            broadcast(self.blocks),
            reduce(Column.__and__, bit_checks, block == col("_block")),
            how,
        )


def prefiltered_join(small_df: DataFrame, wide_df: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, prefiltering ``wide_df`` so that few of its unmatched rows are shuffled.

    ``small_df`` is staged first, so that Spark knows its size and can broadcast it if it is small enough.
    """
    small_df, n_keys = stage_with_count(small_df, "picked-rows")
    if not is_broadcastable(small_df) and n_keys <= _MAX_FILTER_KEYS:
        wide_df = KeyFilter.of(small_df, key, n_keys).passing(wide_df)
    return small_df.join(wide_df, key)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key. Duplicate keys are found from the key column alone, and only their rows are shuffled."""
    duplicate_keys, n_keys = stage_with_count(
        df.groupBy(key).count().where("count > 1").select(key), "repeated-keys"
    )
    if not n_keys:
        return df
    bloom_filter = KeyFilter.of(duplicate_keys, key, n_keys)
    return bloom_filter.failing(df).union(
        bloom_filter.passing(df).dropDuplicates([key])
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a definitely unique key and candidates: all duplicates plus a few false positives.

    Only a hash of each key is shuffled. Hash collisions just add more candidates.
    """
    hashed = df.withColumn("_key", xxhash64(*keys))
    duplicate_keys, n_keys = stage_with_count(
        hashed.groupBy("_key").count().where("count > 1").select("_key"),
        "repeated-keys",
    )
    bloom_filter = KeyFilter.of(duplicate_keys, "_key", n_keys)
    return bloom_filter.failing(hashed).drop("_key"), bloom_filter.passing(hashed).drop(
        "_key"
    )


def _place(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    key_hash = xxhash64(key)
    shifts = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
    ]
    return shiftrightunsigned(key_hash, 6 * _WORDS_PER_BLOCK) % n_blocks, masks
