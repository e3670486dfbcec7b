"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions the records by a seeded hash into buckets that fit in a task's memory.
The second applies a Fisher-Yates shuffle to each bucket. Concatenated, the buckets form a
uniformly random permutation of the corpus, which is split into contiguous, equal-sized shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from recordsync.llm.corpus import pack_row, text_or_empty, with_cumulative_offset
from recordsync.operators.key_filter import KeyFilter
from recordsync.sources.storage import resolve_output_folder, stage, stage_with_count

_MIN_BUCKETS = 256
_ROW_OVERHEAD_BYTES = 100


def write_shards(
    docs: DataFrame,
    shards: int,
    folder: str | None = None,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write the shuffled rows as Parquet under ``shard=N`` partitions, and return a DataFrame that reads them back.

    Rows keep all their columns and gain ``shard`` and ``slot``, the zero-based position in the shard;
    input columns with those names are replaced. Shard sizes differ by at most one row. The order
    depends only on the rows and the arguments, so reruns and task retries produce the same shards.

    Rows with null IDs or texts are handled like any other. Duplicate rows, such as those from dataset
    mixing, are distributed independently however many there are, so they neither skew a bucket nor
    cluster together. Texts are never split across buckets, regardless of length. Empty input produces
    empty shards. The output folder must not already exist.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    spark = docs.sparkSession
    keyed_rows, key_sizes = _assign_shuffle_keys(
        docs.drop("shard", "slot"), seed, bucket_bytes
    )
    total_rows, total_bytes = key_sizes.agg(count("*"), F.sum("bytes")).first()
    n_buckets = max(_MIN_BUCKETS, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = pmod("draw", lit(n_buckets)).alias("bucket")

    bucket_counts = key_sizes.groupBy(bucket).count()
    bucket_offsets = with_cumulative_offset(
        bucket_counts,
        [],
        expr(f"bucket div {math.isqrt(n_buckets)}"),
        ["bucket"],
        col("count"),
    )
    bucketed_rows = keyed_rows.select("draw", "tie", "row", bucket)

    def shuffle_bucket(records: pa.Table, bucket_info: pa.Table) -> pa.Table:
        if len(bucket_info) != 1 or bucket_info["count"][0].as_py() != len(records):
            raise ValueError("The input changed between the two passes")
        # Sort first because row arrival order is non-deterministic. NumPy's permutation uses Fisher-Yates.
        rng = np.random.default_rng([seed % 2**64, bucket_info["bucket"][0].as_py()])
        order = rng.permutation(
            np.lexsort([records["tie"].to_numpy(), records["draw"].to_numpy()])
        )
        shard, slot = _place(
            bucket_info["offset"][0].as_py() + np.arange(len(order)), total_rows, shards
        )
        return pa.table(
            {
                "row": records["row"].take(order),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    schema = (
        StructType([bucketed_rows.schema["row"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    sharded_rows = (
        bucketed_rows.groupBy("bucket")
        .cogroup(bucket_offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    output_rows = sharded_rows.select("row.*", "slot", "shard")
    folder = resolve_output_folder(spark, folder, "shards")
    output_rows.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
    return spark.read.schema(output_rows.schema).parquet(folder)


def _assign_shuffle_keys(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its own shuffle key (``draw``), and the same keys with only the row size in ``bytes``.

    The key is a hash of the ID and text. Rows whose keys may collide are rehashed with a hash of their
    other columns and their index among identical rows. Only those rows are shuffled for this step.
    """
    keyed_rows = docs.select(
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        xxhash64(to_json(pack_row(docs.drop("text")))).alias("tie"),
        (octet_length(text_or_empty()).cast("bigint") + _ROW_OVERHEAD_BYTES).alias(
            "bytes"
        ),
        pack_row(docs).alias("row"),
    )
    key_sizes = stage(keyed_rows.select("draw", "bytes"), "draws")
    duplicate_keys, n_duplicate_keys = stage_with_count(
        key_sizes.groupBy("draw").count().where("count > 1").select("draw"),
        "shared-draws",
    )
    if not n_duplicate_keys:
        return keyed_rows, key_sizes

    duplicate_filter = KeyFilter.of(duplicate_keys, "draw", n_duplicate_keys)
    candidate_rows = stage(
        duplicate_filter.passing(keyed_rows).withColumn(
            "arrival", monotonically_increasing_id()
        ),
        "copies",
    )
    # Identical rows are interchangeable, so the result does not depend on their arrival order.
    chunk_id = expr(f"arrival div ({bucket_bytes} div bytes + 1)")
    numbered_rows = with_cumulative_offset(
        candidate_rows, ["draw", "tie"], chunk_id, ["arrival"], lit(1)
    )
    rekeyed_rows = numbered_rows.withColumn("draw", xxhash64("draw", "tie", "offset"))
    return tuple(
        duplicate_filter.failing(df).union(rekeyed_rows.select(df.columns))
        for df in (keyed_rows, key_sizes)
    )


def _place(
    positions: np.ndarray, total_rows: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global row positions to shards and slots. Remainder rows go to the first shards."""
    shard_ids = np.arange(shards)
    shard_starts = shard_ids * (total_rows // shards) + np.minimum(
        shard_ids, total_rows % shards
    )
    shard = np.searchsorted(shard_starts, positions, side="right") - 1
    return shard, positions - shard_starts[shard]
