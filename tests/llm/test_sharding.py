from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, xxhash64

from recordsync.llm.sharding import write_shards
from tests.helpers import collect_multiset, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents

ROWS = [
    *((n, "copy" if n % 3 else f"text {n}", "a") for n in range(3000)),
    *EDGE_CASE_ROWS,
    (3000, "long " * 400_000, "a"),
]
PLACEMENT_COLUMNS = ("shard", "slot", "doc_id", "text")


def test_shards_are_balanced_contiguous_shuffled_and_readable_as_parquet(
    spark, tmp_path
):
    shards_df = write_shards(
        documents(spark, ROWS), 7, f"{tmp_path}/shards", bucket_bytes=4000
    )
    assert collect_multiset(shards_df, "doc_id", "text", "source", "bucket") == Counter(
        (*row, "bucket") for row in ROWS
    )
    placements = sorted(
        collect_tuples(spark.read.parquet(f"{tmp_path}/shards"), *PLACEMENT_COLUMNS)
    )
    shard_sizes = Counter(shard for shard, *_ in placements)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    assert [row[:2] for row in placements] == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    ids = [doc_id for _, _, doc_id, _ in placements if doc_id in range(3000)]
    assert (
        abs(np.corrcoef(ids, range(3000))[0, 1]) < 0.08
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.08
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, ROWS[:1]), 7, f"{tmp_path}/shards")


def test_order_matches_reference_bucket_shuffle(spark):
    docs_df, buckets, expected_order = (
        documents(spark, ROWS[:2000]),
        [[] for _ in range(256)],
        [],
    )
    for row_hash, doc_id in sorted(
        collect_tuples(docs_df.select(xxhash64(lit(3), "doc_id", "text"), "doc_id"))
    ):
        buckets[row_hash % 256].append(doc_id)
    for bucket_id, bucket in enumerate(buckets):
        np.random.default_rng([3, bucket_id]).shuffle(bucket)
        expected_order += bucket
    placements = sorted(
        collect_tuples(write_shards(docs_df, 4, seed=3), "shard", "slot", "doc_id")
    )
    assert placements == [
        (*divmod(position, 500), doc_id)
        for position, doc_id in enumerate(expected_order)
    ]


def test_order_depends_on_seed_not_input_order_or_partitioning(spark):
    def collect_placements(rows, n_partitions, seed):
        return collect_multiset(
            write_shards(documents(spark, rows, n_partitions), 2, seed=seed),
            *PLACEMENT_COLUMNS,
        )

    assert (
        collect_placements(ROWS[-900:-1], 2, -1)
        == collect_placements(ROWS[-900:-1][::-1], 5, -1)
        != collect_placements(ROWS[-900:-1], 2, 1)
    )


def test_placement_is_deterministic_for_rows_with_same_id_and_text(spark):
    rows = [(1, "the same", f"source {n}") for n in range(40)]
    first_df, second_df = (
        write_shards(documents(spark, input_rows, n_partitions), 3)
        for input_rows, n_partitions in ((rows, 2), (rows[::-1], 5))
    )
    assert collect_multiset(first_df, *PLACEMENT_COLUMNS, "source") == collect_multiset(
        second_df, *PLACEMENT_COLUMNS, "source"
    )


def test_duplicate_rows_are_distributed_uniformly_across_shards(spark):
    rows = [*ROWS[:1000], *ROWS[:1000], *[(-1, "a third of all rows", "a")] * 1000]
    shards_df = write_shards(documents(spark, rows), 10, bucket_bytes=4000)
    assert collect_multiset(shards_df, "doc_id", "text", "source") == Counter(rows)
    doc_shard_counts = collect_multiset(shards_df, "doc_id", "shard")
    assert all(60 < doc_shard_counts[-1, shard] < 140 for shard in range(10))
    # With 10 shards, about 10% of duplicate pairs share a shard by chance.
    assert 60 < sum(count == 2 for count in doc_shard_counts.values()) < 140


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    assert collect_multiset(
        write_shards(documents(spark, ROWS[:count]), 8), "shard", "slot"
    ) == {(n, 0): 1 for n in range(count)}
