"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. In each round, groups of ``fan_in`` partitions
shuffle and merge their runs, keeping one entry per text with its smallest identifier.
A plain binomial tree would collect all digests at the root, so each merge is range-partitioned
by digest across ``fan_in`` nodes, with one range (``lane``) each. A node is therefore never larger
than a partition, and even a text with a billion duplicates shuffles only one entry per run.
"""

import hashlib
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    sha2,
    translate,
    when,
)

from recordsync.llm.corpus import (
    NULL_ID_SENTINEL,
    filter_by_ids,
    doc_id_join_key,
    select_texts,
    pack_row,
    text_or_empty,
)
from recordsync.llm.words import mark_run_starts
from recordsync.operators.skew import skew_aware_join
from recordsync.sources.storage import stage

# ``prefix`` is the first 64 bits of the digest and the sort key of a run. Entries with equal
# prefixes are treated as duplicates only if the full digest and the length also match.
ENTRY_DTYPE = np.dtype(
    [
        ("prefix", "u8"),
        ("digest", "V32"),
        ("length", "i8"),
        ("identifier", "i8"),
        ("copies", "i8"),
    ]
)
_RUNS_SCHEMA = "branch long, lane long, run binary"
_DUPLICATES_SCHEMA = "digest binary, identifier long, copies long"


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fan_in: int = 8
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and ``keep`` the smallest or largest id.

    Returns one row per input row with ``doc_id``, its group's ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the lowercased text. Null and empty texts form one group. A row
    with a null id is kept only if all ids in its group are null. Duplicate rows are all counted and
    get the same result. Empty input produces an empty result.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    digests = stage(
        select_texts(docs).mapInArrow(
            _hash_texts, "doc_id long, digest binary, length long"
        ),
        "digests",
    )
    # Bitwise NOT reverses the sort order of ids, and applying it again restores the original id.
    sort_key = bitwise_not if keep == "largest" else col
    entries = digests.select(
        "digest",
        "length",
        coalesce(sort_key("doc_id"), lit(NULL_ID_SENTINEL)).alias("identifier"),
    )

    duplicate_entries = _tree_merge(entries, fan_in)
    groups = stage(
        duplicate_entries.withColumn(
            "identifier", nullif("identifier", lit(NULL_ID_SENTINEL))
        ),
        "copies",
    )
    keep_id = when(col("copies").isNull(), col("doc_id")).otherwise(
        sort_key("identifier")
    )
    return skew_aware_join(digests, groups, ["digest"], ["doc_id"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return one row, with all columns, per :func:`find_exact_duplicates` group, even if entire rows repeat."""
    dedup_results = find_exact_duplicates(docs, keep, fan_in).select(
        doc_id_join_key().alias("key"), "kept", "text_sha256"
    )
    dedup_results = stage(dedup_results, "verdicts")
    dropped_or_shared_ids = (
        dedup_results.groupBy("key")
        .agg(expr("count(*) = 1 AND every(kept)").alias("stays"))
        .where("NOT stays")
    )
    dropped_or_shared_ids = stage(dropped_or_shared_ids, "ids")
    # An id shared by several rows does not identify the surviving row, so also match on the digest.
    survivor_keys = stage(
        dedup_results.where("kept")
        .join(dropped_or_shared_ids, "key", "semi")
        .distinct(),
        "ids",
    )
    digest = sha2(
        translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase), 256
    )
    shared_id_survivors = (
        filter_by_ids(docs, survivor_keys, "semi")
        .select(
            doc_id_join_key().alias("key"),
            digest.alias("text_sha256"),
            pack_row(docs).alias("row"),
        )
        .join(survivor_keys, ["key", "text_sha256"], "semi")
        .dropDuplicates(["text_sha256"])
    )
    return filter_by_ids(docs, dropped_or_shared_ids, "anti").union(
        shared_id_survivors.select("row.*")
    )


def _tree_merge(entries: DataFrame, fan_in: int) -> DataFrame:
    """Shuffle and merge the runs of all partitions in rounds, and return the entries of duplicated texts.

    Each task has a single Python step. A second step would start another Python worker, which would
    hold executor memory for the rest of the application.
    """
    num_branches = max(entries.rdd.getNumPartitions(), 1)
    num_lanes = fan_in
    runs = entries.mapInArrow(
        partial(_build_leaf_runs, num_branches, fan_in), _RUNS_SCHEMA
    )
    while num_branches > fan_in:
        num_branches = -(-num_branches // fan_in)
        num_lanes = num_lanes * fan_in
        runs = runs.groupBy("branch", "lane").applyInArrow(
            _make_node_merger(fan_in, num_lanes), _RUNS_SCHEMA
        )
    return runs.groupBy("branch", "lane").applyInArrow(_merge_root, _DUPLICATES_SCHEMA)


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with one entry per text. The stable sort detects and merges presorted runs."""
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["prefix"], kind="stable")]
    is_group_start = mark_run_starts(
        entries["prefix"], entries["digest"], entries["length"]
    )
    if is_group_start.sum() > mark_run_starts(entries["prefix"]).sum():
        # Prefix collision: entries of different texts may be interleaved, so sort by the full key.
        entries = np.sort(entries, order=["prefix", "digest", "length"])
        is_group_start = mark_run_starts(
            entries["prefix"], entries["digest"], entries["length"]
        )
    group_starts = np.flatnonzero(is_group_start)
    merged = entries[group_starts]
    merged["identifier"] = np.minimum.reduceat(entries["identifier"], group_starts)
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [
            hashlib.sha256(text.as_py().lower()).digest()
            for text in batch["text"].cast(pa.binary())
        ]
        lengths = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": pa.array(digests, pa.binary()),
                "length": lengths,
            }
        )


def _partition_run(run: np.ndarray, branch: int, num_lanes: int) -> pa.RecordBatch:
    """Range-partition a sorted run by digest across the nodes of the next merge round."""
    lane_ids = (
        (run["prefix"] >> np.uint64(32)) * np.uint64(num_lanes) >> np.uint64(32)
    ).astype(np.int64)
    lane_starts = np.flatnonzero(mark_run_starts(lane_ids))
    slices = [part.tobytes() for part in np.split(run, lane_starts[1:])]
    return pa.record_batch(
        {
            "branch": np.full(len(lane_starts), branch),
            "lane": lane_ids[lane_starts],
            "run": slices,
        }
    )


def _build_leaf_runs(
    leaves: int, fan_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # If executors were added after the merge rounds were planned, the scan may have more partitions than leaves.
    leaf_id = TaskContext.get().partitionId() % leaves
    for batch in filter(len, batches):
        entries = np.ones(len(batch), ENTRY_DTYPE)
        digests = b"".join(batch["digest"].to_pylist())
        entries["digest"], entries["prefix"] = (
            np.frombuffer(digests, "V32"),
            np.frombuffer(digests, ">u8")[::4],
        )
        entries["length"], entries["identifier"] = batch["length"], batch["identifier"]
        yield _partition_run(merge_runs([entries]), leaf_id // fan_in, fan_in)


def _merged(runs: pa.Table) -> np.ndarray:
    return merge_runs(
        [np.frombuffer(run.as_buffer(), ENTRY_DTYPE) for run in runs["run"]]
    )


def _make_node_merger(fan_in: int, next_num_lanes: int):
    def merge(runs: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(
                _merged(runs), runs["branch"][0].as_py() // fan_in, next_num_lanes
            )
        )

    return merge


def _merge_root(runs: pa.Table) -> pa.Table:
    entries = _merged(runs)
    entries = entries[entries["copies"] > 1]
    digests = pa.array(entries["digest"].tolist(), pa.binary())
    return pa.table(
        {
            "digest": digests,
            "identifier": entries["identifier"],
            "copies": entries["copies"],
        }
    )
