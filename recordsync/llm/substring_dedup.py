"""Deduplicate passages across the corpus with one FM-index per shard, keeping the first occurrence.

Querying every shard with every document would be quadratic in corpus size, so the data is sharded
by content instead. Each word window has an anchor, its n-gram with the smallest hash (a minimiser),
so identical windows have the same anchor. Consecutive windows that share an anchor form a segment.

1. Shuffle only the anchors. A segment whose anchor occurs once cannot contain a duplicate.
2. Extract the remaining segments and route them to shards by anchor. Segments with a very common
   anchor are split into individual windows and routed by window hash to avoid skew.
3. In each shard, index the distinct segments and query the index with them. Report all but the
   earliest occurrence of each window whose matching statistic reaches the threshold.
4. Remove the reported intervals from the texts.

Identical windows are always co-located in one shard, which compares words rather than hashes, so the
result is exact. Identical segments are shuffled and searched as one record with a list of locations.
Boilerplate has too many locations for one task, so its lists are distributed across all shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, when, xxhash64

from recordsync.llm.corpus import NULL_ID_SENTINEL, doc_id_join_key, select_texts
from recordsync.llm.fm_index import FmIndex
from recordsync.llm.words import (
    Words,
    sizes_to_bounds,
    covered,
    hash_ngrams,
    ranges,
    mark_run_starts,
    splitmix64_mix,
    sum_runs,
    iter_text_chunks,
)
from recordsync.operators.skew import get_shuffle_partitions
from recordsync.sources.storage import stage

_ANCHOR_WORDS = 6
# An anchor is common if its count reaches the first threshold in the corpus or the second in a single chunk.
_COMMON_IN_CORPUS, _COMMON_IN_CHUNK = 4096, 16
_SEARCH_BATCH_SIZE = 1 << 14
_LOCATION_COLUMNS = ("key", "fingerprint", "start")
_SEGMENTS_SCHEMA = (
    "route long, key long, fingerprint long, start long, words string, "
    "copies array<struct<key: long, fingerprint: long, start: long>>"
)
_INTERVALS_SCHEMA = "key long, fingerprint long, start long, end long"
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shard_words: int = 500_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ID, or at a lower offset in the same document. Windows
    are matched against the original input. Returns every row with ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` word spans, and ``text``, the remaining words joined by single spaces.

    A null or empty text has no words. Null IDs sort last. Rows with the same ID are ordered by
    text hash; if that also matches, they are treated as one document and get the same result.
    Empty input produces an empty result. Each text is processed in full regardless of length,
    using about fifty times its size in memory.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive")
    texts = select_texts(docs).select(
        "*", doc_id_join_key().alias("key"), xxhash64("text").alias("fingerprint")
    )
    texts = texts.withColumn("owner", _document_join_key())

    anchors = texts.select("owner", "text").mapInArrow(
        partial(_list_anchors, window), "route long, weight int, owner long, first int"
    )
    candidates = (
        anchors.withColumn("uses", F.sum("weight").over(Window.partitionBy("route")))
        .where("uses > 1")
        .select("owner", "first", (col("uses") >= _COMMON_IN_CORPUS).alias("is_common"))
    )
    candidates = stage(candidates, "segments")
    n_shards = max(
        4 * get_shuffle_partitions(docs.sparkSession),
        math.ceil(candidates.count() * 1.5 * window / shard_words),
    )

    def find_duplicate_intervals(segments: pa.Table) -> pa.Table:
        return _search_shard(segments, window)

    # Shuffle the texts once and reuse the result in both joins below.
    texts = texts.repartition("owner")
    candidates_by_doc = candidates.groupBy("owner").agg(
        collect_list(struct("first", "is_common")).alias("wanted")
    )
    intervals = (
        texts.join(candidates_by_doc.hint("shuffle_hash"), "owner", "left")
        .mapInArrow(partial(_extract_segments, window), _SEGMENTS_SCHEMA)
        .groupBy(pmod("route", lit(n_shards)))
        .applyInArrow(find_duplicate_intervals, _INTERVALS_SCHEMA)
        .groupBy(_document_join_key().alias("owner"))
        .agg(collect_list(struct("fingerprint", "start", "end")).alias("found"))
    )
    return texts.join(intervals.hint("shuffle_hash"), "owner", "left").mapInArrow(
        _remove_intervals, _CLEANED_SCHEMA
    )


def _document_join_key() -> Column:
    """Return the document's join key: its ID, or its text hash if the ID is null, to avoid null-key skew."""
    return when(col("key") == NULL_ID_SENTINEL, col("fingerprint")).otherwise(
        col("key")
    )


@dataclass(frozen=True)
class _Segments:
    """Segments as parallel arrays. Each spans ``windows`` consecutive windows from word offset ``first`` of text ``row``."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, words: Words, hashes: np.ndarray, window: int) -> "_Segments":
        anchor_words = min(_ANCHOR_WORDS, window)
        ngram_hashes = hash_ngrams(hashes, range(anchor_words))
        # Pack the position into the low bits so that ties for the minimum hash go to the leftmost n-gram.
        position_mask = np.uint64(2**32 - 1)
        rolling_min = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, window - anchor_words + 1 - width):
            rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        window_starts = np.flatnonzero(words.remaining() >= window)
        anchor_positions = (rolling_min[window_starts] & position_mask).astype(np.int64)
        run_starts = np.flatnonzero(mark_run_starts(anchor_positions))
        row = words.rows()[window_starts[run_starts]]
        return cls(
            row,
            window_starts[run_starts] - words.bounds[row],
            np.diff(run_starts, append=len(window_starts)),
            ngram_hashes[anchor_positions[run_starts]],
        )


def _list_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment for counting anchors.

    An anchor that is common within a chunk needs no global count, so its segments are routed by location
    to avoid skew. One keeps the anchor as its route to mark the anchor's other segments as common.
    """
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        segments = _Segments.of(words, words.hashes(), window)
        doc_keys = chunk["owner"].to_numpy()[segments.row]
        _, first_indices, anchor_ids = np.unique(
            segments.anchor, return_index=True, return_inverse=True
        )
        is_common = np.bincount(anchor_ids)[anchor_ids] >= _COMMON_IN_CHUNK
        location_hashes = splitmix64_mix(
            splitmix64_mix(doc_keys.view(np.uint64)) + segments.first.astype(np.uint64)
        )
        routing_keys = np.where(
            is_common & (first_indices[anchor_ids] != np.arange(len(anchor_ids))),
            location_hashes,
            segments.anchor,
        )
        weights = np.where(is_common, _COMMON_IN_CORPUS, 1).astype(np.int32)
        start_offsets = segments.first.astype(np.int32)
        yield pa.record_batch(
            {
                "route": routing_keys.view(np.int64),
                "weight": weights,
                "owner": doc_keys,
                "first": start_offsets,
            }
        )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(
        batch.filter(batch["wanted"].is_valid()) for batch in batches
    ):
        for segments in _route_segments(chunk, window):
            yield from segments.to_batches()


def _route_segments(chunk: pa.RecordBatch, window: int) -> Iterator[pa.Table]:
    """Yield a chunk's candidate segments (``wanted``), each with its shard routing key (``route``)."""
    words = Words.of(chunk["text"])
    hashes, word_rows = words.hashes(), words.rows()
    segments = _Segments.of(words, hashes, window)
    candidates = chunk["wanted"].flatten()
    candidate_keys = (
        pc.list_parent_indices(chunk["wanted"]).to_numpy() << 32
        | candidates.field("first").to_numpy()
    )
    is_common = candidates.field("is_common").to_numpy(zero_copy_only=False)
    rare_mask, common_mask = (
        np.isin(segments.row << 32 | segments.first, candidate_keys[mask])
        for mask in (~is_common, is_common)
    )

    def deduplicate_segments(
        starts: np.ndarray, window_counts: np.ndarray, routing_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Table]]:
        """Yield the indices and rows of each batch's first occurrences, with duplicate locations listed in ``copies``."""
        sizes = window_counts + window - 1
        for batch_indices in filter(
            len, np.array_split(np.arange(len(starts)), 1 + sizes.sum() // 1_000_000)
        ):
            row = word_rows[starts[batch_indices]]
            segment_texts = words.joined(
                ranges(starts[batch_indices], sizes[batch_indices]),
                sizes[batch_indices],
            )
            location_columns = [
                chunk["key"].to_numpy()[row],
                chunk["fingerprint"].to_numpy()[row],
                starts[batch_indices] - words.bounds[row],
            ]
            segment_ids = segment_texts.dictionary_encode().indices.to_numpy()
            earliest, duplicates = _split_earliest_and_later(
                segment_ids, *location_columns
            )
            copies = pa.ListArray.from_arrays(
                sizes_to_bounds(
                    np.bincount(segment_ids[duplicates], minlength=len(earliest))
                ),
                pa.StructArray.from_arrays(
                    [column[duplicates] for column in location_columns],
                    _LOCATION_COLUMNS,
                ),
            )
            earliest_rows = pa.table(
                [
                    routing_keys[batch_indices].view(np.int64),
                    *location_columns,
                    segment_texts,
                ],
                ["route", *_LOCATION_COLUMNS, "words"],
            ).take(earliest)
            yield batch_indices[earliest], earliest_rows.append_column("copies", copies)

    starts = words.bounds[segments.row] + segments.first
    yield from (
        rows
        for _, rows in deduplicate_segments(
            starts[rare_mask], segments.windows[rare_mask], segments.anchor[rare_mask]
        )
    )
    if not common_mask.any():
        return
    starts, window_counts, window_hashes = (
        starts[common_mask],
        segments.windows[common_mask],
        hash_ngrams(hashes, range(window)),
    )
    for earliest, rows in deduplicate_segments(
        starts, window_counts, segments.anchor[common_mask]
    ):
        yield _route_duplicates_by_location(rows)
        window_starts = ranges(starts[earliest], window_counts[earliest])
        for _, window_rows in deduplicate_segments(
            window_starts, np.ones_like(window_starts), window_hashes[window_starts]
        ):
            yield _route_duplicates_by_location(window_rows)
            null_copies = pa.nulls(len(window_rows), window_rows["copies"].type)
            yield window_rows.drop_columns("copies").append_column(
                "copies", null_copies
            )


def _route_duplicates_by_location(segments: pa.Table) -> pa.Table:
    """Return the segments with duplicates, routed by location. Each row includes the original, so any shard can search it."""
    duplicated_segments = segments.filter(
        pc.greater(pc.list_value_length(segments["copies"]), 0)
    )
    key, fingerprint, start = (
        duplicated_segments[name].to_numpy().view(np.uint64)
        for name in _LOCATION_COLUMNS
    )
    return duplicated_segments.set_column(
        0,
        "route",
        [splitmix64_mix(splitmix64_mix(key ^ fingerprint) + start).view(np.int64)],
    )


def _split_earliest_and_later(
    group_ids: np.ndarray, *location_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each group's earliest member, and the indices of members at strictly later locations."""
    order = np.lexsort([*reversed(location_columns), group_ids])
    is_group_start = mark_run_starts(group_ids[order])
    is_new_location = mark_run_starts(
        group_ids[order], *(column[order] for column in location_columns)
    )
    return order[is_group_start], order[is_new_location & ~is_group_start]


def _merged(
    key: np.ndarray, fingerprint: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    """Merge overlapping or adjacent intervals within each document."""
    order = np.lexsort([start, fingerprint, key])
    key = key[order]
    fingerprint = fingerprint[order]
    start = start[order]
    end = end[order]
    # Offset each document past the previous one so that a single running maximum works for all of them.
    doc_offsets = np.cumsum(mark_run_starts(key, fingerprint)) << 32
    running_max_end = np.maximum.accumulate(end + doc_offsets)
    run_starts = np.flatnonzero(
        start + doc_offsets > np.append(-1, running_max_end)[:-1]
    )
    merged_ends = np.maximum.reduceat(end, run_starts)
    return pa.table(
        {
            "key": key[run_starts],
            "fingerprint": fingerprint[run_starts],
            "start": start[run_starts],
            "end": merged_ends,
        }
    )


def _search_shard(segments: pa.Table, window: int) -> pa.Table:
    """Return the intervals of windows that have an earlier occurrence, across all locations of the shard's segments."""
    encoded_texts = segments["words"].combine_chunks().dictionary_encode()
    copies = segments["copies"].combine_chunks()
    segment_ids = encoded_texts.indices.to_numpy()
    segment_ids = np.concatenate(
        [segment_ids, segment_ids[pc.list_parent_indices(copies).to_numpy()]]
    )
    key, fingerprint, start = (
        np.concatenate(
            [segments[name].to_numpy(), copies.flatten().field(name).to_numpy()]
        )
        for name in _LOCATION_COLUMNS
    )
    earliest, duplicates = _split_earliest_and_later(
        segment_ids, key, fingerprint, start
    )
    has_duplicates = np.bincount(segment_ids[duplicates], minlength=len(earliest)) > 0
    match_segment_ids, offsets, passage_ids = _find_matching_windows(
        Words.of(encoded_texts.dictionary), has_duplicates, window
    )

    # In a segment's first occurrence, remove each matching window unless it is the earliest occurrence of its passage.
    first_indices = earliest[match_segment_ids]
    _, later_matches = _split_earliest_and_later(
        passage_ids,
        key[first_indices],
        fingerprint[first_indices],
        start[first_indices] + offsets,
    )

    # In the segment's duplicates, remove every run of matching windows.
    run_starts = np.flatnonzero(
        mark_run_starts(match_segment_ids, offsets - np.arange(len(offsets)))
    )
    run_lengths = np.diff(run_starts, append=len(offsets))
    run_counts = np.bincount(match_segment_ids[run_starts], minlength=len(earliest))
    run_indices = ranges(
        sizes_to_bounds(run_counts)[segment_ids[duplicates]],
        run_counts[segment_ids[duplicates]],
    )

    location_indices = np.concatenate(
        [
            first_indices[later_matches],
            np.repeat(duplicates, run_counts[segment_ids[duplicates]]),
        ]
    )
    interval_starts = start[location_indices] + np.concatenate(
        [offsets[later_matches], offsets[run_starts][run_indices]]
    )
    window_counts = np.concatenate(
        [np.ones_like(later_matches), run_lengths[run_indices]]
    )
    return _merged(
        key[location_indices],
        fingerprint[location_indices],
        interval_starts,
        interval_starts + window_counts + window - 1,
    )


def _find_matching_windows(
    words: Words, has_duplicates: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment ID, offset and passage ID of each window whose matching statistic reaches the window length."""
    symbols = np.zeros(len(words.ids) + len(has_duplicates), np.int64)
    symbols[np.arange(len(words.ids)) + words.rows()] = words.ids + 1
    index = FmIndex(symbols)

    window_counts = words.counts() - window + 1
    segment_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    offsets = np.arange(len(segment_ids)) - sizes_to_bounds(window_counts)[segment_ids]
    window_ends = words.bounds[segment_ids] + segment_ids + offsets + window - 1
    # An indexed segment always matches itself, so it needs two occurrences. Its duplicates are not indexed and need only one.
    min_occurrences = np.where(has_duplicates[segment_ids], 1, 2)
    batches = np.array_split(
        np.arange(len(window_ends)), math.ceil(len(window_ends) / _SEARCH_BATCH_SIZE)
    )
    match_stats = [
        index.matching_statistics(
            symbols, window_ends[batch], window, min_occurrences[batch]
        )
        for batch in batches
    ]
    match_lengths, passage_ids = np.concatenate(match_stats, axis=1)
    is_match = match_lengths >= window
    return segment_ids[is_match], offsets[is_match], passage_ids[is_match]


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        intervals, row = (
            chunk["found"].flatten(),
            pc.list_parent_indices(chunk["found"]).to_numpy(),
        )
        matches_fingerprint = (
            intervals.field("fingerprint").to_numpy()
            == chunk["fingerprint"].to_numpy()[row]
        )
        start, end = (
            (words.bounds[row] + intervals.field(name).to_numpy())[matches_fingerprint]
            for name in ("start", "end")
        )
        is_removed = covered(len(words.ids), start, end)
        n_removed = sum_runs(is_removed, words.bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts(),
                "n_removed": n_removed,
                "removed": words.spans(is_removed),
                "text": words.joined(
                    np.flatnonzero(~is_removed), words.counts() - n_removed
                ),
            }
        )
