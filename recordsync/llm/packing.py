"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

Token ids are written once, and bin packing runs on the piece lengths alone. Pieces are hash-partitioned
into groups of bounded size. Each group is packed with best-fit decreasing, then improved by swapping
pieces between its underfull sequences (see :mod:`recordsync.llm.swaps`). This leaves unused capacity
in every group, so later rounds repartition the underfull sequences into new groups and consolidate
the free space until whole sequences can be eliminated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from recordsync.llm.corpus import select_texts
from recordsync.llm.encoding import TOKEN_ID_DTYPE, Encoder
from recordsync.llm.memo import unflatten_bytes
from recordsync.llm.swaps import Bin, best_fit_decreasing, improve_packing
from recordsync.llm.words import (
    sizes_to_bounds,
    ranges,
    mark_run_starts,
    iter_text_chunks,
)
from recordsync.sources.storage import stage_with_count, stage_with_metrics

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = (
    "piece_key long, length long, sequence_id long, offset long, fill long"
)
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingPlan:
    """The staged ``pieces`` of all documents, and the placements (``places``) of those shorter than a sequence.

    ``ids`` holds little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
    """

    pieces: DataFrame
    places: DataFrame

    def placed(self, *columns: Column | str) -> DataFrame:
        """Return one row per piece with ``columns``, its ``sequence_id`` and its ``offset`` in that sequence.

        ``columns`` may use ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, and are evaluated before any shuffle.
        """
        projected = self.pieces.select(struct(*columns).alias("chosen"), "piece_key")
        return projected.join(self.places, "piece_key", "left").selectExpr(
            "chosen.*",
            "coalesce(sequence_id, piece_key) AS sequence_id",
            "coalesce(offset, 0) AS offset",
        )

    def sequences(self) -> DataFrame:
        """Return one row per ``sequence_id`` with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
        sorted_pieces = array_sort(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        )
        pieces_by_sequence = (
            self.placed("doc_id", "length", "ids")
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"))
        )
        return pieces_by_sequence.selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (earlier, ids) -> concat(earlier, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    group_pieces: int = 20_000,
) -> PackingPlan:
    """Tokenize each text, append ``end_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Longer documents are split into full-length pieces, with the remainder in the first piece. A null
    or empty text encodes to just ``end_id``. All rows are packed, including duplicates and null ids.
    Other columns are ignored, and empty input produces no sequences. Packing is deterministic for the
    same rows and partitioning. Each text is encoded in full, using about 25 times its size in memory.
    """
    if capacity < 1 or group_pieces < 1:
        raise ValueError("The capacity and the size of a group must be at least 1")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    encoded = select_texts(docs).mapInArrow(
        partial(_tokenize_and_split, definition, capacity, end_id), _PIECES_SCHEMA
    )
    is_short = col("length") < capacity
    pieces, n_short = stage_with_count(
        encoded.withColumn("piece_key", monotonically_increasing_id()), "ids", is_short
    )
    lengths = pieces.where(is_short).select("piece_key", "length")
    return PackingPlan(pieces, place_pieces(lengths, n_short, capacity, group_pieces))


def place_pieces(
    lengths: DataFrame, n_pieces: int, capacity: int, group_pieces: int
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``piece_key``.

    ``lengths`` has ``n_pieces`` rows, each with a unique ``piece_key`` and a ``length``. Iteration stops
    when the total free space is less than one sequence, all underfull sequences have been packed in
    a single group, or a round eliminates no sequences.
    """
    full_placements = []
    underfull = lengths.withColumn("sequence_id", col("piece_key"))
    free_space = None
    for round_no in count():
        n_groups = math.ceil(max(n_pieces, 1) / group_pieces)
        prev_free_space = free_space
        placements, (n_pieces, free_space) = stage_with_metrics(
            _pack_in_groups(underfull, n_groups, round_no, capacity),
            "places",
            count_if(col("fill") < capacity),
            F.sum(when(col("offset") == 0, capacity - col("fill"))),
        )
        if n_groups == 1 or free_space < capacity or free_space == prev_free_space:
            return reduce(DataFrame.union, full_placements, placements).select(
                "piece_key", "sequence_id", "offset"
            )
        full_placements.append(placements.where(col("fill") == capacity))
        underfull = placements.where(col("fill") < capacity)


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        encoder = encoder or Encoder(definition.value)
        token_ids, bounds = encoder(chunk["text"])
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        token_counts = np.diff(bounds) + 1
        n_pieces = (token_counts + capacity - 1) // capacity
        rows = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = ranges(np.zeros_like(n_pieces), n_pieces)
        ends = token_counts[rows] - (n_pieces[rows] - 1 - piece_indices) * capacity
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": unflatten_bytes(
                    token_ids.view(np.uint8),
                    sizes_to_bounds(ends - starts) * TOKEN_ID_DTYPE.itemsize,
                ).cast(pa.binary()),
            }
        )


def _pack_in_groups(
    pieces: DataFrame, n_groups: int, round_no: int, capacity: int
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("sequence_id", "ascending"), ("piece_key", "ascending")]
        )
        piece_keys, lengths, sequence_ids = (
            group[name].to_numpy() for name in ("piece_key", "length", "sequence_id")
        )
        if round_no == 0:
            bins = best_fit_decreasing(lengths.tolist(), capacity)
        else:
            bins = [
                part.tolist()
                for part in np.split(
                    lengths, np.flatnonzero(mark_run_starts(sequence_ids))[1:]
                )
            ]
        return _assign_pieces_to_bins(
            piece_keys, lengths, improve_packing(bins, capacity)
        )

    group_key = pmod(xxhash64("sequence_id", lit(round_no)), lit(n_groups))
    return (
        pieces.select("piece_key", "length", "sequence_id")
        .groupBy(group_key)
        .applyInArrow(pack_group, _PLACEMENTS_SCHEMA)
    )


def _assign_pieces_to_bins(
    piece_keys: np.ndarray, lengths: np.ndarray, bins: list[Bin]
) -> pa.Table:
    """Assign each bin slot a piece of the same length. A sequence's id is the key of its first piece."""
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_counts = list(map(len, bins))
    assigned_keys = np.empty_like(piece_keys)
    assigned_keys[np.argsort(slot_lengths, kind="stable")] = piece_keys[
        np.argsort(lengths, kind="stable")
    ]
    bin_bounds = sizes_to_bounds(slot_counts)
    token_offsets = sizes_to_bounds(slot_lengths)
    bin_starts = np.repeat(bin_bounds[:-1], slot_counts)
    bin_ends = np.repeat(bin_bounds[1:], slot_counts)
    return pa.table(
        {
            "piece_key": assigned_keys,
            "length": slot_lengths,
            "sequence_id": assigned_keys[bin_starts],
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
            "fill": token_offsets[bin_ends] - token_offsets[bin_starts],
        }
    )
