"""Compute exact counts of all frequent phrases in a corpus using Toivonen's algorithm (VLDB 1996).

1. Sample the lines and select as *candidates* the phrases that reach a lowered threshold in the sample.
2. In one pass over all documents, count the candidates and their *negative border*: the non-candidates
   whose subphrases are all candidates. Any other phrase contains a border phrase.
3. If no border phrase is frequent, nothing was missed. A frequent border phrase, a *failure*, becomes a
   candidate, and another pass counts the new border phrases. This repeats until a pass has no
   failures. These passes read only the clauses that contain a failure from the previous pass.

The candidate set grows with the corpus, so it is broadcast as a Bloom filter of bounded size. A
false positive simply becomes another candidate. That adds work but does not affect the result,
because counts are keyed by phrase text.

Most border phrases occur once, and the overhead of a row per phrase would far exceed the phrase itself.
Each task therefore pre-aggregates a few megabytes of text at a time and emits one row per *bucket*.
Phrases are bucketed by hash, and the number of buckets scales with the input size.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, octet_length, split

from recordsync.llm.memo import flatten_bytes, unflatten_bytes
from recordsync.llm.words import (
    ODD_MULTIPLIER,
    Words,
    ranges,
    mark_run_starts,
    splitmix64_mix,
    sum_runs,
    iter_text_chunks,
)
from recordsync.operators.skew import get_shuffle_partitions
from recordsync.sources.storage import stage_with_count, stage_with_metrics

# Punctuation and line breaks that end a clause. Phrases never span a delimiter.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + CLAUSE_DELIMITERS,
    string.ascii_lowercase.encode() + b"\n" * len(CLAUSE_DELIMITERS),
)
_BUCKETED_COUNTS_SCHEMA = "lang string, bucket long, phrases string, counts binary"
_COUNTS_SCHEMA = (
    "lang string, phrase string, n_words int, count long, hash long, on_border boolean"
)
_TEXT_BYTES_PER_BUCKET = _TEXT_BYTES_AT_ONCE = 4 << 20
_PHRASES_PER_CELL = 3


@dataclass(frozen=True)
class ToivonenMiner:
    """Frequent phrase miner. The sampling settings affect performance, never the result.

    A phrase is a candidate if its sample count reaches ``min_count * sample_fraction * lowering``.
    Each Bloom filter of candidates is capped at ``filter_bytes``.
    """

    min_count: int = 100
    max_words: int = 5
    sample_fraction: float = 0.08
    lowering: float = 0.5
    filter_bytes: int = 64 << 20
    seed: int = 0

    def __post_init__(self):
        if self.min_count < 1 or self.max_words < 1 or self.filter_bytes < 8:
            raise ValueError(
                "The least count and the most words must be at least 1, and a filter 8 bytes"
            )

    def frequent_phrases(self, texts: DataFrame) -> DataFrame:
        """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for phrases that reach ``min_count`` in their language.

        ``texts`` must have non-null ``lang`` and ``text`` columns. The empty phrase holds a language's total word count.
        """
        return reduce(DataFrame.union, self.passes(texts)).drop("hash", "on_border")

    def passes(self, texts: DataFrame) -> Iterator[DataFrame]:
        """Yield the new frequent phrases from each pass, with ``on_border`` flagging those on the negative border."""
        # Arrow batches have a fixed row count, so splitting documents into lines uses far less memory.
        texts = texts.select("lang", explode(split("text", "\n")).alias("text"))
        text_bytes = F.sum(octet_length("text"))
        corpus_stats = Observation()
        sampled_lines = texts.observe(corpus_stats, text_bytes.alias("bytes")).sample(
            self.sample_fraction, seed=self.seed
        )
        sample, (sample_bytes,) = stage_with_metrics(
            sampled_lines, "sample", text_bytes
        )
        filters = [self._propose(sample, sample_bytes)]
        n_bytes = corpus_stats.get.get("bytes") or 0
        is_failure = col("on_border") & (col("n_words") < self.max_words)
        while True:
            counts = _count_new_border(
                texts, n_bytes, tuple(filters), self.max_words, self.min_count
            )
            frequent, n_failures = stage_with_count(counts, "phrases", is_failure)
            yield frequent
            if not n_failures:
                return
            filters.append(self._share(frequent.where(is_failure), n_failures))
            border_clauses = texts.mapInArrow(
                partial(_filter_new_border_clauses, tuple(filters), self.max_words),
                texts.schema,
            )
            texts, (n_bytes,) = stage_with_metrics(
                border_clauses, "clauses", text_bytes
            )

    def _propose(self, sample: DataFrame, n_bytes: int) -> Broadcast:
        """Broadcast a Bloom filter of the candidate phrases in the sample.

        Phrases of ``max_words`` words are omitted: they are counted whenever their subphrases are candidates.
        """
        match_all_filter = sample.sparkSession.sparkContext.broadcast(
            ~np.zeros(1, np.uint64)
        )
        threshold = self.min_count * self.sample_fraction * self.lowering
        candidates = _count_new_border(
            sample, n_bytes, [match_all_filter], self.max_words - 1, threshold
        )
        return self._share(
            *stage_with_count(
                candidates.where("n_words > 0").select("hash"), "proposed"
            )
        )

    def _share(self, hashes: DataFrame, n_hashes: int) -> Broadcast:
        """Build a Bloom filter on executors and broadcast it. The driver collects only its cells, at most ``filter_bytes``."""
        cells = np.zeros(
            min(math.ceil((n_hashes + 1) / _PHRASES_PER_CELL), self.filter_bytes // 8),
            np.uint64,
        )
        masks = hashes.select("hash").mapInArrow(
            partial(_emit_bloom_masks, len(cells)), "cell long, bits long"
        )
        merged_masks = masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
        cells[merged_masks["cell"].to_numpy()] = (
            merged_masks["bits"].to_numpy().view(np.uint64)
        )
        return hashes.sparkSession.sparkContext.broadcast(cells)


def _count_new_border(
    texts: DataFrame,
    n_bytes: int,
    filters: Sequence[Broadcast],
    max_words: int,
    min_count: float,
) -> DataFrame:
    """Count the phrases made newly eligible by the last filter, and return those that reach ``min_count``."""

    def aggregate_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        phrases, counts = _totals(batches)
        keep_mask = (counts >= min_count) | (pc.binary_length(phrases).to_numpy() == 0)
        if keep_mask.any():
            yield _build_counts_batch(
                key[0],
                phrases.filter(keep_mask),
                counts[keep_mask],
                [bloom.value for bloom in filters],
            )

    buckets = max(
        math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET),
        get_shuffle_partitions(texts.sparkSession),
    )
    partial_counts = texts.mapInArrow(
        partial(_count_phrases_by_bucket, filters, max_words, buckets),
        _BUCKETED_COUNTS_SCHEMA,
    )
    return partial_counts.groupBy("lang", "bucket").applyInArrow(
        aggregate_bucket, _COUNTS_SCHEMA
    )


@dataclass(frozen=True)
class _Clauses:
    """A batch of ASCII-lowercased clauses split into words, with each clause's language."""

    words: Words
    langs: pa.DictionaryArray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Clauses"]:
        for chunk in iter_text_chunks(batches, _TEXT_BYTES_AT_ONCE):
            data, text_bounds = flatten_bytes(chunk["text"])
            data = np.frombuffer(
                data.tobytes().translate(_NORMALISATION_TABLE), np.uint8
            )
            bounds = np.sort(
                np.concatenate([text_bounds, np.flatnonzero(data == ord("\n"))])
            )
            rows = np.searchsorted(text_bounds[:-1], bounds[:-1], "right") - 1
            clauses = {
                "text": unflatten_bytes(data, bounds, pa.large_string()),
                "row": rows,
            }
            langs = chunk["lang"].dictionary_encode()
            for clause_chunk in iter_text_chunks(
                [pa.record_batch(clauses)], _TEXT_BYTES_AT_ONCE
            ):
                yield cls(
                    Words.of(clause_chunk["text"]), langs.take(clause_chunk["row"])
                )

    def hashes(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each phrase length from 1, yield a mask of valid start positions and the language-seeded phrase hashes."""
        word_hashes = _hash_bytes(self.words.vocabulary)[self.words.ids]
        remaining = self.words.remaining()
        hashes = np.repeat(
            _hash_bytes(self.langs.dictionary)[self.langs.indices.to_numpy()],
            self.words.counts(),
        )
        for n_words in range(1, max_words + 1):
            hashes = hashes * ODD_MULTIPLIER + np.roll(word_hashes, 1 - n_words)
            yield remaining >= n_words, hashes

    def frontier(
        self, filters: Sequence[np.ndarray], max_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each phrase length from 1, yield the start positions of phrases made newly eligible by the last filter.

        The phrase hashes at all positions are yielded alongside. A phrase is eligible for counting if both
        of its longest subphrases are candidates, and is itself a candidate if it also matches a filter.
        """
        size = len(self.words.ids)
        is_eligible = np.ones(size, bool)
        was_eligible = np.full(size, len(filters) > 1)
        for is_valid_start, hashes in self.hashes(max_words):
            starts = np.flatnonzero(is_eligible & is_valid_start)
            *earlier_matches, in_last = (
                _bloom_might_contain(cells, hashes[starts]) for cells in filters
            )
            is_candidate, was_candidate = np.zeros(size, bool), np.zeros(size, bool)
            in_earlier = reduce(np.logical_or, earlier_matches, False)
            is_candidate[starts], was_candidate[starts] = (
                in_earlier | in_last,
                in_earlier & was_eligible[starts],
            )
            yield starts[~was_eligible[starts]], hashes
            is_eligible, was_eligible = (
                mask & np.roll(mask, -1) for mask in (is_candidate, was_candidate)
            )

    def distinct(
        self, starts: np.ndarray, n_words: int, langs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one start position and the count for each distinct phrase. Compares words, not hashes."""
        phrase_ids = langs[starts]
        for offset in range(n_words):
            extended_ids = (
                phrase_ids.astype(np.int64) * len(self.words.vocabulary)
                + self.words.ids[starts + offset]
            )
            phrase_ids = pa.array(extended_ids).dictionary_encode().indices.to_numpy()
        counts = np.bincount(phrase_ids)
        distinct_starts = np.empty(len(counts), np.int64)
        distinct_starts[phrase_ids] = starts
        return distinct_starts[counts > 0], counts[counts > 0]


def _hash_bytes(texts: pa.Array) -> np.ndarray:
    """Hash each text by summing the hashes of its (position, byte) pairs, avoiding a Python object per text."""
    data, bounds = flatten_bytes(texts)
    positions = ranges(np.zeros(len(texts), np.int64), np.diff(bounds))
    return sum_runs(
        splitmix64_mix((256 * positions + data + 1).view(np.uint64)).view(np.int64),
        bounds,
    ).view(np.uint64)


def _compute_bloom_masks(
    n_cells: int, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index and bitmask. All four bits share one 64-bit cell, so a lookup takes one read."""
    hashes = splitmix64_mix(hashes)
    bits = (
        np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        for shift in (0, 6, 12, 18)
    )
    cell_indices = (hashes >> np.uint64(32)) * np.uint64(n_cells) >> np.uint64(32)
    return cell_indices.view(np.int64), reduce(np.bitwise_or, bits)


def _bloom_might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell_indices, masks = _compute_bloom_masks(len(cells), hashes)
    return cells[cell_indices] & masks == masks


def _emit_bloom_masks(
    n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_indices, masks = _compute_bloom_masks(
            n_cells, batch["hash"].to_numpy().view(np.uint64)
        )
        yield pa.record_batch({"cell": cell_indices, "bits": masks.view(np.int64)})


def _count_phrases_by_bucket(
    filters: Sequence[Broadcast],
    max_words: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language and bucket, as newline-delimited ``phrases`` and packed 32-bit ``counts``.

    The first pass also counts the empty phrase.
    """
    for clauses in _Clauses.read(batches):
        words = clauses.words
        lang_names = clauses.langs.dictionary
        langs = np.repeat(clauses.langs.indices.to_numpy(), words.counts())
        empty_phrases = np.arange(len(langs) if len(filters) == 1 else 0), np.zeros(
            len(langs), np.uint64
        )
        frontier = clauses.frontier([bloom.value for bloom in filters], max_words)
        entries = []
        for n_words, (starts, hashes) in enumerate(chain([empty_phrases], frontier)):
            starts, counts = clauses.distinct(starts, n_words, langs)
            group_keys = (splitmix64_mix(hashes[starts]) % np.uint64(buckets)).view(
                np.int64
            ) * len(lang_names) + langs[starts]
            entries.append(
                np.array([group_keys, starts, np.full_like(starts, n_words), counts])
            )
        entries = np.concatenate(entries, axis=1)
        group_keys, starts, sizes, counts = entries[:, np.argsort(entries[0])]
        bounds = np.append(np.flatnonzero(mark_run_starts(group_keys)), len(group_keys))
        phrases = words.joined(ranges(starts, sizes), sizes).cast(pa.string())
        yield pa.record_batch(
            {
                "lang": lang_names.take(group_keys[bounds[:-1]] % len(lang_names)),
                "bucket": group_keys[bounds[:-1]] // len(lang_names),
                "phrases": pc.binary_join(
                    pa.ListArray.from_arrays(bounds, phrases), "\n"
                ),
                "counts": unflatten_bytes(
                    counts.astype("<u4").view(np.uint8), 4 * bounds
                ).cast(pa.binary()),
            }
        )


def _totals(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    """Return a bucket's distinct phrases and total counts. Merges incrementally so hot phrases don't inflate memory."""

    def merge_counts(
        partials: list[tuple[pa.Array, np.ndarray]],
    ) -> tuple[pa.Array, np.ndarray]:
        encoded = pa.concat_arrays(
            [phrases for phrases, _ in partials]
        ).dictionary_encode()
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            totals,
            encoded.indices.to_numpy(),
            np.concatenate([counts for _, counts in partials], dtype=np.int64),
        )
        return encoded.dictionary, totals

    partials = []
    for batch in batches:
        if partials and sum(len(counts) for _, counts in partials) >= 2 * len(
            partials[0][1]
        ):
            partials = [merge_counts(partials)]
        partials.append(
            (
                pc.split_pattern(batch["phrases"], "\n").flatten(),
                flatten_bytes(batch["counts"])[0].view("<u4"),
            )
        )
    return merge_counts(partials)


def _build_counts_batch(
    lang: pa.Scalar,
    phrases: pa.Array,
    counts: np.ndarray,
    filters: Sequence[np.ndarray],
) -> pa.RecordBatch:
    langs = pa.repeat(lang, len(phrases))
    parsed = _Clauses(Words.of(phrases), langs.dictionary_encode())
    starts = parsed.words.bounds[:-1]
    sizes = parsed.words.counts()
    hashes = np.zeros(len(phrases), np.uint64)
    for n_words, (_, ngram_hashes) in enumerate(parsed.hashes(sizes.max()), 1):
        hashes[sizes == n_words] = ngram_hashes[starts[sizes == n_words]]
    is_candidate = reduce(
        np.logical_or,
        (_bloom_might_contain(cells, hashes) for cells in filters),
        sizes == 0,
    )
    columns = [
        langs,
        phrases,
        sizes.astype(np.int32),
        counts,
        hashes.view(np.int64),
        ~is_candidate,
    ]
    return pa.record_batch(
        columns, ["lang", "phrase", "n_words", "count", "hash", "on_border"]
    )


def _filter_new_border_clauses(
    filters: Sequence[Broadcast], max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the clauses that contain a new border phrase. Every phrase counted in later passes contains one."""
    for clauses in _Clauses.read(batches):
        words = clauses.words
        rows = clauses.words.rows()
        keep_mask = np.zeros(len(clauses.langs), bool)
        for starts, _ in clauses.frontier(
            [bloom.value for bloom in filters], max_words
        ):
            keep_mask[rows[starts]] = True
        texts = words.joined(np.flatnonzero(keep_mask[rows]), words.counts()[keep_mask])
        yield pa.record_batch(
            {
                "lang": clauses.langs.filter(keep_mask).cast(pa.string()),
                "text": texts.cast(pa.string()),
            }
        )
