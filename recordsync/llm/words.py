"""Whole columns of text as arrays of word numbers and hashes, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays take some fifty times the text they describe.
CHUNK_BYTES = 2 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about so many bytes of ``text``. No row is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_of_row = sizes_to_bounds(sizes)[:-1] // chunk_bytes
        starts = np.flatnonzero(mark_run_starts(chunk_of_row)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """True at the first row and wherever a column differs from the row before."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with so many members each, all in one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True at every position that lies in one of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of whole numbers; 0 for an empty run."""
    return np.diff(sizes_to_bounds(values)[bounds])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map under which near values end up unrelated."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


def hash_ngrams(hashes: np.ndarray, steps: Iterable[int]) -> np.ndarray:
    """For every position, one hash of the words that lie so many steps after it.

    A gram that runs past the end of its text is meaningless; see :meth:`Words.remaining`.
    """
    grams = np.zeros(len(hashes), np.uint64)
    for step in steps:
        grams[: max(len(hashes) - step, 0)] += hashes[step:]
        grams *= ODD_MULTIPLIER
    return splitmix64_mix(grams)


@dataclass(frozen=True)
class Words:
    """The words of several texts in one array; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        parts = pc.ascii_split_whitespace(
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        )
        encoded = parts.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        # White space at either end of a text leaves an empty part.
        is_word = ids != pc.index(encoded.dictionary, "").as_py()
        bounds = sizes_to_bounds(is_word)[
            sizes_to_bounds(pc.list_value_length(parts).to_numpy())
        ]
        return cls(ids[is_word], encoded.dictionary, bounds)

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """For every word, the number of words from it to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.ids))

    def hashes(self) -> np.ndarray:
        """For every word, 64 bits that are the same in every task."""
        return hash_strings(self.vocabulary)[self.ids]

    def joined(self, positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Texts of so many of the words at these positions each, with one space between words."""
        words = self.vocabulary.take(self.ids[positions])
        return pc.binary_join(
            pa.ListArray.from_arrays(sizes_to_bounds(sizes), words),
            pa.scalar(" ", words.type),
        )

    def spans(self, marked: np.ndarray) -> pa.Array:
        """For every text, the ``start`` and exclusive ``end`` of its runs of marked words."""
        rows = self.rows()
        edges = np.append(np.flatnonzero(mark_run_starts(marked, rows)), len(marked))
        is_marked = marked[edges[:-1]]
        starts = edges[:-1][is_marked]
        ends = edges[1:][is_marked]
        first_word = self.bounds[rows[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - first_word, ends - first_word], ["start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.bounds), spans)
