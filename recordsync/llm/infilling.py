"""Transform documents for fill-in-the-middle (FIM) training: split each in three and move the middle to the end.

Split points fall between *units*, where a unit is a run of ASCII letters or any other single character.
To locate the k-th unit, texts go through content-defined chunking with a rolling hash. Boundaries depend
only on the bytes just before them, so a passage shared by several documents yields the same chunks
regardless of its position. Each task caches chunk summaries, keyed by the chunk's bytes. Prefix sums over
the summaries give a text's unit count and the two chunks containing its split points, and only those
two are rescanned. Python returns only the counts; Spark slices and concatenates the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from recordsync.llm.corpus import select_texts
from recordsync.llm.memo import MemoCache, flatten_bytes, is_letter, unflatten_bytes
from recordsync.llm.words import (
    sizes_to_bounds,
    ranges,
    splitmix64_mix,
    sum_runs,
    iter_text_chunks,
)

_HASH_WINDOW_BYTES = 16
_TARGET_CHUNK_BYTES = 256
_MAX_CHUNK_BYTES = 4096
_MEMO_BYTES = 32 << 20
# Gear hash lookup table: one fixed pseudo-random number per byte value.
_GEAR_TABLE = splitmix64_mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of documents, using the ``spm`` format for ``suffix_first_percent`` of those.

    With the default sentinel tokens, ``psm`` is ``<P>``prefix``<S>``suffix``<M>``middle, ``spm`` is
    ``<S>``suffix``<P>``prefix``<M>``middle, and ``plain`` is the unchanged text. Sampling is deterministic,
    based on the SHA-256 of ``seed`` and the id, so change the seed to generate examples for another epoch.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        sentinels = self._marks()
        has_nested_sentinel = any(
            inner in outer for inner, outer in permutations(sentinels, 2)
        )
        suffixes = (
            sentinel[start:]
            for sentinel in sentinels
            for start in range(1, len(sentinel))
        )
        if has_nested_sentinel or any(
            sentinel.startswith(suffix)
            for suffix, sentinel in product(suffixes, sentinels)
        ):
            raise ValueError(
                f"The marks {sentinels} can overlap, so texts could not be restored"
            )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` per row.

        Texts that are null, empty or contain a sentinel stay ``plain``, and plain rows have null for both
        lengths. Rows with the same id, including null, share their random values, so duplicate rows produce
        duplicate results. Other columns are ignored, and empty input produces no rows. No shuffle is needed.
        Each text is processed whole, using about 20 times its size in memory.
        """
        digest = sha2(
            concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string")), 256
        )
        random_values = [
            conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint")
            for i in range(4)
        ]
        text = col("text")
        is_plain = (text == "") | (random_values[2] % 100 >= self.percent)
        for sentinel in self._marks():
            is_plain |= text.contains(sentinel)
        form = (
            when(is_plain, "plain")
            .when(random_values[3] % 100 < self.suffix_first_percent, "spm")
            .otherwise("psm")
        )
        split_points_udf = arrow_udf(
            _find_batch_split_points,
            ", ".join(f"{name} long" for name in _SPLIT_FIELDS),
        )
        docs_with_splits = (
            select_texts(docs)
            .withColumn("digest", digest)
            .select(
                "doc_id",
                text,
                form.alias("form"),
                split_points_udf(text, random_values[0], random_values[1]).alias(
                    "cuts"
                ),
            )
        )

        prefix_chars = col("cuts.prefix_chars")
        middle_chars = col("cuts.middle_chars")
        prefix = lit(self.prefix_mark), substr(text, lit(1), prefix_chars)
        middle = lit(self.middle_mark), substr(text, prefix_chars + 1, middle_chars)
        suffix = lit(self.suffix_mark), substr(text, prefix_chars + middle_chars + 1)
        output = _select_by_format(
            text,
            psm=concat(*prefix, *suffix, *middle),
            spm=concat(*suffix, *prefix, *middle),
        )
        is_fim = col("form") != "plain"
        return docs_with_splits.select(
            "doc_id",
            "cuts.n",
            "form",
            when(is_fim, prefix_chars).alias("prefix_chars"),
            when(is_fim, middle_chars).alias("middle_chars"),
            output.alias("output"),
        )

    def restored(self) -> Column:
        """Reconstruct the original text from only the ``output`` and ``form`` columns."""
        output = col("output")
        context = substring_index(output, self.middle_mark, 1)
        middle = substring_index(output, self.middle_mark, -1)

        def split_context(
            first_sentinel: str, second_sentinel: str
        ) -> tuple[Column, Column]:
            first_part = substr(
                substring_index(context, second_sentinel, 1),
                lit(len(first_sentinel) + 1),
            )
            return first_part, substring_index(context, second_sentinel, -1)

        psm_prefix, psm_suffix = split_context(self.prefix_mark, self.suffix_mark)
        spm_suffix, spm_prefix = split_context(self.suffix_mark, self.prefix_mark)
        return _select_by_format(
            output,
            psm=concat(psm_prefix, middle, psm_suffix),
            spm=concat(spm_prefix, middle, spm_suffix),
        )

    def _marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def _select_by_format(plain: Column, psm: Column, spm: Column) -> Column:
    return (
        when(col("form") == "psm", psm).when(col("form") == "spm", spm).otherwise(plain)
    )


def find_chunk_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the start offset of each chunk, followed by the end offset of the last.

    Chunks are never empty and never split a character or span two texts. A chunk ends where the Gear
    hash of the last 16 bytes is below a threshold, unless the previous such offset is less than 16 bytes
    back. Long spans without a boundary are split at fixed intervals.
    """
    hashes, width = _GEAR_TABLE[data], 1
    while width < _HASH_WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    candidates = np.flatnonzero(hashes[:-1] < 2**16 // _TARGET_CHUNK_BYTES) + 1
    candidates = candidates[
        candidates - text_bounds[np.searchsorted(text_bounds, candidates, "right") - 1]
        >= _HASH_WINDOW_BYTES
    ]
    span_bounds = np.union1d(
        text_bounds, candidates[np.diff(candidates, prepend=0) >= _HASH_WINDOW_BYTES]
    )

    chunk_counts = (np.diff(span_bounds) - 1) // _MAX_CHUNK_BYTES + 1
    starts = (
        np.repeat(span_bounds[:-1], chunk_counts)
        + ranges(np.zeros_like(chunk_counts), chunk_counts) * _MAX_CHUNK_BYTES
    )
    for _ in range(3):
        starts -= ~_is_char_start(data[starts]) & (starts > 0)
    return np.union1d(text_bounds, starts)


def summarise(chunks: pa.Array) -> pa.Array:
    """Summarize each chunk independently of its neighbors.

    ``units`` and ``chars`` are counts; ``opens`` and ``closes`` flag whether it starts and ends with a letter.
    """
    data, bounds = flatten_bytes(chunks)
    fields = {
        "units": sum_runs(_is_unit_start(data, bounds), bounds),
        "chars": sum_runs(_is_char_start(data), bounds),
        "opens": is_letter(data[bounds[:-1]]),
        "closes": is_letter(data[bounds[1:] - 1]),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def find_split_points(
    texts: pa.Array, random_values: np.ndarray, summary_cache: MemoCache
) -> list[np.ndarray]:
    """Return each text's unit count and prefix and middle lengths in characters, given two rows of random values."""
    data, text_bounds = flatten_bytes(texts)
    chunk_bounds = find_chunk_boundaries(data, text_bounds)
    chunks = unflatten_bytes(data, chunk_bounds)
    first_chunks = np.searchsorted(chunk_bounds, text_bounds)
    units, chars, starts_with_letter, ends_with_letter = (
        field.to_numpy(zero_copy_only=False)
        for field in summary_cache(chunks).flatten()
    )

    # Avoid double-counting a run of letters that continues from the previous chunk.
    continues_unit = np.zeros(len(chunk_bounds), np.int64)
    continues_unit[1:-1] = ends_with_letter[:-1] & starts_with_letter[1:]
    continues_unit[first_chunks] = 0
    unit_offsets = sizes_to_bounds(units - continues_unit[:-1])
    char_offsets = sizes_to_bounds(chars)
    num_units = np.diff(unit_offsets[first_chunks])

    def to_char_offsets(split_points: np.ndarray) -> np.ndarray:
        split_offsets = char_offsets[first_chunks[1:]]
        is_before_end = split_points < num_units
        next_unit = (unit_offsets[first_chunks[:-1]] + split_points)[is_before_end]
        chunk_indices = np.searchsorted(unit_offsets, next_unit, "right") - 1
        unit_in_chunk = (
            next_unit - unit_offsets[chunk_indices] + continues_unit[chunk_indices]
        )
        split_offsets[is_before_end] = char_offsets[
            chunk_indices
        ] + _count_chars_before_unit(chunks.take(chunk_indices), unit_in_chunk)
        return split_offsets - char_offsets[first_chunks[:-1]]

    prefix_end, middle_end = map(
        to_char_offsets, np.sort(random_values % (num_units + 1), axis=0)
    )
    return [num_units, prefix_end, middle_end - prefix_end]


def _find_batch_split_points(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    summary_cache = MemoCache(summarise, _MEMO_BYTES)
    for rows in iter_text_chunks(
        pa.record_batch(list(batch), ["text", "first", "second"]) for batch in batches
    ):
        random_values = np.array([rows["first"].to_numpy(), rows["second"].to_numpy()])
        yield pa.StructArray.from_arrays(
            find_split_points(rows["text"], random_values, summary_cache), _SPLIT_FIELDS
        )


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _is_unit_start(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    letter_mask = is_letter(data)
    follows_letter = np.roll(letter_mask, 1)
    follows_letter[bounds[:-1]] = False
    return _is_char_start(data) & ~(letter_mask & follows_letter)


def _count_chars_before_unit(chunks: pa.Array, unit_indices: np.ndarray) -> np.ndarray:
    data, bounds = flatten_bytes(chunks)
    unit_starts = np.flatnonzero(_is_unit_start(data, bounds))
    char_offsets = sizes_to_bounds(_is_char_start(data))
    return (
        char_offsets[
            unit_starts[np.searchsorted(unit_starts, bounds[:-1]) + unit_indices]
        ]
        - char_offsets[bounds[:-1]]
    )
