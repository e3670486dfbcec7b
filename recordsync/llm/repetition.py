"""Quality filters that reject repetitive texts, using suffix arrays to measure repetition.

A run of suffixes with a shared prefix, an interval of the longest-common-prefix (LCP) array, is a
passage that occurs several times. The deepest interval containing a suffix is the longest repeat
that starts there, and a repeat is maximal if no earlier repeat contains it. The filters limit
the fraction of a text covered by maximal repeats, and the length of the longest one.

Each text is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    regexp_count,
    size,
    split,
    when,
)

from recordsync.llm.corpus import WORD_PATTERN, select_texts
from recordsync.llm.suffixes import SuffixArray
from recordsync.llm.words import Words, covered, sum_runs, iter_text_chunks

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_METRICS_SCHEMA = """
    doc_id long, n_symbols long, n_dup_lines long, n_words long, word_chars long, n_repeat_words long,
    covered_chars long, longest_repeat long, repeats array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds that a text must satisfy to pass the repetition filters."""

    min_words: int = 50
    # Maximum percentage of words that belong to a repeated trigram.
    max_repeat_percent: int = 50
    # Shorter repeats are common expressions, and do not count towards the covered fraction.
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics for each text, and flag those that pass all limits as ``kept``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines that contain a word and duplicate an earlier line) and ``n_repeat_words``; ``base_failed`` flags
    a violation of either of the first two limits. ``repeats`` are the word spans covered by maximal repeats,
    including first occurrences, ``covered_fraction`` is their fraction of ``word_chars``, and
    ``longest_repeat`` is measured in words. ``reason`` names the first limit that a text violates.

    Returns one row per input row, regardless of id. A null or empty text has all-zero counts and
    is rejected as too short. An empty input produces an empty result.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    texts_with_counts = select_texts(docs).select(
        "*",
        regexp_count("text", lit(_SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        (size(lines) - size(array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
    )
    too_short = col("n_words") < limits.min_words
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    reason = (
        when(too_short, "too short")
        .when(too_repetitive, "repeated windows")
        .when(col("covered_fraction") > limits.max_covered_fraction, "covered fraction")
        .when(col("longest_repeat") > limits.max_longest_repeat, "longest repeat")
    )
    return (
        texts_with_counts.mapInArrow(
            partial(_compute_metrics, limits.min_repeat_words), _METRICS_SCHEMA
        )
        .withColumn("covered_fraction", expr("covered_chars / greatest(word_chars, 1)"))
        .withColumns(
            {
                "base_failed": too_short | too_repetitive,
                "kept": reason.isNull(),
                "reason": reason,
            }
        )
        .drop("covered_chars")
    )


def find_longest_repeats(words: Words) -> np.ndarray:
    """For each word, return the length of the longest passage starting there that is repeated within the same text."""
    rows = words.rows()
    text_indices = np.arange(len(words.bounds) - 1)
    alphabet_size = len(words.vocabulary) + 1
    # Give each text a disjoint symbol range and an end sentinel, so all texts can share one suffix array.
    positions = np.arange(len(rows)) + rows
    symbols = np.empty(len(rows) + len(text_indices), np.int64)
    symbols[positions] = rows * alphabet_size + words.ids + 1
    symbols[words.bounds[1:] + text_indices] = text_indices * alphabet_size
    suffixes = SuffixArray.of(symbols)
    lcp = np.pad(suffixes.common_prefixes(), 1)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes.order] = np.maximum(lcp[:-1], lcp[1:])
    return lengths[positions]


def _compute_metrics(
    min_repeat_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        lengths, rows = find_longest_repeats(words), words.rows()
        # Keep only maximal repeats: a repeat one word shorter than the previous one is just its suffix.
        starts = np.flatnonzero((lengths > 0) & (lengths >= np.append(0, lengths[:-1])))

        def build_repeat_mask(min_length: int) -> np.ndarray:
            repeat_starts = starts[lengths[starts] >= min_length]
            return covered(
                len(lengths), repeat_starts, repeat_starts + lengths[repeat_starts]
            )

        in_repeat = build_repeat_mask(min_repeat_words)
        char_counts = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        longest = np.zeros(len(chunk), np.int64)
        np.maximum.at(longest, rows[starts], lengths[starts])
        metrics = {
            "n_words": words.counts(),
            "word_chars": sum_runs(char_counts, words.bounds),
            "n_repeat_words": sum_runs(build_repeat_mask(_WINDOW_WORDS), words.bounds),
            "covered_chars": sum_runs(char_counts * in_repeat, words.bounds),
            "longest_repeat": longest,
            "repeats": words.spans(in_repeat),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", "n_symbols", "n_dup_lines")}
            | metrics
        )
