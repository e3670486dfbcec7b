import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recordsync.llm.repetition import evaluate_repetition, find_longest_repeats
from recordsync.llm.words import Words
from tests.helpers import collect_multiset, collect_dicts, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, words_of


@settings(deadline=None)
@given(st.lists(st.text("ab \n", max_size=60), min_size=1, max_size=5))
def test_longest_repeats_match_brute_force(texts):
    expected = []
    for words in map(words_of, texts):
        ngram_counts = Counter(
            tuple(words[a:b])
            for a in range(len(words))
            for b in range(a + 1, len(words) + 1)
        )
        expected += [
            sum(
                ngram_counts[tuple(words[a:b])] > 1
                for b in range(a + 1, len(words) + 1)
            )
            for a in range(len(words))
        ]
    assert find_longest_repeats(Words.of(pa.array(texts))).tolist() == expected


def reference_counts(doc_id, text, *_):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_repetition_counts_match_reference(spark):
    rng = random.Random(9)
    fragments = ["a ", "b ", "é😀 ", "#<", "\n", "\r\n", " ", "x y ", "c ", "d "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, "ha " * 200_000),
        (301, " ".join(random_words(rng, 500_000, 90))),
    ]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert collect_multiset(
        evaluate_repetition(documents(spark, rows)), *columns
    ) == Counter(reference_counts(*row) for row in rows)


def test_enforces_each_threshold_and_keeps_clean_text(spark):
    unique_words = [f"w{n:04d}" for n in range(3000)]
    texts = [
        unique_words[:100],
        unique_words[:49],
        unique_words[:30] * 2,
        unique_words[:80] + unique_words[:20],
    ]
    texts += [unique_words + unique_words[:201], unique_words[:90] + unique_words[:9]]
    rows = collect_dicts(
        evaluate_repetition(documents(spark, enumerate(map(" ".join, texts)))).orderBy(
            "doc_id"
        )
    )
    reasons = [
        None,
        "too short",
        "repeated windows",
        "covered fraction",
        "longest repeat",
        None,
    ]
    assert [(row["reason"], row["kept"]) for row in rows] == [
        (reason, reason is None) for reason in reasons
    ]
    assert (rows[3]["covered_fraction"], rows[3]["longest_repeat"]) == (0.4, 20)
    assert rows[3]["repeats"] == [{"start": 0, "end": 20}, {"start": 80, "end": 100}]


def test_empty_input_produces_no_rows(spark):
    assert collect_tuples(evaluate_repetition(documents(spark, []))) == []
