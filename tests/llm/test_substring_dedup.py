import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordsync.llm import substring_dedup
from recordsync.llm.fm_index import FmIndex
from recordsync.llm.substring_dedup import remove_repeated_passages
from tests.helpers import collect_multiset, collect_dicts, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_words,
    words_of,
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 5), min_size=1, max_size=30), min_size=1, max_size=6
    ),
    st.integers(1, 2),
)
def test_matching_statistics_match_brute_force(passages, min_occurrences):
    stream = [symbol for passage in passages for symbol in (*passage, 0)]
    ngram_counts = Counter(
        tuple(p[a:b])
        for p in passages
        for a in range(len(p))
        for b in range(a + 1, len(p) + 1)
    )
    expected = [
        max(
            n
            for n in range(min(end + 1, 8) + 1)
            if not n
            or ngram_counts[tuple(stream[end + 1 - n : end + 1])] >= min_occurrences
        )
        for end in range(len(stream))
    ]
    symbols = np.array(stream)
    assert (
        FmIndex(symbols)
        .matching_statistics(symbols, np.arange(len(stream)), 8, min_occurrences)[0]
        .tolist()
        == expected
    )


def reference_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduped_text,
        )
    return Counter(results[row[:2]] for row in rows)


@pytest.mark.parametrize("window", [3, 20])
def test_substring_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    boilerplate = random_words(rng, 45)
    phrase = random_words(rng, 12)
    original = random_words(rng, 300)
    texts = [random_words(rng, rng.randrange(60), 2) for _ in range(80)]
    texts += [
        random_words(rng, 9) + boilerplate[n % 4 :] + random_words(rng, n % 7)
        for n in range(200)
    ]
    texts += [
        random_words(rng, 15, 3) + phrase + random_words(rng, 15, 3) for _ in range(200)
    ]
    texts += [replace_random_words(rng, original, n) for n in range(12)] + [
        ["ha"] * 5000,
        random_words(rng, 70_000) * 2,
    ]
    rng.shuffle(texts)
    rows = [(n, rng.choice([" ", "\n\t"]).join(words)) for n, words in enumerate(texts)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[7],
        (None, " ".join(original)),
        (rows[9][0], " ".join(random_words(rng, 40, 10**9) * 2)),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows, 5), window, shard_words=20_000
    )
    assert collect_multiset(
        deduped_df, "doc_id", "n_words", "n_removed", "text"
    ) == reference_substring_dedup(rows, window)


def test_exact_duplicates_are_removed_only_on_fm_index_match(spark, monkeypatch):
    class NoMatchIndex(FmIndex):
        def matching_statistics(self, stream, ends, limit, occurrences=1):
            return np.zeros_like(ends), np.zeros_like(ends)

    rng = random.Random(3)
    rare_text, common_text = (" ".join(random_words(rng, 50)) for _ in range(2))
    docs_df = documents(spark, enumerate([rare_text] * 3 + [common_text] * 200))
    assert collect_multiset(remove_repeated_passages(docs_df), "n_removed") == {
        (0,): 2,
        (50,): 201,
    }
    monkeypatch.setattr(substring_dedup, "FmIndex", NoMatchIndex)
    assert collect_multiset(remove_repeated_passages(docs_df), "n_removed") == {
        (0,): 203
    }


def test_deduplicates_passages_across_rows_with_null_ids(spark):
    passage = " ".join(random_words(random.Random(4), 30))
    docs_df = documents(
        spark, [(None, f"before{n} {passage} after{n}") for n in range(100)]
    )
    assert collect_multiset(remove_repeated_passages(docs_df), "n_removed") == {
        (0,): 1,
        (30,): 99,
    }


def test_removed_spans_are_reported(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(2, "x a b c y a b z"), (1, "a b c")]), 2
    )
    rows = sorted(collect_dicts(deduped_df), key=lambda row: row["doc_id"])
    assert [row["removed"] for row in rows] == [
        [],
        [{"start": 1, "end": 4}, {"start": 5, "end": 7}],
    ]


def test_empty_input_produces_no_rows(spark):
    assert collect_tuples(remove_repeated_passages(documents(spark, []))) == []
