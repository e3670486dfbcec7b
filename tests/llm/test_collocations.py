import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from recordsync.llm.collocations import _score_candidates, find_collocations
from recordsync.llm.phrase_counts import ToivonenMiner
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ascii_lowercase


def make_multilingual_df(spark, rows):
    return documents(spark, rows).withColumns(
        {"lang": col("source"), "phrase": lit(0), "count": lit("x")}
    )


def count_ngrams(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for clause in re.split("[.,;:!?\x0a-\x0d]", ascii_lowercase(text)):
            words = tuple(re.findall("[^ \t]+", clause))
            spans = (
                (start, start + size)
                for start in range(len(words))
                for size in range(max_words + 1)
            )
            phrases = (words[start:end] for start, end in spans if end <= len(words))
            counts["und" if lang is None else lang].update(phrases)
    return counts


def reference_collocations(rows, min_count, top_k, subsumption_percent=100):
    for lang, counts in count_ngrams(rows, 5).items():
        candidates, scored = [
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        ], []
        subsumed = {
            longer[start:end]
            for longer in candidates
            for start in range(len(longer))
            for end in range(start + 1, len(longer) + (start > 0))
            if 100 * counts[longer] >= subsumption_percent * counts[longer[start:end]]
        }
        for phrase in set(candidates) - subsumed:
            splits = (
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            score, _, *part_counts = min(
                (1000 * counts[phrase] * counts[()] // (head * rest), k, head, rest)
                for k, head, rest in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], *part_counts, counts[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


def corpus():
    rng = random.Random(1)
    fragments = [
        *"abcdeA",
        "É",
        "é",
        "😀",
        "￮",
        "new York",
        "once upon a time there was",
        "x\xa0y",
        "la la la",
        "\t",
    ]
    fragments += [".", "?", "\n", "\x0b", "a,b"]
    langs = ["en", "en", "en", "de", "und", None, ""]
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randrange(40))), rng.choice(langs))
        for n in range(500)
    ]
    return [*rows, *EDGE_CASE_ROWS, *[(500, "Only in copies of one text", "fr")] * 6]


@pytest.mark.parametrize(
    "sampling",
    [
        {"sample_fraction": 0.4},
        {"sample_fraction": 0.0},
        {"sample_fraction": 0.4, "filter_bytes": 64},
    ],
    ids=["usual", "empty sample", "overfull filter"],
)
def test_counts_are_exact_regardless_of_sampling(spark, sampling):
    texts_df = make_df(
        spark,
        [(lang or "", text or "") for _, text, lang in corpus()],
        "lang string, text string",
    )
    counts = count_ngrams([(None, text, lang or "") for _, text, lang in corpus()], 5)
    expected = [
        (lang, " ".join(phrase), len(phrase), count)
        for lang, lang_counts in counts.items()
        for phrase, count in lang_counts.items()
        if count >= 6 or not phrase
    ]
    assert collect_multiset(
        ToivonenMiner(6, **sampling).frequent_phrases(texts_df.repartition(3))
    ) == Counter(expected)


def test_only_frequent_negative_border_phrases_trigger_extra_passes(spark):
    texts_df = make_df(
        spark,
        [("en", "one two three")] * 4 + [("en", "two one")],
        "lang string, text string",
    )

    def collect_phrases_by_pass(fraction):
        passes = ToivonenMiner(4, sample_fraction=fraction).passes(texts_df)
        return [
            sorted(collect_tuples(pass_df.where("n_words > 0"), "phrase", "on_border"))
            for pass_df in passes
        ]

    phrases_by_length = [
        ["one", "three", "two"],
        ["one two", "two three"],
        ["one two three"],
        [],
    ]
    assert collect_phrases_by_pass(1.0) == [
        sorted((phrase, False) for phrases in phrases_by_length for phrase in phrases)
    ]
    assert collect_phrases_by_pass(0.0) == [
        [(phrase, True) for phrase in phrases] for phrases in phrases_by_length
    ]


@pytest.mark.parametrize(("top", "percent"), [(10_000, 100), (7, 60)])
def test_ranking_matches_brute_force(spark, nothing_is_small, top, percent):
    result_df = find_collocations(
        make_multilingual_df(spark, corpus()),
        ToivonenMiner(6, sample_fraction=0.5),
        top,
        percent,
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        reference_collocations(corpus(), 6, top, percent)
    )


def test_very_long_texts_are_not_truncated(spark):
    rows = [(1, "again and again. " * 300_000, "en"), (2, "no end " * 400_000, "de")]
    result_df = find_collocations(
        make_multilingual_df(spark, rows), ToivonenMiner(sample_fraction=1.0)
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        reference_collocations(rows, 100, 2000)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 3 * 10**13 + 1
    head_count = 10**14 + 7
    rest_count = 7 * 10**13 + 3
    total_words = 9 * 10**17 + 11
    candidates_df = make_df(
        spark,
        [("en", "of the", 2, phrase_count)],
        "lang string, phrase string, n_words int, a long",
    )
    count_rows = [
        ("en", "of", head_count),
        ("en", "the", rest_count),
        ("en", "", total_words),
    ]
    counts_df = make_df(spark, count_rows, "lang string, phrase string, count long")
    assert collect_tuples(_score_candidates(candidates_df, counts_df)) == [
        (
            "en",
            "of the",
            phrase_count,
            head_count,
            rest_count,
            total_words,
            1000 * phrase_count * total_words // (head_count * rest_count),
        )
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_empty_or_blank_input_returns_no_phrases(spark, rows):
    result_df = find_collocations(make_multilingual_df(spark, rows))
    assert collect_tuples(result_df) == [] and {
        dtype for _, dtype in result_df.drop("lang", "phrase").dtypes
    } == {"bigint"}
