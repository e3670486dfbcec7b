import random
import subprocess
import sys
from collections import Counter
from itertools import combinations

import pytest
from pyspark import cloudpickle

from recordsync.llm import near_dedup
from recordsync.llm.near_dedup import (
    ChosenPathJoin,
    _make_block_linker,
    _compute_signatures,
)
from recordsync.llm.rare_shingles import branch_on_rare_shingles
from recordsync.sources.storage import stage
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    ascii_lowercase,
    random_words,
    words_of,
)


def shingles(text, shingle_size):
    words = words_of(ascii_lowercase(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_near_dedup(rows, shingle_size):
    shingle_sets = [(row[0], shingles(row[1], shingle_size)) for row in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and shingles_a & shingles_b
            and 100 * len(shingles_a & shingles_b) >= 80 * len(shingles_a | shingles_b)
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return Counter(
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    )


@pytest.mark.parametrize(
    "join", [ChosenPathJoin(), ChosenPathJoin(2, leaf_size=6, block_shingles=1200)]
)
def test_components_match_brute_force(spark, join):
    """Small size limits force oversized nodes to split and the large group to be compared in many blocks."""
    rng = random.Random(8)
    original = random_words(rng, 100)
    shared_prefix = random_words(rng, 40)
    chain = [random_words(rng, 120)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 2))
    outlier = replace_random_words(rng, original, 14)
    texts = [
        replace_random_words(rng, original, rng.randrange(14)) for _ in range(120)
    ] + [outlier, replace_random_words(rng, outlier, 1)]
    texts += [
        *chain,
        *(shared_prefix + random_words(rng, 15) for _ in range(120)),
        *[["Short", "one"], ["short", "ONE"]] * 5,
    ]
    # Add pairs exactly at the Jaccard similarity threshold and pairs just below it.
    for longer in (
        random_words(rng, 99 + join.shingle_words, 10**9) for _ in range(20)
    ):
        texts += [longer, longer[: -rng.choice([20, 21])]]
    texts += [
        long_text := random_words(rng, 60_000),
        replace_random_words(rng, long_text, 200),
        ["word"],
        ["Word"],
        ["é"],
        ["É"],
    ]
    rng.shuffle(texts)
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)] + [
        *EDGE_CASE_ROWS,
        (None, " ".join(original)),
    ]
    assert collect_multiset(
        join.components(documents(spark, rows))
    ) == reference_near_dedup(rows, join.shingle_words)


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    """Any two pages have a Jaccard similarity of about 2/3, and every tenth page has a near duplicate."""
    comparison_counts = []

    def stage_spy(df, label):
        staged_df = stage(df, label)
        comparison_counts[-1] += staged_df.count() if label == "links" else 0
        return staged_df

    monkeypatch.setattr(near_dedup, "stage", stage_spy)
    rng = random.Random(9)
    template = random_words(rng, 80)
    for num_pages in (500, 2000):
        pages = [template + random_words(rng, 20, 300) for _ in range(num_pages)]
        rows = [
            (n, " ".join(words))
            for n, words in enumerate(pages + [[*page, "more"] for page in pages[::10]])
        ]
        comparison_counts.append(0)
        components_df = ChosenPathJoin(2, block_shingles=5000).components(
            documents(spark, rows)
        )
        expected = [*range(num_pages), *range(0, num_pages, 10)]
        assert sorted(collect_tuples(components_df, "doc_id", "component_id")) == list(
            enumerate(expected)
        )
    assert comparison_counts[1] <= 6 * comparison_counts[0]


def test_rare_shingle_branching_assigns_every_similar_pair_to_a_shared_leaf(spark):
    rng = random.Random(10)
    shingle_sets = [
        {
            *rng.sample(range(20), rng.randint(16, 20)),
            *(rng.randrange(20, 400) for _ in range(rng.randrange(9))),
        }
        for _ in range(200)
    ]
    shingle_sets += [
        {*rng.sample(sorted(shingle_set), len(shingle_set) - rng.randrange(6))}
        for shingle_set in shingle_sets
    ] + [{-1}, {-1}]
    # These sets contain all the common shingles, plus just enough unique ones not to match any other set.
    shingle_sets += [
        {*range(20), *range(start, start + 6)} for start in range(1000, 1300, 6)
    ]
    rows = [
        (n, n, len(shingle_set), shingle)
        for n, shingle_set in enumerate(shingle_sets)
        for shingle in shingle_set
    ]
    leaves_df = branch_on_rare_shingles(
        make_df(spark, rows, "set_id long, doc_id long, n long, shingle long"), 80, 5
    )
    nodes_by_doc = [set() for _ in shingle_sets]
    for node, doc_id in collect_tuples(leaves_df, "node", "doc_id"):
        nodes_by_doc[doc_id].add(node)
    pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert similar_pairs and all(
        nodes_by_doc[a] & nodes_by_doc[b] for a, b in similar_pairs
    )
    assert not any(nodes_by_doc[-50:])


def test_keeps_one_full_row_per_duplicate_group(spark):
    text = " ".join(random_words(random.Random(1), 200))
    docs_df = documents(
        spark, [(3, text), (2, f"{text} more"), (4, None), (5, None), (None, text)]
    )
    deduplicated_df = ChosenPathJoin().drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        collect_tuples(deduplicated_df, "doc_id")
    ) == {(2,), (4,), (5,), (None,)}


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathJoin(percent=100).trees
        == 1
        < ChosenPathJoin(recall=0.9).trees
        < ChosenPathJoin().trees
    )
    with pytest.raises(ValueError):
        ChosenPathJoin(recall=1)


def test_sketch_filter_relaxes_with_higher_recall_and_accepts_all_when_disabled():
    thresholds = [
        ChosenPathJoin(recall=recall).most_differing_bits
        for recall in (0.99999, 0.999999)
    ]
    assert (
        thresholds[0]
        < thresholds[1]
        < ChosenPathJoin(use_sketches=False).most_differing_bits
        == ChosenPathJoin().tokens
    )
    assert ChosenPathJoin(percent=100).most_differing_bits == 0


def test_empty_input_returns_no_components(spark):
    assert collect_tuples(ChosenPathJoin().components(documents(spark, []))) == []


def test_task_functions_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['recordsync'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps((_compute_signatures, _make_block_linker(5, 80))),
        check=True,
    )
