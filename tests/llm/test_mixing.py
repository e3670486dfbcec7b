import random
from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from recordsync.llm.mixing import round_robin_weights, mix_sources
from tests.helpers import (
    collect_multiset,
    collect_dicts,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words_of

RNG = random.Random(1)
SOURCES = ["hot"] * 8 + ["Z", "a", "b", "é", None]
ROWS = [(n, "w " * RNG.randrange(80), RNG.choice(SOURCES)) for n in range(600)]
ROWS += [*EDGE_CASE_ROWS, (600, "w " * 20_000, "hot"), (601, "", "no words")]


def reference_allocation(sizes: dict, budget: float, max_epochs: float) -> dict:
    """Allocate the budget by weight, capping targets and redistributing the excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while weights:
        budget_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped = [
            name
            for name in weights
            if budget_per_weight * weights[name] > max_epochs * sizes[name]
        ]
        targets |= {
            name: (
                max_epochs * sizes[name]
                if capped
                else budget_per_weight * weights[name]
            )
            for name in capped or weights
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, ROWS), round_robin_weights(5, 2, 1), 1.5, 2, block_words=32
    )


def test_each_source_contributes_its_target_word_count(mix):
    sizes = Counter()
    for _, text, source in set(ROWS):
        sizes[source] += len(words_of(text))
    targets = reference_allocation(sizes, 1.5 * sum(sizes.values()), 2)
    assert dict(collect_tuples(mix.sources, "source", "target")) == pytest.approx(
        targets
    )

    usage = collect_dicts(mix.usage())
    words_by_source = Counter()
    for row in usage:
        words_by_source[row["source_no"]] += row["taken"]
        assert row["taken"] <= 2 * row["size"]
    assert len(usage) == len(set(ROWS))
    assert all(
        0 <= target - words_by_source[source] < 1
        for source, target in collect_tuples(mix.sources, "source_no", "target")
    )


def test_blocks_are_full_and_schedule_prefixes_match_target_proportions(mix):
    blocks = defaultdict(list)
    for slot, source, offset, n_words in sorted(
        collect_tuples(mix.schedule, "slot", "source_no", "block_offset", "n_words")
    ):
        assert offset == sum(blocks[slot, source])
        blocks[slot, source].append(n_words)
    source_order = [source for _, source in blocks]
    assert len({slot for slot, _ in blocks}) == len(blocks)
    assert sum(sum(word_counts) != 32 for word_counts in blocks.values()) <= len(
        set(source_order)
    )
    for end in range(1, len(source_order), 37):
        assert all(
            abs(source_order[:end].count(s) - n * end / len(source_order)) < 5
            for s, n in Counter(source_order).items()
        )


def test_schedule_matches_van_der_corput_interleaving_of_shuffled_sources(mix):
    targets = {
        source: int(target)
        for source, target in sorted(collect_tuples(mix.sources, "source_no", "target"))
    }
    streams = defaultdict(list)
    for epoch in range(2):
        sort_key = shiftrightunsigned(
            xxhash64(lit(0), lit(epoch), "key", "fingerprint"), 1
        )
        keyed_df = mix.documents.withColumn("draw", sort_key)
        for _, source, size, *doc_key in sorted(
            collect_tuples(keyed_df, "draw", "source_no", "size", "key", "fingerprint")
        ):
            streams[source] += [(*doc_key, epoch)] * size

    block_sources = [
        source for source, target in targets.items() for _ in range(0, target, 32)
    ]
    iterators = {
        source: iter(streams[source][:target]) for source, target in targets.items()
    }
    num_bits = len(block_sources).bit_length()
    words_by_segment = Counter()
    words_by_doc = Counter()
    for slot in range(2**num_bits):
        if (block_index := int(f"{slot:0{num_bits}b}"[::-1], 2)) < len(block_sources):
            for key, fingerprint, epoch in islice(
                iterators[block_sources[block_index]], 32
            ):
                words_by_segment[slot, key, fingerprint, epoch] += 1
                words_by_doc[key, fingerprint] += 1

    actual = collect_tuples(
        mix.schedule, "slot", "key", "fingerprint", "epoch", "n_words"
    )
    assert sorted(actual) == sorted(
        (*segment, n_words) for segment, n_words in words_by_segment.items()
    )
    assert all(
        row["taken"] == words_by_doc[row["key"], row["fingerprint"]]
        for row in collect_dicts(mix.usage())
    )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, mix, setting, nothing_is_small
):
    with setting("spark.sql.shuffle.partitions", "3"):
        repartitioned_mix = mix_sources(
            documents(spark, ROWS[::-1], 5),
            round_robin_weights(5, 2, 1),
            1.5,
            2,
            block_words=32,
        )
        assert collect_multiset(repartitioned_mix.schedule) == collect_multiset(
            mix.schedule
        )
    assert not any(
        keyword in get_physical_plan(repartitioned_mix.usage())
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_apply_repeats_or_drops_full_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b", "twice"),
            (None, "c d", "twice"),
            (3, "e f g h", "never"),
            (4, None, "twice"),
        ],
    )
    mixed_df = mix_sources(docs_df, when(col("source") == "twice", 1), 1, 2).apply(
        docs_df
    )
    assert mixed_df.columns == docs_df.columns and collect_multiset(
        mixed_df, "doc_id"
    ) == {(1,): 2, (None,): 2}


def test_duplicate_rows_do_not_exceed_target(spark):
    docs_df = documents(spark, [(1, "a b c d")] * 10)
    assert collect_tuples(mix_sources(docs_df, lit(1)).apply(docs_df), "doc_id") == [
        (1,)
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_tuples(
            mix_sources(documents(spark, []), round_robin_weights(1)).usage()
        )
        == []
    )
