import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from recordsync.llm import queries
from recordsync.llm.pieces import Lattice
from recordsync.llm.segmentation import (
    decode_pieces,
    sample_lattice,
    sample_segmentations,
)
from recordsync.llm.words import splitmix64_mix
from tests.helpers import collect_multiset, collect_dicts, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents

ALPHA = 0.15


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_production_vocabulary()


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_MODEL_FILE)
    )


def enumerate_segmentations(vocabulary, model, text):
    """Map every possible segmentation of the text to its probability."""

    def segment(suffix):
        pieces = [
            (model.piece_to_id(suffix[:end]), end) for end in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece, *tail)
                for piece, end in pieces
                if piece
                for tail in segment(suffix[end:])
            ]
            if suffix
            else [()]
        )

    segmentations = segment(f" {text}".replace(" ", "▁"))
    weights = {
        ids: math.exp(ALPHA * vocabulary.scores[list(ids)].sum())
        for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def collect_samples(vocabulary, text, n_rows, n_samples):
    """Return each row key's samples in order, as (IDs, log-probability, perturbed score, log-inclusion) tuples."""
    lattice = Lattice(vocabulary, vocabulary.trie(), pa.array([text] * n_rows), ALPHA)
    samples_by_row = defaultdict(list)
    for columns in sample_lattice(
        lattice, splitmix64_mix(np.arange(n_rows, dtype=np.uint64)), n_samples
    ):
        scores = (
            columns[name]
            for name in ("log_probability", "perturbed_score", "log_inclusion")
        )
        for row, ids, *values in zip(
            columns["row"], columns["piece_ids"].to_pylist(), *scores
        ):
            samples_by_row[row].append((tuple(ids), *values))
    return list(samples_by_row.values())


def test_oversized_sample_returns_each_segmentation_once(vocabulary, model):
    expected = enumerate_segmentations(vocabulary, model, "the in, a")
    for samples in collect_samples(vocabulary, "the in, a", 3, len(expected) + 5):
        assert len(samples) == len(expected)
        assert {
            ids: math.exp(log_probability) for ids, log_probability, _, _ in samples
        } == pytest.approx(expected)
        scores = [score for _, _, score, _ in samples]
        assert scores == sorted(scores, reverse=True) and all(
            abs(sample[3]) < 1e-9 for sample in samples
        )


def test_distribution_matches_sampling_without_replacement(vocabulary, model):
    probs = enumerate_segmentations(vocabulary, model, "in a")
    n_rows = 20_000
    draws = collect_samples(vocabulary, "in a", n_rows, 3)
    pair_counts = Counter((samples[0][0], samples[1][0]) for samples in draws)
    for first, second in ((a, b) for a in probs for b in probs if a != b):
        expected = n_rows * probs[first] * probs[second] / (1 - probs[first])
        assert abs(pair_counts[first, second] - expected) < 5 * math.sqrt(expected) + 2
    # Weighting by inverse inclusion probability gives an unbiased estimate of any expectation.
    estimate = (
        sum(
            len(ids) * math.exp(log_p - log_q)
            for samples in draws
            for ids, log_p, _, log_q in samples
        )
        / n_rows
    )
    assert estimate == pytest.approx(
        sum(len(ids) * p for ids, p in probs.items()), rel=0.03
    )


def test_edge_case_and_long_texts_round_trip_and_match_sentencepiece(
    spark, vocabulary, model
):
    rows = [*EDGE_CASE_ROWS, (1, "  two  spaces \n<s> 𠜎 "), (2, "a" * 30_000)]
    rows += [(3, "some more words, " * 150_000), (4, "7")]
    encoded_df = sample_segmentations(documents(spark, rows), vocabulary, samples=3)
    decoded_rows = collect_dicts(
        encoded_df.withColumn(
            "text", decode_pieces(spark, vocabulary, col("piece_ids"))
        )
    )
    assert all(
        row["round_trip"] and model.decode(row["piece_ids"]) == row["text"]
        for row in decoded_rows
    )
    first_samples = Counter(
        (row["doc_id"], row["text"]) for row in decoded_rows if row["sample"] == 0
    )
    assert first_samples == Counter((doc_id, text or "") for doc_id, text, *_ in rows)
    distinct_counts = Counter(
        doc_id
        for doc_id, *_ in {(row["doc_id"], *row["piece_ids"]) for row in decoded_rows}
    )
    assert [distinct_counts[doc_id] for doc_id in (-5, -4, 1, 2, 3, 4, 2**40)] == [
        1,
        1,
        3,
        3,
        3,
        1,
        3,
    ]


def test_samples_are_deterministic_per_row_key(spark, vocabulary):
    def collect_encodings(rows, n_partitions):
        encoded_df = sample_segmentations(
            documents(spark, rows, n_partitions), vocabulary, alpha=ALPHA
        )
        return collect_multiset(
            encoded_df.select("doc_id", "sample", col("piece_ids").cast("string"))
        )

    rows = [(n, "interesting international representations") for n in range(40)]
    baseline = collect_encodings(rows, 1)
    assert (
        collect_encodings(rows[::-3], 4) <= baseline
        and len({ids for _, _, ids in baseline}) > 60
    )


def test_empty_input_produces_no_encodings(spark, vocabulary):
    assert collect_tuples(sample_segmentations(documents(spark, []), vocabulary)) == []
