import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from recordsync.llm import toxicity
from recordsync.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words

LABELS_SCHEMA = "doc_id long, toxic int"


def example(rng, is_toxic):
    """Generate a text. Toxic texts contain a synthetic insult: one word, or a bigram or skip-gram of benign words."""
    toxic_words = rng.choice(
        [["Grobnik!"], ["sour", "turnip"], ["go", *random_words(rng, 1), "away"]]
    )
    benign_words = [
        "turnip",
        *random_words(rng, 3),
        "away",
        "sour",
        *random_words(rng, 3),
        "go",
    ]
    return " ".join(
        random_words(rng, 20, 300)
        + benign_words
        + random_words(rng, 5, 300)
        + toxic_words * is_toxic
        + random_words(rng, 20, 300)
    )


@pytest.fixture(scope="module")
def training_data(spark):
    rng = random.Random(10)
    labels = [(n, int(rng.random() < 0.2)) for n in range(1200)]
    rows = [
        (n, example(rng, label != (rng.random() < 0.01))) for n, label in labels
    ] + EDGE_CASE_ROWS
    return rows, make_df(
        spark,
        [*labels, labels[0], (-5, 0), (2**40, None), (None, 1), (9999, 1)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark, training_data):
    return train_toxicity(documents(spark, training_data[0]), training_data[1])


def test_learns_sparse_weights_for_unigrams_bigrams_and_skip_grams(model):
    rng = random.Random(11)
    labels = np.arange(600) % 2
    predicted = (
        model.probabilities(pa.array([example(rng, label) for label in labels])) >= 0.3
    )
    assert (
        (predicted == labels).mean() > 0.98
        and 3 <= len(model.weights) < 40
        and model.weights.all()
    )


def test_scores_full_text_and_drops_only_toxic_rows(spark, model):
    long_doc_words = random_words(random.Random(12), 400_000, 10**6)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, " ".join(long_doc_words)),
            (2, " ".join([*long_doc_words, "grobnik"])),
        ],
    )
    scores = collect_tuples(score_toxicity(docs_df, model))
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 < score < 1 for _, score, _ in scores
    )
    assert [doc_id for doc_id, _, predicted in scores if predicted] == [2]
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(EDGE_CASE_ROWS) + 1
    )


def test_training_is_independent_of_partitioning_and_respects_max_examples(
    spark, training_data, model
):
    rows, labels_df = training_data
    retrained_model = train_toxicity(documents(spark, rows[::-1], 7), labels_df)
    assert (retrained_model.features == model.features).all() and (
        retrained_model.weights == model.weights
    ).all()
    assert (
        len(
            train_toxicity(
                documents(spark, rows), labels_df, TrainingConfig(max_examples=3)
            ).weights
        )
        == 0
    )


def test_weights_match_reference_ftrl(spark):
    rng, config = random.Random(14), TrainingConfig()
    labels = {n: int(n % 4 == 0) for n in range(150)}
    docs_df = documents(
        spark, [(n, example(rng, label)) for n, label in labels.items()]
    )
    ordered_rows = collect_tuples(
        docs_df.orderBy(xxhash64(xxhash64(lit(0), "doc_id"), "text")), "doc_id", "text"
    )
    prior = math.log(38.1 / 112.9)
    z = defaultdict(float)
    grad_sq_sum = defaultdict(float)
    features_by_text = {
        text: {
            int(h)
            for _, hashes in toxicity._extract_features(pa.array([text]))
            for h in hashes
        }
        for _, text in ordered_rows
    }
    doc_freq = Counter(
        feature for features in features_by_text.values() for feature in features
    )

    def compute_weight(feature):
        excess = max(
            abs(z[feature]) - config.l1 * doc_freq[feature] ** config.l1_growth, 0
        )
        learning_rate = config.alpha / (config.beta + math.sqrt(grad_sq_sum[feature]))
        return -math.copysign(excess, z[feature]) / (1 / learning_rate + config.l2)

    shuffle_rng = np.random.default_rng(0)
    for doc_id, text in (
        ordered_rows[n]
        for _ in range(config.epochs)
        for n in shuffle_rng.permutation(150)
    ):
        weights = {
            feature: compute_weight(feature)
            for feature in [*features_by_text[text], "intercept"]
        }
        gradient = 1 / (1 + math.exp(-prior - sum(weights.values()))) - labels[doc_id]
        for feature, weight in weights.items():
            sigma = (
                math.sqrt(grad_sq_sum[feature] + gradient**2)
                - math.sqrt(grad_sq_sum[feature])
            ) / config.alpha
            z[feature], grad_sq_sum[feature] = (
                z[feature] + gradient - sigma * weight,
                grad_sq_sum[feature] + gradient**2,
            )

    model = train_toxicity(
        docs_df, make_df(spark, list(labels.items()), LABELS_SCHEMA), config
    )
    learned_weights = dict(zip(model.features.tolist(), model.weights)) | {
        "intercept": model.intercept - prior
    }
    assert learned_weights == pytest.approx(
        {feature: compute_weight(feature) for feature in z if compute_weight(feature)}
    )


def test_learns_rare_toxic_terms_regardless_of_partition_size(spark, monkeypatch):
    # Ten synthetic insults appear in six texts each, too rarely to be learned from any one of twenty partitions.
    rng = random.Random(13)
    insults = [f"grobnik{n}" for n in range(10)]
    rows = [
        (n, " ".join(random_words(rng, 30, 100) + [insults[n % 10]] * (n < 60)))
        for n in range(600)
    ]
    docs_df = documents(spark, rows + rows[:30])
    labels_df = make_df(spark, [(n, int(n < 60)) for n in range(600)], LABELS_SCHEMA)
    baseline_model = train_toxicity(docs_df, labels_df)
    monkeypatch.setattr(
        toxicity, "_PART_BYTES", sum(len(text) for _, text in rows) // 20
    )
    partitioned_model = train_toxicity(docs_df, labels_df)
    assert (partitioned_model.probabilities(pa.array(insults)) >= 0.3).all()
    assert np.array_equal(
        partitioned_model.features, baseline_model.features
    ) and np.array_equal(partitioned_model.weights, baseline_model.weights)


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert collect_tuples(
        score_toxicity(documents(spark, [(1, "any text")]), model)
    ) == [(1, pytest.approx(0.1), 0)]
    assert collect_tuples(score_toxicity(documents(spark, []), model)) == []
