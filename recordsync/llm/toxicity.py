"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Training runs sequential online FTRL updates on a bounded sample of the labelled documents. Feature
selection relies solely on L1 regularisation, which keeps nearly all weights at exactly zero. The
model is therefore small enough to broadcast, and scoring needs no shuffle.

Most features are too rare ever to exceed the L1 threshold. Spark counts all features over the sample
so that FTRL can skip state for the rare ones; this pruning does not change the resulting model.

Features are 64-bit hashes. In a smaller hash space, a long non-toxic text would almost certainly
collide with a toxic feature.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from recordsync.llm.corpus import select_texts
from recordsync.llm.words import (
    Words,
    hash_ngrams,
    hash_strings,
    mark_run_starts,
    sum_runs,
    iter_text_chunks,
)
from recordsync.sources.storage import stage

# Word offsets for each feature type, relative to its first word: unigrams, bigrams and one-skip bigrams.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_PART_BYTES = 6 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limit and FTRL-proximal hyperparameters."""

    max_examples: int = 50_000
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 7.0
    l1_growth: float = 0.2
    l2: float = 0.01
    seed: int = 0

    def l1_terms(self, texts: np.ndarray) -> np.ndarray:
        """Return each feature's L1 penalty, given its document frequency in ``texts``.

        The penalty grows with frequency because common features accumulate larger gradients by chance alone.
        """
        return self.l1 * texts**self.l1_growth


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, columns = _find_present_features(texts, self.features)
        logits = self.intercept + np.bincount(rows, self.weights[columns], len(texts))
        return np.exp(-np.logaddexp(0, -logits))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null or empty texts use the intercept only."""
        broadcast_params = spark.sparkContext.broadcast(
            (self.features, self.weights, self.intercept)
        )

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            model = ToxicityModel(*broadcast_params.value)
            chunks = iter_text_chunks([pa.record_batch({"text": texts.fill_null("")})])
            return pa.array(
                np.concatenate(
                    [[], *(model.probabilities(chunk["text"]) for chunk in chunks)]
                )
            )

        return toxicity(text)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents in ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    At most ``training.max_examples`` labels are sampled, by a hash of the id. Null labels and labels
    without a matching document are ignored, and conflicting labels resolve to 1. Duplicate rows count
    as one example. With no examples, the model scores every text 0.1.
    """
    sample_key = xxhash64(lit(training.seed), "doc_id")
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(sample_key)
        .limit(training.max_examples)
    )
    labelled_docs = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    columns = [
        "text",
        "toxic",
        xxhash64(sample_key, "text").alias("draw"),
        octet_length("text").alias("bytes"),
    ]
    examples = stage(labelled_docs.select(columns), "examples")
    (total_bytes,) = (
        examples.select("draw", "bytes").distinct().agg(F.sum("bytes")).first()
    )
    num_partitions = max(1, math.ceil((total_bytes or 0) / _PART_BYTES))

    def count_features(partition: pa.Table) -> pa.Table:
        return _count_features(partition, num_partitions)

    def select_trainable(counts: pa.Table) -> pa.Table:
        return _select_trainable_features(counts, training)

    trainable_features = (
        examples.groupBy(pmod("draw", lit(num_partitions)))
        .applyInArrow(
            count_features,
            "bucket long, features array<long>, texts array<int>, hits array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(select_trainable, "feature long, texts int")
        .toArrow()
    )
    features, order = np.unique(
        trainable_features["feature"].to_numpy().view(np.uint64), return_index=True
    )
    encoded = examples.mapInArrow(
        partial(_encode, features), "draw long, toxic boolean, columns binary"
    )
    fit = partial(_fit_ftrl, trainable_features["texts"].to_numpy()[order], training)
    fitted = (
        encoded.repartition(1).mapInArrow(fit, "column long, weight double").toArrow()
    )
    columns, weights = (fitted[name].to_numpy() for name in ("column", "weight"))
    return ToxicityModel(
        features[columns[:-1]],
        weights[:-1],
        weights[-1] if len(weights) else _prior_logit(0, 0),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for every input row.

    Null ids and duplicate rows are scored like any other row, and empty input returns no rows. Each
    text is scored in full, which takes about fifty times its size in memory.
    """
    scored = docs.select(
        "doc_id", model.score(docs.sparkSession, col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below the threshold, preserving columns and duplicates."""
    return docs.where(model.score(docs.sparkSession, col("text")) < threshold)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all occurrences of each n-gram type.

    Words are lowercased and stripped of leading and trailing punctuation.
    """
    words = Words.of(texts)
    hashes = hash_strings(pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION))[
        words.ids
    ]
    rows, remaining = words.rows(), words.remaining()
    for ngram_type, offsets in enumerate(NGRAM_OFFSETS):
        in_bounds = remaining > offsets[-1]
        yield rows[in_bounds], hash_ngrams(hashes, offsets)[in_bounds] + np.uint64(
            ngram_type
        )


def _find_present_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) pairs found in the texts. ``features`` must be sorted."""
    # Nearly all n-grams are unknown, so prefilter on the hash prefix to skip the binary search for them.
    shift = np.uint64(64 - 20)
    prefix_filter = np.zeros(1 << 20, bool)
    prefix_filter[features >> shift] = True
    pairs = []
    for rows, ngrams in _extract_features(texts):
        candidates = np.flatnonzero(prefix_filter[ngrams >> shift])
        columns = np.searchsorted(features, ngrams[candidates]).clip(
            max=len(features) - 1
        )
        is_match = features[columns] == ngrams[candidates]
        pairs.append(rows[candidates[is_match]] * len(features) + columns[is_match])
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(features), 1))


def _count_features(partition: pa.Table, buckets: int) -> pa.Table:
    """Return a partition's ``features`` with their total (``texts``) and toxic (``hits``) document counts.

    A feature maps to the same ``bucket`` in every partition. Most occur only once, so many are packed into each row.
    """
    partition = partition.take(
        np.unique(partition["draw"].to_numpy(), return_index=True)[1]
    )
    toxic = partition["toxic"].to_numpy()
    shift = np.uint64(32)
    tables = []
    for rows, ngrams in _extract_features(partition["text"]):
        order = np.argsort(ngrams, kind="stable")
        rows, ngrams = rows[order], ngrams[order]
        is_first = mark_run_starts(ngrams, rows)
        rows, ngrams = rows[is_first], ngrams[is_first]
        bounds = np.append(np.flatnonzero(mark_run_starts(ngrams)), len(ngrams))
        features = ngrams[bounds[:-1]]
        counts = {
            "features": features.view(np.int64),
            "texts": np.diff(bounds).astype(np.int32),
            "hits": sum_runs(toxic[rows], bounds).astype(np.int32),
        }
        bucket_ids = ((features >> shift) * np.uint64(buckets)) >> shift
        bucket_bounds = np.searchsorted(bucket_ids, np.arange(buckets + 1))
        # Sort by count within each bucket, since runs of equal values compress well in the shuffle.
        order = np.lexsort(
            [
                counts["texts"].astype(np.uint8),
                counts["hits"].astype(np.uint8),
                bucket_ids,
            ]
        )
        list_columns = {
            name: pa.ListArray.from_arrays(bucket_bounds, values[order])
            for name, values in counts.items()
        }
        tables.append(pa.table({"bucket": np.arange(buckets), **list_columns}))
    return pa.concat_tables(tables)


def _select_trainable_features(counts: pa.Table, training: TrainingConfig) -> pa.Table:
    """Aggregate counts across partitions and return the features whose weights can become non-zero.

    A weight stays zero while the sum of its gradients is within the L1 threshold. In each epoch, a toxic
    text decreases that sum by less than 1 and a non-toxic text increases it by less than 1.
    """
    features, texts, hits = (
        pc.list_flatten(counts[name]).to_numpy()
        for name in ("features", "texts", "hits")
    )
    order = np.argsort(features, kind="stable")
    bounds = np.append(np.flatnonzero(mark_run_starts(features[order])), len(order))
    features = features[order[bounds[:-1]]]
    texts = sum_runs(texts[order], bounds)
    hits = sum_runs(hits[order], bounds)
    is_trainable = training.epochs * np.maximum(hits, texts - hits) > training.l1_terms(
        texts
    )
    return pa.table(
        {
            "feature": features[is_trainable],
            "texts": texts[is_trainable].astype(np.int32),
        }
    )


def _encode(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of examples with their delta-encoded feature indices in ``columns``."""
    for chunk in iter_text_chunks(batches):
        chunk = chunk.take(np.unique(chunk["draw"].to_numpy(), return_index=True)[1])
        rows, columns = _find_present_features(chunk["text"], features)
        encoded = list(
            map(
                _delta_encode,
                np.split(columns, np.searchsorted(rows, np.arange(1, len(chunk)))),
            )
        )
        yield pa.record_batch(
            {"draw": chunk["draw"], "toxic": chunk["toxic"], "columns": encoded}
        )


def _delta_encode(ascending: np.ndarray) -> bytes:
    """Delta-encode and byte-shuffle sorted integers, low bytes first, so the mostly zero high bytes compress well."""
    return (
        np.diff(ascending, prepend=0)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )


def _delta_decode(encoded: bytes) -> np.ndarray:
    return (
        np.frombuffer(encoded, np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<u4")
        .cumsum(dtype=np.int64)
    )


def _prior_logit(toxic: int, num_examples: int) -> float:
    positive_rate = (toxic + 0.1) / (num_examples + 1)
    return math.log(positive_rate / (1 - positive_rate))


def _fit_ftrl(
    texts: np.ndarray, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the model with FTRL-proximal (McMahan et al., KDD 2013).

    Yields the non-zero weights followed by the intercept, which has no L1 penalty.
    """
    examples_by_key = {
        row["draw"]: (row["columns"], row["toxic"])
        for batch in batches
        for row in batch.to_pylist()
    }
    examples = [examples_by_key[key] for key in sorted(examples_by_key)]
    prior = _prior_logit(sum(toxic for _, toxic in examples), len(examples))
    num_features = len(texts)
    l1 = np.append(training.l1_terms(texts), 0)
    z = np.zeros(num_features + 1)
    squared_grad_sums = np.zeros(num_features + 1)

    def compute_weights(
        z_values: np.ndarray, sqrt_n: np.ndarray, penalty: np.ndarray
    ) -> np.ndarray:
        return (z_values.clip(-penalty, penalty) - z_values) / (
            (training.beta + sqrt_n) / training.alpha + training.l2
        )

    rng = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for columns, toxic in map(examples.__getitem__, rng.permutation(len(examples))):
            indices = np.append(_delta_decode(columns), num_features)
            n_old = squared_grad_sums[indices]
            z_old = z[indices]
            weights = compute_weights(z_old, sqrt_n := np.sqrt(n_old), l1[indices])
            gradient = 0.5 * (1 + math.tanh((prior + weights.sum()) / 2)) - toxic
            squared_grad_sums[indices] = n_new = n_old + gradient**2
            z[indices] = (
                z_old + gradient - (np.sqrt(n_new) - sqrt_n) / training.alpha * weights
            )
    final_weights = compute_weights(z, np.sqrt(squared_grad_sums), l1)
    final_weights[-1] += prior
    active_indices = np.append(np.flatnonzero(final_weights[:-1]), num_features)
    yield pa.record_batch(
        {"column": active_indices, "weight": final_weights[active_indices]}
    )
