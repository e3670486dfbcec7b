"""Sample distinct SentencePiece segmentations with Gumbel top-k, and decode them back to text.

Adding Gumbel noise to the log-probability of every segmentation and taking the top ``k`` samples
them without replacement (Kool, van Hoof and Welling, ICML 2019). There are far too many to perturb
individually, so an A* search perturbs whole regions of the lattice: a region's priority is its
maximum perturbed score, which is propagated as the region is split (Maddison, Tarlow and Minka,
NIPS 2014). A region's best path is an ordinary sample from it, vectorised across many texts.

Each text is encoded independently, so no shuffle is needed.
"""

import heapq
import math
import random
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from recordsync.llm.corpus import select_texts
from recordsync.llm.pieces import DONE, Lattice, Vocabulary
from recordsync.llm.words import CHUNK_BYTES, splitmix64_mix, iter_text_chunks

_SAMPLES_SCHEMA = """
    doc_id long, sample int, piece_ids array<int>, log_probability double, perturbed_score double,
    log_inclusion double, round_trip boolean
"""


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all of them if fewer exist.

    Each row has the zero-based ``sample`` index, its ``piece_ids``, their ``log_probability`` among
    all segmentations of the text, the ``perturbed_score`` used for ranking, and ``log_inclusion``,
    the log inclusion probability for importance weighting. ``round_trip`` is true if the IDs decode
    to the original text. A lower ``alpha`` gives more varied segmentations.

    The randomness depends only on ``seed`` and ``doc_id``, with null treated like any other ID, so
    duplicate rows get the same samples. A null or empty text has one segmentation with no
    pieces. Empty input produces an empty result.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    keyed_texts = select_texts(docs).withColumn(
        "row_key", xxhash64(lit(seed), "doc_id")
    )
    return keyed_texts.mapInArrow(
        partial(_encode, vocabulary_broadcast, samples, alpha), _SAMPLES_SCHEMA
    )


def decode_pieces(
    spark: SparkSession, vocabulary: Vocabulary, piece_ids: Column
) -> Column:
    """Decode an array of piece IDs to text. Null decodes to an empty string, and invalid UTF-8 becomes U+FFFD."""
    vocabulary_broadcast = spark.sparkContext.broadcast(vars(vocabulary))

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return Vocabulary(**vocabulary_broadcast.value).decode(ids)

    return make_valid_utf8(decode_ids(piece_ids).cast("string"))


class _Region(NamedTuple):
    """The segmentations that match an earlier sample (``parent``) up to a candidate edge (``offer``).

    If ``takes`` is set, they all accept (True) or reject (False) that edge, opposite to the parent.
    If it is None, the region covers all that diverge from the parent at or after that edge.
    ``log_prefix`` is the log-probability of their common prefix.
    """

    parent: int
    unit: int
    offer: int
    log_prefix: float
    takes: bool | None = None


class _SearchFrontier:
    """Priority queue of lattice regions for one text, ordered by perturbed score."""

    def __init__(
        self, lattice: Lattice, paths: list[np.ndarray], row: int, row_key: int
    ):
        self._lattice = lattice
        self._paths = paths
        self._random = random.Random(row_key)
        first_unit, self._end_unit = lattice.unit_bounds[row : row + 2].tolist()
        self._agenda: list[tuple[float, _Region]] = []
        self._log_probabilities: list[float] = []
        # Current best region: its priority, the unit and edge where its unconstrained choices begin, and its log mass.
        self._best = (
            self._gumbel(0.0, math.inf),
            *self._next_offer(first_unit - 1, DONE),
            0.0,
        )

    def record(self, log_probability: float) -> float:
        """Record the path sampled from the best region, enqueue the region's remainder, and return the perturbed score."""
        priority, unit, edge, log_prefix = self._best
        self._log_probabilities.append(log_probability)
        self._add_rest(
            _Region(len(self._log_probabilities) - 1, unit, edge, log_prefix), priority
        )
        return priority

    def threshold(self) -> float:
        """Return the highest perturbed score among the unsampled segmentations."""
        return -self._agenda[0][0] if self._agenda else -math.inf

    def pop(self) -> _Region | None:
        """Pop the region containing the next best segmentation, narrowed to a single branch."""
        while self._agenda:
            neg_priority, region = heapq.heappop(self._agenda)
            branch = (
                region
                if region.takes is not None
                else self._split(region, -neg_priority)
            )
            if branch:
                self._best = (
                    -neg_priority,
                    *self._answer(branch.unit, branch.offer, branch.takes),
                    branch.log_prefix,
                )
                return branch
        return None

    def _split(self, region: _Region, priority: float) -> _Region | None:
        """Split along the parent path. At each choice, the branch or the remainder inherits the priority, sampled by mass."""
        lattice = self._lattice
        parent, unit, edge, log_prefix, _ = region
        while unit < self._end_unit:
            accept_probability = lattice.accept.item(edge)
            parent_accepted = (
                self._paths[parent].item(
                    lattice.unit_ends.item(unit) - lattice.left.item(edge)
                )
                == edge
            )
            branch_point, (unit, edge) = (unit, edge), self._answer(
                unit, edge, parent_accepted
            )
            if accept_probability == 1:
                continue
            log_parent_choice, log_alternative = (
                math.log(accept_probability),
                math.log1p(-accept_probability),
            )[:: 1 if parent_accepted else -1]
            branch = _Region(
                parent, *branch_point, log_prefix + log_alternative, not parent_accepted
            )
            log_prefix += log_parent_choice
            remainder = _Region(parent, unit, edge, log_prefix)
            if self._gumbel(branch.log_prefix, math.inf) > self._gumbel(
                self._log_mass(remainder), math.inf
            ):
                self._add_rest(remainder, priority)
                return branch
            heapq.heappush(
                self._agenda, (-self._gumbel(branch.log_prefix, priority), branch)
            )
        return None

    def _log_mass(self, remainder: _Region) -> float:
        fraction = -math.expm1(
            self._log_probabilities[remainder.parent] - remainder.log_prefix
        )
        return (
            remainder.log_prefix + math.log(fraction)
            if fraction > 0 and remainder.unit < self._end_unit
            else -math.inf
        )

    def _add_rest(self, remainder: _Region, upper_bound: float) -> None:
        if (log_mass := self._log_mass(remainder)) > -math.inf:
            heapq.heappush(
                self._agenda, (-self._gumbel(log_mass, upper_bound), remainder)
            )

    def _answer(self, unit: int, edge: int, accepted: bool) -> tuple[int, int]:
        return self._next_offer(
            unit, self._lattice.after.item(edge) if accepted else edge - 1
        )

    def _next_offer(self, unit: int, edge: int) -> tuple[int, int]:
        if edge != DONE:
            return unit, edge
        return unit + 1, (
            self._lattice.first_offers.item(unit + 1)
            if unit + 1 < self._end_unit
            else DONE
        )

    def _gumbel(self, location: float, upper_bound: float) -> float:
        """Sample from a Gumbel distribution with the given location, truncated at ``upper_bound``."""
        untruncated = location - math.log(self._random.expovariate(1) or 1e-300)
        return (
            untruncated
            if upper_bound == math.inf
            else min(untruncated, upper_bound)
            - math.log1p(math.exp(-abs(untruncated - upper_bound)))
        )


def sample_lattice(
    lattice: Lattice, row_keys: np.ndarray, samples: int
) -> Iterator[dict]:
    """Yield the output columns for each sample index, covering the texts (``row``) that have enough segmentations."""
    paths, results = [], []
    frontiers = {
        row: _SearchFrontier(lattice, paths, row, key)
        for row, key in enumerate(row_keys.tolist())
    }
    unit_counts = np.diff(lattice.unit_bounds)
    unit_end_offsets = lattice.unit_ends - np.repeat(
        lattice.text_bounds[:-1], unit_counts
    )
    seeds = np.repeat(row_keys, unit_counts) + unit_end_offsets.astype(np.uint64)
    for sample in range(samples):
        branches = {
            row: branch
            for row, frontier in frontiers.items()
            if sample and (branch := frontier.pop())
        }
        rows = list(branches if sample else frontiers)
        seeds = splitmix64_mix(seeds)
        paths.append(_sample_from_forks(lattice, branches, paths, seeds))

        starts = np.flatnonzero(paths[-1] != DONE)
        edges = paths[-1][starts]
        bounds = np.searchsorted(starts, lattice.text_bounds)
        edge_rows = np.repeat(np.arange(len(unit_counts)), np.diff(bounds))
        log_probability = np.bincount(
            edge_rows, lattice.log_probability[edges], len(unit_counts)
        ).astype(float)[rows]
        scores = [
            frontiers[row].record(value)
            for row, value in zip(rows, log_probability.tolist())
        ]
        piece_ids = pa.ListArray.from_arrays(bounds, lattice.piece[edges]).take(
            np.array(rows, np.int64)
        )
        results.append(
            (np.array(rows, np.int64), piece_ids, log_probability, np.array(scores))
        )

    thresholds = np.array([frontier.threshold() for frontier in frontiers.values()])
    for sample, (rows, piece_ids, log_probability, scores) in enumerate(results):
        # A segmentation is included if its perturbed score exceeds the highest unsampled score.
        margin = log_probability - thresholds[rows]
        yield {
            "row": rows,
            "sample": np.full(len(rows), sample, np.int32),
            "piece_ids": piece_ids,
            "log_probability": log_probability,
            "perturbed_score": scores,
            "log_inclusion": np.where(
                margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
            ),
        }


def _sample_from_forks(
    lattice: Lattice,
    branches: dict[int, _Region],
    paths: list[np.ndarray],
    seeds: np.ndarray,
) -> np.ndarray:
    """Sample one path per text. A text with a branch copies its parent up to the branch point and samples the rest."""
    start_edges = lattice.first_offers.copy()
    for branch in branches.values():
        start_edges[branch.unit] = (
            lattice.after[branch.offer] if branch.takes else branch.offer - 1
        )
    path = lattice.draw(start_edges, seeds)
    for row, branch in branches.items():
        prefix = slice(
            lattice.text_bounds[row],
            lattice.unit_ends[branch.unit] - lattice.left[branch.offer],
        )
        path[prefix] = paths[branch.parent][prefix]
        if branch.takes:
            path[prefix.stop] = branch.offer
    return path


def _encode(
    shared: Broadcast, samples: int, alpha: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(**shared.value)
    trie = vocabulary.trie()
    # Use smaller chunks: a lattice has several edges per byte, so it needs more memory than the same text split into words.
    for chunk in iter_text_chunks(batches, CHUNK_BYTES // 4):
        lattice = Lattice(vocabulary, trie, chunk["text"], alpha)
        for columns in sample_lattice(
            lattice, chunk["row_key"].to_numpy().view(np.uint64), samples
        ):
            texts = chunk.take(columns.pop("row"))
            round_trip = pc.equal(
                vocabulary.decode(columns["piece_ids"]), texts["text"].cast(pa.binary())
            )
            yield pa.record_batch(
                {"doc_id": texts["doc_id"]} | columns | {"round_trip": round_trip}
            )
