"""A SentencePiece vocabulary and the segmentation lattice built from it."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from recordsync.llm.words import ODD_MULTIPLIER, sizes_to_bounds

_SPACE_MARK = "▁"
DONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-probability of every piece, and a byte-level trie of the non-special pieces.

    Internal nodes have the lowest ids, and the root is 0.
    """

    spellings: pa.Array
    scores: np.ndarray
    byte_pieces: np.ndarray
    links: np.ndarray
    children: np.ndarray
    piece_at: np.ndarray
    # Whether each byte bigram occurs inside some piece. Every segmentation splits the bigrams that do not.
    joins: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a model, which must leave text unnormalised, add a leading space and support byte fallback.

        A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so their
        probabilities are derived from Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        probe = " ﬁ  A\n\U0010fffd"
        if model.decode(model.encode(probe)) != probe or not model.encode(
            "a", out_type=str
        )[0].startswith(_SPACE_MARK):
            raise ValueError(
                f"{model_file} must keep text unchanged, prefix a space and have byte pieces"
            )
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        piece_to_id = {
            model.id_to_piece(i).replace(_SPACE_MARK, " ").encode(): i
            for i in normal_ids
        }
        id_to_bytes = {i: text for text, i in piece_to_id.items()} | {
            i: bytes([b]) for b, i in enumerate(byte_pieces)
        }

        scores = np.array([model.get_score(i) for i in ids])
        if (scores[normal_ids] % 1 == 0).all():
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores[
                np.array(normal_ids)[np.argsort(-scores[normal_ids], kind="stable")]
            ] = np.log(weights / weights.sum())
        scores[byte_pieces] = scores[normal_ids].min()

        prefixes = {text[:end] for text in piece_to_id for end in range(len(text))}
        node_ids = {
            text: node_id
            for node_id, text in enumerate(
                [*sorted(prefixes), *sorted(piece_to_id.keys() - prefixes)]
            )
        }
        has_bigram = np.zeros(1 << 16, bool)
        has_bigram[[text[-2] << 8 | text[-1] for text in node_ids if len(text) > 1]] = (
            True
        )
        return cls(
            spellings=pa.array([id_to_bytes.get(i, b"") for i in ids], pa.binary()),
            scores=scores,
            byte_pieces=byte_pieces,
            links=np.array(
                [node_ids[text[:-1]] << 8 | text[-1] for text in node_ids if text]
            ),
            children=np.arange(1, len(node_ids)),
            piece_at=np.array(
                [piece_to_id.get(text, DONE) for text in node_ids], np.int32
            ),
            joins=has_bigram,
        )

    def trie(self) -> np.ndarray:
        """Build the transition table that maps ``node << 8 | byte`` to a child node, or 0 if there is none.

        The table is large and sparse, so each task builds its own.
        """
        table = np.zeros((self.links.max() | 255) + 1, np.int32)
        table[self.links] = self.children
        return table

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of piece ids to UTF-8 bytes. Control pieces produce no output."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        pieces = pa.ListArray.from_arrays(
            sizes_to_bounds(sizes), self.spellings.take(ids.flatten()).fill_null(b"")
        )
        decoded = pc.binary_join(pieces, b"")
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


class Lattice:
    """All segmentations of a batch of texts, represented as a sequence of accept/reject decisions.

    The texts are concatenated and split into units at boundaries that no piece can span. Identical
    units share their edges. At each position the longest piece is the first candidate: edge ``e`` is
    accepted with probability ``accept[e]`` and leads to candidate ``after[e]``, or ``DONE`` at the end
    of the unit; if it is rejected, ``e - 1`` is tried next. The decision probabilities multiply to the
    segmentation's probability, which is proportional to that of its pieces to the power ``alpha``.
    """

    def __init__(
        self, vocabulary: Vocabulary, trie: np.ndarray, texts: pa.Array, alpha: float
    ):
        texts = texts.cast(pa.binary())
        lengths = pc.binary_length(texts).to_numpy()
        prefixed = pc.if_else(
            lengths > 0, pc.binary_join_element_wise(b" ", texts, b""), b""
        )
        self.text_bounds = sizes_to_bounds(lengths + (lengths > 0))
        data = _get_string_bytes(prefixed, self.text_bounds[-1])

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self.text_bounds] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        units = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        encoded = units.dictionary_encode()
        self.unit_ends = offsets[1:]
        self.unit_bounds = np.searchsorted(offsets, self.text_bounds)
        self.first_offers = self._build(vocabulary, trie, encoded.dictionary, alpha)[
            encoded.indices.to_numpy()
        ]

    def _build(
        self, vocabulary: Vocabulary, trie: np.ndarray, units: pa.Array, alpha: float
    ) -> np.ndarray:
        """Build the edges for the distinct units, and return each unit's first candidate edge.

        A state is a (unit, remaining bytes) pair. States are ordered by remaining bytes, with the
        longest units first, so that the backward pass runs over contiguous layers.
        """
        lengths = pc.binary_length(units).to_numpy()
        ends = np.cumsum(lengths)
        data = _get_string_bytes(units, lengths.sum())
        length_order = np.argsort(-lengths)
        layer_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        layer_bounds = sizes_to_bounds(layer_sizes)
        remaining = np.repeat(np.arange(len(layer_sizes)), layer_sizes)
        unit_rank = np.arange(len(remaining)) - layer_bounds[remaining]
        position = ends[length_order][unit_rank] - remaining

        matches = []
        edge_counts = np.zeros(len(remaining), np.int32)
        states = np.arange(layer_sizes[0], len(remaining))
        nodes = np.zeros(len(states), np.int32)
        for length in count(1):
            nodes = trie[nodes << 8 | data[position[states] + length - 1]]
            pieces = vocabulary.piece_at[nodes]
            is_piece = pieces != DONE
            matches.append((length, states[is_piece], pieces[is_piece]))
            edge_counts[matches[-1][1]] += 1
            can_extend = (
                (nodes > 0) & (nodes < len(trie) >> 8) & (remaining[states] > length)
            )
            states = states[can_extend]
            nodes = nodes[can_extend]
            if not len(states):
                break
        unmatched = np.flatnonzero((edge_counts == 0) & (remaining > 0))
        matches.append(
            (1, unmatched, vocabulary.byte_pieces[data[position[unmatched]]])
        )
        edge_counts[unmatched] = 1

        edge_bounds = sizes_to_bounds(edge_counts)
        self.piece, target = np.empty((2, edge_bounds[-1]), np.int32)
        next_free_edge = edge_bounds[:-1].copy()
        edge_groups = []
        for length, states, pieces in matches:
            edges = next_free_edge[states]
            next_free_edge[states] += 1
            self.piece[edges], target[edges] = (
                pieces,
                layer_bounds[remaining[states] - length] + unit_rank[states],
            )
            edge_groups.append((states, edges))

        log_weight = alpha * vocabulary.scores[self.piece]
        log_backward = np.zeros(len(remaining))
        for start, end in zip(layer_bounds[1:-1].tolist(), layer_bounds[2:].tolist()):
            bounds = edge_bounds[start : end + 1]
            edges = slice(bounds[0], bounds[-1])
            log_weight[edges] += log_backward[target[edges]]
            log_backward[start:end] = np.logaddexp.reduceat(
                log_weight[edges], bounds[:-1] - bounds[0]
            )
        self.log_probability = log_weight - np.repeat(log_backward, edge_counts)

        self.accept, cumulative_prob = np.exp(self.log_probability).clip(
            1e-300
        ), np.zeros(len(remaining))
        for states, edges in edge_groups:
            cumulative_prob[states] += self.accept[edges]
            self.accept[edges] /= cumulative_prob[states]
        longest_edge = np.where(edge_counts > 0, edge_bounds[1:] - 1, DONE).astype(
            np.int32
        )
        self.after, self.left = longest_edge[target], np.repeat(
            remaining.astype(np.int32), edge_counts
        )
        return longest_edge[layer_bounds[lengths] + np.argsort(length_order)]

    def draw(self, edges: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample a path through each unit from its candidate edge. Each unit's random draws depend only on its seed.

        Returns the accepted edge at every byte where a piece starts, and ``DONE`` elsewhere.
        """
        path = np.full(self.text_bounds[-1], DONE, np.int32)
        ends = self.unit_ends
        while len(active := np.flatnonzero(edges != DONE)):
            edges, ends = edges[active], ends[active]
            seeds = seeds[active] * np.uint64(6364136223846793005) + ODD_MULTIPLIER
            path[ends - self.left[edges]] = edges
            is_accepted = (seeds >> np.uint64(11)).view(
                np.int64
            ) * 2.0**-53 < self.accept[edges]
            edges = np.where(is_accepted, self.after[edges], edges - 1)
        return path


def _get_string_bytes(strings: pa.Array, size: int) -> np.ndarray:
    """Return the array's concatenated bytes. The array must be freshly computed, as slice offsets are ignored."""
    return np.frombuffer(strings.buffers()[2] or b"", np.uint8, size)
