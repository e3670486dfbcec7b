import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain, combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recordsync.llm import encoding, queries
from recordsync.llm.packing import pack_documents, place_pieces
from recordsync.llm.swaps import best_fit_decreasing, improve_packing
from tests.helpers import (
    collect_multiset,
    connect_duckdb,
    collect_dicts,
    make_df,
    collect_tuples,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words

BYTE_TOKENIZER = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


def reference_token_ids(texts, path=BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_pieces(rows, capacity):
    for (doc_id, *_), ids in zip(
        rows, reference_token_ids([text for _, text, *_ in rows])
    ):
        ids = [*ids, 0]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def check_sequence_lengths(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    sequence_lengths = list(map(sum, sequences.values()))
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMO_BYTES", 40_000)
    rng = random.Random(1)
    path = queries.resolve_tokenizer_path(name)
    fragments = [
        *"ab Z  \n\t\r'.,-1é😀日\x00\x1c\x7f\x85\xa0 　—",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    encode = encoding.Encoder(Path(path).read_text())
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)
        ]
        ids, offsets = encode(pa.array(["left out", *texts])[1:])
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, path)


@pytest.mark.parametrize(
    ("bins", "improved"),
    [
        ([[6], [3]], [[3, 6]]),
        ([[5, 4], [6, 2]], [[2, 5], [4, 6]]),
        ([[5, 2, 2], [5, 4]], [[2, 2, 4], [5, 5]]),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_improve_packing_applies_each_swap_type(bins, improved):
    assert sorted(map(sorted, improve_packing(bins, 10))) == improved


def test_swaps_use_fewer_bins_than_best_fit_decreasing():
    lengths = [4] * 6 + [3] * 12
    assert len(best_fit_decreasing(lengths, 10)) == 7
    assert (
        list(map(sorted, improve_packing(best_fit_decreasing(lengths, 10), 10)))
        == [[3, 3, 4]] * 6
    )


@pytest.mark.parametrize("seed", range(20))
def test_improve_packing_reaches_local_maximum_of_squared_bin_loads(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1 + 10 * seed, 700) for _ in range(60)]
    bins = improve_packing([[length] for length in lengths], 1000)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 1000
    for bin_a, bin_b in permutations(
        [pieces for pieces in bins if sum(pieces) < 1000], 2
    ):
        for n_out, n_in in [(0, 1), (1, 1), (2, 1)]:
            deltas = {
                sum(added) - sum(removed)
                for removed in combinations(bin_a, n_out)
                for added in combinations(bin_b, n_in)
            }
            new_loads = [(sum(bin_a) + delta, sum(bin_b) - delta) for delta in deltas]
            assert all(
                a**2 + b**2 <= sum(bin_a) ** 2 + sum(bin_b) ** 2
                for a, b in new_loads
                if max(a, b) <= 1000
            )


def test_later_rounds_consolidate_free_space_across_groups(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 120) for _ in range(4000)]
    pieces_df = make_df(spark, list(enumerate(lengths)), "piece_key long, length long")
    placements_df = place_pieces(
        pieces_df, len(lengths), capacity=200, group_pieces=100
    ).join(pieces_df, "piece_key")
    assert collect_multiset(placements_df, "piece_key", "length") == Counter(
        enumerate(lengths)
    )
    sequence_lengths = check_sequence_lengths(
        collect_tuples(placements_df, "sequence_id", "offset", "length"), 200
    )
    assert len(sequence_lengths) <= math.ceil(sum(lengths) / 200) + 2


def test_edge_case_rows_are_split_and_packed_into_sequences(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(random_words(rng, rng.randrange(40)))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        *[(None, None)] * 200,
        (300, " a" * 63),
        (301, " a" * 64),
        (302, "long, " * 100_000),
    ]
    expected = Counter(reference_pieces(rows, 64))
    packing = pack_documents(
        documents(spark, rows), BYTE_TOKENIZER, capacity=64, group_pieces=100
    )
    placements_df = packing.placed("doc_id", "piece", "start", "length", "ids")
    assert (
        collect_multiset(placements_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    sequence_lengths = check_sequence_lengths(
        collect_tuples(placements_df, "sequence_id", "offset", "length"), 64
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 64) + 3

    unpacked = Counter(
        (
            sequence["sequence_id"],
            offset,
            doc_id,
            sequence["ids"][4 * offset : 4 * (offset + length)],
        )
        for sequence in collect_dicts(packing.sequences())
        for doc_id, length, offset in zip(
            sequence["doc_ids"],
            sequence["lengths"],
            accumulate(sequence["lengths"], initial=0),
        )
    )
    assert unpacked == collect_multiset(
        placements_df, "sequence_id", "offset", "doc_id", "ids"
    )


def test_empty_input_produces_no_sequences(spark):
    packing = pack_documents(documents(spark, []), BYTE_TOKENIZER)
    assert (
        collect_tuples(packing.placed("doc_id"))
        == collect_tuples(packing.sequences())
        == []
    )


def test_sample_data_sequence_count_is_near_lower_bound(spark, data_dir):
    rows = connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    packed_df = queries.packed_sequences(spark, data_dir)
    expected = Counter(
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(rows, 2048)
    )
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = check_sequence_lengths(
        collect_tuples(packed_df, "sequence_id", "offset", "length"), 2048
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1
