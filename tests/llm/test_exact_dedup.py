import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from recordsync.llm.exact_dedup import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.helpers import collect_multiset, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ascii_lowercase

RNG = random.Random(2)
ROWS = [
    (n, RNG.choice(["Hot", "hOT", "é", "É", f"text {n % 150}", f"own {n}"]), "a")
    for n in range(900)
]
ROWS += [
    *EDGE_CASE_ROWS,
    (900, "Long " * 300_000, "a"),
    (901, "long " * 300_000, "a"),
    (2**40 + 2, "ONE ID", "a"),
]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_reference_after_multiple_merge_rounds(
    spark, nothing_is_small, keep, choose
):
    ids_by_digest = defaultdict(list)
    for doc_id, text, _ in ROWS:
        ids_by_digest[
            hashlib.sha256(ascii_lowercase(text).encode()).hexdigest()
        ].append(doc_id)
    expected = Counter()
    for digest, ids in ids_by_digest.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    assert (
        collect_multiset(
            find_exact_duplicates(documents(spark, ROWS, 7), keep, fan_in=2)
        )
        == expected
    )


def test_digest_prefix_collisions_are_not_merged():
    def make_run(*entries):
        return np.array(
            [(7, digest * 32, 1, doc_id, 1) for digest, doc_id in entries], ENTRY_DTYPE
        )

    merged = merge_runs(
        [make_run((b"a", 5), (b"b", 6)), make_run((b"a", 2), (b"b", 9))]
    )
    assert merged[["identifier", "copies"]].tolist() == [(2, 2), (6, 2)]


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, "largest")
    rows = collect_tuples(deduplicated_df, "doc_id", "text")
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(ascii_lowercase(text) for _, text in rows) == sorted(
        {ascii_lowercase(text) for _, text, _ in ROWS}
    )
    assert {
        (2**40 + 1, "two texts"),
        (2**40 + 2, "ONE ID"),
        (None, "a row without any id"),
    } <= set(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_exact_duplicates(documents(spark, []))) == []
