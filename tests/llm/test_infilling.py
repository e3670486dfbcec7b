import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recordsync.llm.infilling import (
    FillInMiddle,
    find_chunk_boundaries,
    find_split_points,
    summarise,
)
from recordsync.llm.memo import MemoCache, flatten_bytes
from tests.helpers import collect_multiset, get_physical_plan, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words


def split_units(text):
    return re.findall("[A-Za-z]+|[^A-Za-z]", text)


def reference_infill(doc_id, text):
    """Compute the expected output row by slicing the text's full list of units."""
    text = text or ""
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    units = split_units(text)
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:low], units[low:high], units[high:])
    )
    fim_format, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if draws[3] % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


def test_transform_matches_reference_and_round_trips(spark, setting):
    rng = random.Random(1)
    fragments = ["word", "A", "z", *" \n1é日😀@[`{", "<", ">", "<P", "S>", "x" * 300]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.choice([1, 2, 5, 40, 900]))))
        for n in range(600)
    ]
    rows += [(600 + n, "has a <M> mark") for n in range(5)] + [
        (605 + n, rows[n][1]) for n in range(50)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (701, "a" * 3_000_000),
        (702, "😀" * 20_000),
        (703, "ab é " * 600_000),
    ]
    fim = FillInMiddle()
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        result_df = fim.transform(documents(spark, rows)).withColumn(
            "restored", fim.restored()
        )
        assert collect_multiset(result_df) == Counter(
            reference_infill(doc_id, text) for doc_id, text, *_ in rows
        )


def test_finds_every_split_point():
    rng = random.Random(2)
    text = "".join(rng.choices(["letters", "Q", " ", "é", "😀", "7"], k=1500))
    units = split_units(text)
    positions = np.arange(len(units) + 1)
    draws = np.array([positions, np.full_like(positions, len(units))])
    unit_counts, prefix_chars, middle_chars = find_split_points(
        pa.array([text] * len(positions)), draws, MemoCache(summarise, 1 << 20)
    )
    assert set(unit_counts) == {len(units)} and set(prefix_chars + middle_chars) == {
        len(text)
    }
    assert prefix_chars.tolist() == [
        len("".join(units[:position])) for position in positions
    ]


def test_shared_passage_is_summarised_once_regardless_of_offset():
    rng, summarised_chunks = random.Random(3), []

    def summarise_spy(chunks):
        summarised_chunks.extend(chunks.to_pylist())
        return summarise(chunks)

    cache = MemoCache(summarise_spy, 1 << 20)
    passage = " ".join(random_words(rng, 5000))
    for prefix_length in range(20):
        find_split_points(
            pa.array([" ".join(random_words(rng, prefix_length)) + passage]),
            np.array([[1], [2]]),
            cache,
        )
    assert len(set(summarised_chunks)) == len(summarised_chunks) and sum(
        map(len, summarised_chunks)
    ) < 1.5 * len(passage)


def test_full_cache_keeps_recently_used_entries():
    computed_keys = []

    def identity(keys):
        computed_keys.extend(keys.to_pylist())
        return keys

    cache = MemoCache(identity, 1000)
    for n in range(100):
        keys = pa.array([b"often", b"%d" % n, b"often"], pa.large_binary())
        assert cache(keys) == keys
    cache(pa.array([b"0"], pa.large_binary()))
    assert computed_keys.count(b"often") == 1 and computed_keys.count(b"0") == 2


@pytest.mark.parametrize("sign", ["a", "日", "ab "])
def test_repetitive_text_splits_into_bounded_valid_utf8_chunks(sign):
    data, offsets = flatten_bytes(pa.array([sign * 50_000]))
    chunks = [
        chunk.tobytes().decode()
        for chunk in np.split(data, find_chunk_boundaries(data, offsets)[1:-1])
    ]
    assert (
        "".join(chunks) == sign * 50_000
        and max(map(len, chunks)) <= 4096
        and len(chunks) < 100
    )


def test_applies_custom_sentinels_and_rates_without_shuffle(spark):
    fim = FillInMiddle(7, 100, 100, "[before]", "[after]", "[gap]")
    result_df = fim.transform(
        spark.range(50).selectExpr("id AS doc_id", "'a <P> b, c' AS text")
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_multiset(result_df.select("form", fim.restored())) == {
        ("spm", "a <P> b, c"): 50
    }


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("", "b", "c"), ("|p|", "|s|", "|m|"), ("ab", "bc", "d")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddle(1, 90, 20, *marks)


def test_handles_empty_input_and_null_text(spark):
    assert collect_tuples(FillInMiddle().transform(documents(spark, []))) == []
    assert collect_tuples(FillInMiddle().transform(documents(spark, [(1, None)]))) == [
        (1, 0, "plain", None, None, "")
    ]
