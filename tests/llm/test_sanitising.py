"""Tests for PII sanitisation. All addresses, card numbers and phone numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from recordsync.llm import queries, sanitising
from recordsync.llm.sanitising import PII_ENTITY_KINDS, protected_terms, sanitise
from recordsync.sources.storage import stage
from tests.helpers import (
    collect_multiset,
    collect_dicts,
    make_df,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(extract_digits(m)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_detected_entities_match_reference_patterns(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    fragments += ["😀é", " ", "-"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12))), "a")
        for n in range(1500)
    ] + EDGE_CASE_ROWS
    rows += [
        (None, "a@b.c", "a"),
        (0, "+4111111111111111", "a"),
        *[(1500, "x 10.0.0.1", "a")] * 2,
    ]
    make_df(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.personal_data(spark, str(tmp_path))

    def build_expected_row(doc_id, text, _):
        spans = reference_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            *spans,
        )

    actual = [
        (*row[:6], *(s for s in row[6].split(",") if s and not s.startswith("term")))
        for row in collect_tuples(result_df)
    ]
    assert Counter(actual) == Counter(build_expected_row(*row) for row in rows)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_terms_are_generalised_or_removed_by_disclosure_risk(spark, nothing_is_small):
    rows = [(n, "write to the clinic about it") for n in range(10, 400)]
    rows += [
        (n, "😀 Write to Quillfeather at q@mail.example about Zebulon 77")
        for n in (1, 2, 3)
    ]
    rows += [
        (4, "Zebulon 77 is a name"),
        (5, "the Lupus clinic: write to Oakhollow about it, to oakhollow"),
    ]
    kinds = [*PII_ENTITY_KINDS, protected_terms(["lupus", "a.b"])]
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(
            sanitise(documents(spark, rows + [(6, "at")] * 50), kinds)
        )
    }
    assert rows_by_id[1]["text"] == "😀 Write to  at [EMAIL] about [NAME] [NUMBER]"
    assert [
        (span["kind"], span["start"], span["end"])
        for span in rows_by_id[1]["spans"][:2]
    ] == [
        ("term", 11, 23),
        ("email", 27, 41),
    ]
    assert (
        rows_by_id[5]["text"]
        == "the [PROTECTED] clinic: write to [NAME] about it, to [WORD]"
    )
    assert all(
        rows_by_id[doc_id]["text"] == text and not rows_by_id[doc_id]["spans"]
        for doc_id, text in (rows[0], rows[-2])
    )


def test_terms_are_scored_and_counted_regardless_of_position(spark):
    filler = " and so on" * 34
    rows = [(n, "age 42, card and so on") for n in range(10, 400)]
    rows += [
        (1, "Quillfeather, age 42, card 4111 1111 1111 1111"),
        (2, f"Oakhollow{filler} a@b.example"),
    ]
    rows += [
        (3, "Zebulon z@y.example"),
        (4, f"z@y.example{filler} Zebulon"),
        (5, f"Zebulon{filler} z@y.example"),
    ]
    rows += [(6, "card5555 5555 5555 4444 and so on")]
    text_by_id = dict(
        collect_tuples(
            sanitise(documents(spark, rows), min_support=1), "doc_id", "text"
        )
    )
    assert [text_by_id[n] for n in range(1, 7)] == [
        ", age 42, card [CARD]",
        f"{filler} [EMAIL]",
        " [EMAIL]",
        f"[EMAIL]{filler} ",
        f"{filler} [EMAIL]",
        "[CARD] and so on",
    ]


def test_term_with_single_cooccurrence_is_generalised_not_removed(spark):
    rows = [
        (1, "Quarterly zeppelin a@b.example"),
        (2, "Oakhollow o@c.example"),
        (3, "o@c.example Oakhollow"),
        (4, "x"),
    ]
    text_by_id = dict(
        collect_tuples(sanitise(documents(spark, rows)), "doc_id", "text")
    )
    assert text_by_id == {
        1: "[NAME] [WORD] [EMAIL]",
        2: " [EMAIL]",
        3: "[EMAIL] ",
        4: "x",
    }


def test_contact_directories_do_not_produce_quadratic_pair_count(spark, monkeypatch):
    staged_dfs = {}

    def stage_spy(df, purpose):
        staged_dfs[purpose] = stage(df, purpose)
        return staged_dfs[purpose]

    monkeypatch.setattr(sanitising, "stage", stage_spy)
    entries = [f"Name{n} user{n}@b.example" for n in range(500)]
    rows = [
        *enumerate(entries),
        (500, " ".join(entries)),
        (501, " ".join(entries[100:])),
    ]
    text_by_id = dict(
        collect_tuples(sanitise(documents(spark, rows)), "doc_id", "text")
    )
    assert text_by_id[0] == " [EMAIL]" and text_by_id[500] == " ".join(
        [" [EMAIL]"] * 500
    )
    assert staged_dfs["pairs"].count() <= 10 * len(entries)


@pytest.mark.parametrize("directories", [0, 12])
def test_flagged_terms_match_brute_force(spark, directories):
    rng = random.Random(8)
    words = [{f"w{int(rng.paretovariate(0.4))}" for _ in range(40)} for _ in range(300)]
    entities = [
        {f"p{int(rng.paretovariate(0.5))}@b.example" for _ in range(rng.randrange(4))}
        for _ in words
    ]
    for n in range(0, 3 * directories, 3):
        for other_id in rng.sample(range(40, 120), 8):
            words[n] |= words[other_id]
            entities[n] |= entities[other_id]
        entities[n] |= {f"p{number}@b.example" for number in rng.sample(range(60), 20)}
    rows = [(n, " ".join(sorted(words[n] | entities[n]))) for n in range(300)]
    ids = [*range(300), *range(20)]
    doc_freq = Counter(term for n in ids for term in words[n] | entities[n])
    cooccurrences = Counter(
        (entity, word) for n in ids for entity in entities[n] for word in words[n]
    )

    def score_disclosure(entity, word):
        return 1 - math.log(doc_freq[word] / cooccurrences[entity, word]) / math.log(
            len(ids) / doc_freq[entity]
        )

    expected = {
        (n, w)
        for n in ids
        for w in words[n]
        if any(score_disclosure(e, w) >= 0.7 for e in entities[n])
    }
    sanitised_rows = collect_dicts(
        sanitise(documents(spark, [rows[n] for n in ids]), generalise_from=0.7)
    )
    spans = [
        (row["doc_id"], span)
        for row in sanitised_rows
        for span in row["spans"]
        if span["kind"] == "term"
    ]
    assert (
        expected
        and {(n, rows[n][1][span["start"] : span["end"]]) for n, span in spans}
        == expected
    )


def test_long_inputs_do_not_overflow_or_hang(spark):
    rows = [
        (1, "a" * 300_000 + " @ " + "1" * 300_000 + " x@" + "y." * 50_000 + "z"),
        (2, "a@b.c " * 20_000),
    ]
    sanitised_df = sanitise(documents(spark, rows), generalise_from=2, remove_from=2)
    assert collect_multiset(sanitised_df, "text") == {
        ("a" * 300_000 + " @ " + "1" * 300_000 + " [EMAIL]",): 1,
        ("[EMAIL] " * 20_000,): 1,
    }


def test_empty_input_produces_no_rows(spark):
    assert collect_tuples(sanitise(documents(spark, []))) == []
