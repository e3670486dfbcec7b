"""Tests that load log audits limit shuffle volume and still handle nulls, duplicates and empty inputs.

All loads, responses and contacts are synthetic test data.
"""

from collections import Counter

import pytest

from recordsync import DataFolder, LoadLog
from recordsync.jobs import loads
from recordsync.operators import key_filter
from recordsync.operators.outcomes import BATCH_KEYS, get_latest_responses
from recordsync.operators.recovery import find_duplicate_creates
from recordsync.sources.schemas import RESULTS_TYPE
from tests.helpers import collect_multiset, make_df, measure_shuffle, utc, write_table

RESPONSES_SCHEMA = f"response_id bigint, load_id bigint, attempt int, batch_no int, results {RESULTS_TYPE}"


def accepted(*record_ids):
    return [{"success": True, "id": record_id} for record_id in record_ids]


def write_log(folder, rows, batch_results, contacts=()):
    """Write two loads (batch size 100, load 2 submitted first). ``batch_results`` is keyed by (load_id, batch_no)."""
    jobs = [
        {"load_id": n, "batch_size": 100, "submitted_at": utc(f"2026-01-0{3 - n}")}
        for n in (1, 2)
    ]
    responses = [
        {
            "response_id": n,
            "load_id": load_id,
            "attempt": 1,
            "batch_no": batch_no,
            "results": results,
        }
        for n, ((load_id, batch_no), results) in enumerate(batch_results.items())
    ]
    write_table(folder, "load_jobs", jobs)
    write_table(
        folder,
        "load_rows",
        [dict(zip(("row_id", "load_id", "last_name"), row)) for row in rows],
    )
    write_table(folder, "bulk_results", responses)
    write_table(
        folder,
        "contacts",
        [dict(zip(("id", "last_name"), contact)) for contact in contacts],
    )
    return str(folder)


def test_duplicate_creates_shuffles_only_batches_with_multiple_responses(
    spark, nothing_is_small
):
    responses = [(n, 1, 1, n, accepted(f"first {n}")) for n in range(2000)]
    responses += [(2000 + n, 1, 1, n, accepted(f"second {n}")) for n in range(20)]
    duplicates_df = find_duplicate_creates(make_df(spark, responses, RESPONSES_SCHEMA))
    assert 40 <= measure_shuffle(duplicates_df, "results")[0] < 400
    assert collect_multiset(duplicates_df) == Counter(
        (1, 1, n, 0, f"first {n}", f"second {n}") for n in range(20)
    )


def test_duplicate_creates_is_exact_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MOST_BLOCKS", 1)
    responses = [(n, 1, 1, n % 2000, accepted(str(n))) for n in range(3000)]
    duplicates_df = find_duplicate_creates(make_df(spark, responses, RESPONSES_SCHEMA))
    assert collect_multiset(duplicates_df) == Counter(
        (1, 1, n, 0, str(n), str(2000 + n)) for n in range(1000)
    )


def test_duplicate_creates_handles_nulls_duplicates_and_empty_input(
    spark, nothing_is_small
):
    responses = [
        *[(1, 1, 1, 0, accepted("a", "b", "c", "d"))] * 2,
        (2, 1, 1, 0, [*accepted("A", "b", None), None]),
        (3, 1, 1, 0, None),
        (4, 1, 1, 0, []),
        (5, 1, 2, 0, accepted("another attempt")),
        # Batch keys containing a null never match, even though these two keys have the same hash.
        (6, 1, None, 7, accepted("x")),
        (7, 1, 7, None, accepted("y")),
        (8, 1, 7, None, accepted("z")),
    ]
    assert collect_multiset(
        find_duplicate_creates(make_df(spark, responses, RESPONSES_SCHEMA))
    ) == {(1, 1, 0, 0, "a", "A"): 1}
    assert not collect_multiset(
        find_duplicate_creates(make_df(spark, [], RESPONSES_SCHEMA))
    )


def test_latest_responses_skips_shuffle_for_single_response_batches(
    spark, nothing_is_small
):
    responses = [(n, 1, 1, n % 2000, accepted(str(n))) for n in range(2020)]
    latest_df = get_latest_responses(make_df(spark, responses, RESPONSES_SCHEMA), 1)
    assert 20 <= measure_shuffle(latest_df, "results")[0] < 100
    assert collect_multiset(latest_df, "batch_no", "response_id") == Counter(
        (n % 2000, n) for n in range(20, 2020)
    )


def test_latest_responses_handles_nulls_duplicates_and_empty_input(
    spark, nothing_is_small
):
    responses = [
        *[(1, 1, 1, 0, accepted("a"))] * 2,
        (2, 1, 1, 1, accepted("b")),
        (3, 1, 1, 1, None),
        (4, 1, 2, 1, accepted("another attempt")),
        (None, 1, 1, 2, []),
        (5, None, 1, 7, accepted("x")),
        (6, 7, 1, None, accepted("y")),
        (7, 7, 1, None, accepted("z")),
    ]
    latest_df = get_latest_responses(make_df(spark, responses, RESPONSES_SCHEMA), 1)
    expected = [(1, 0, 1), (1, 1, 3), (1, 2, None), (None, 7, 5), (7, None, 7)]
    assert collect_multiset(latest_df, *BATCH_KEYS, "response_id") == Counter(expected)
    assert get_latest_responses(
        make_df(spark, responses, RESPONSES_SCHEMA), 3
    ).isEmpty()


def test_verify_shuffles_only_compared_values(spark, nothing_is_small, tmp_path):
    rows = [(n, 1, f"name {n}") for n in range(3000)]
    batch_results = {
        (1, batch_no): accepted(*map(str, range(100))) for batch_no in range(30)
    }
    contacts = [("1", "name 1"), *((str(n), f"name {2900 + n}") for n in range(2, 100))]
    mismatches_df = loads.load_verify(
        spark, write_log(tmp_path, rows, batch_results, contacts)
    )
    assert 200 <= measure_shuffle(mismatches_df, "last_name")[0] < 500
    assert collect_multiset(mismatches_df) == Counter(
        [("0", 2900, "missing"), ("1", 2901, "different")]
    )


@pytest.mark.parametrize("overwritten", [0, 50])
def test_verify_handles_nulls_and_duplicate_ids(
    spark, nothing_is_small, tmp_path, overwritten
):
    rows = [
        (None, 1, "x"),
        (1, 1, None),
        (2, 1, None),
        (3, 1, ""),
        *[(4, 1, "x")] * 2,
        (5, 1, "x"),
        (6, 1, "x"),
    ]
    rows += [(100 + n, 2, "sent earlier") for n in range(overwritten)]
    batch_results = {
        (1, 0): accepted(
            "no row id",
            "nulls",
            "gone",
            "blank",
            "copied",
            "copied",
            None,
            "stored twice",
        ),
        (2, 0): accepted(*["nulls"] * overwritten),
    }
    contacts = [
        ("nulls", None),
        ("blank", None),
        ("copied", "X"),
        (None, "y"),
        *[("stored twice", "y")] * 2,
    ]
    assert collect_multiset(
        loads.load_verify(spark, write_log(tmp_path, rows, batch_results, contacts))
    ) == {
        ("gone", 2, "missing"): 1,
        ("blank", 3, "different"): 1,
        ("copied", 4, "different"): 2,
        ("stored twice", 6, "different"): 2,
    }


@pytest.mark.parametrize("rows", [[], [(1, 1, "unanswered")]])
def test_verify_without_accepted_rows(spark, nothing_is_small, tmp_path, rows):
    assert not collect_multiset(
        loads.load_verify(spark, write_log(tmp_path, rows, {}, [("a", "x")]))
    )


def test_successes_shuffles_values_once(spark, nothing_is_small, tmp_path):
    rows = [(n, 1, f"name {n}") for n in range(500)]
    batch_results = {
        (1, batch_no): accepted(*map(str, range(100))) for batch_no in range(5)
    }
    successes_df = loads.load_successes(spark, write_log(tmp_path, rows, batch_results))
    assert measure_shuffle(successes_df, "last_name")[0] == 500
    assert collect_multiset(successes_df) == Counter(
        (n, 1, str(n % 100), None, f"name {n}", None) for n in range(500)
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(1, 1, None), (2, 1, ""), (3, 2, "c")], id="null text"),
        pytest.param([(None, 1, "a"), (2, 1, "b"), (3, 2, "c")], id="null id"),
        pytest.param([(1, 1, "a"), (1, 1, "a"), (3, 2, "c")], id="copied row"),
        pytest.param([(1, 1, "a"), (2, 1, "b"), (1, 2, "c")], id="id in two loads"),
        pytest.param([], id="no rows"),
    ],
)
def test_successes_handles_nulls_duplicate_ids_and_empty_input(
    spark, nothing_is_small, tmp_path, rows
):
    folder = write_log(
        tmp_path, rows, {(1, 0): accepted("x", None), (2, 0): accepted("z")}
    )
    expected = Counter(
        (*row, record_id) for row, record_id in zip(rows, ["x", None, "z"])
    )
    assert (
        collect_multiset(
            loads.load_successes(spark, folder),
            "row_id",
            "load_id",
            "last_name",
            "record_id",
        )
        == expected
    )


def test_large_log_row_numbering_uses_all_shuffle_partitions(
    spark, nothing_is_small, setting, tmp_path
):
    log = LoadLog.read(
        DataFolder(spark, write_log(tmp_path, [(n, 1) for n in range(500)], {}))
    )
    with setting("spark.sql.shuffle.partitions", "13"):
        assert log.batched().rdd.getNumPartitions() == 13
