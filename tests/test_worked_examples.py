"""Run jobs on a small synthetic dataset and compare their output with hand-computed rows."""

import pytest

from recordsync.cli import discover_jobs
from tests.helpers import collect_tuples, utc, write_table

DAY = "2025-10-10"


def accepted(record_id):
    return {"success": True, "id": record_id}


def response(response_id, load_id, time_of_day, results):
    sent_at = utc(f"{DAY}T{time_of_day}")
    return response_id, load_id, 1, 0, sent_at, sent_at, None, results


def person(last_name, email, **extra_fields):
    return {"last_name": last_name, "email": email, "account_id": "a", **extra_fields}


TABLES = {
    "accounts": [
        {
            "id": "a",
            "name": "Edited",
            "external_key": "k",
            "modified_date": utc("2025-10-05"),
        },
        {"id": "b", "parent_id": "gone", "modified_date": utc("2025-10-05")},
    ],
    "contacts": [
        person("Ash", " ASH@example.org", id="old", created_date=utc("2025-01-01")),
        person("Birch", "birch@example.org", id="made", created_date=utc("2025-10-11")),
        {"id": "stray", "account_id": "gone", "created_date": utc("2025-01-01")},
    ],
    "opportunities": [{"id": "deal", "account_id": "A"}],
    "object_describes": [
        (
            1,
            "Lead",
            utc(DAY),
            [{"name": "Age", "type": "int"}, {"name": "Fax", "type": "phone"}],
        ),
        (
            2,
            "Lead",
            utc(DAY),
            [{"name": "Age", "type": "double"}, {"name": "Web", "type": "url"}],
        ),
    ],
    "account_feed": [
        {
            "row_id": 1,
            "id": "a",
            "name": "Stale",
            "changed_at": "2025-10-01T00:00:00Z",
            "received_at": utc(DAY),
        },
        {"row_id": 2, "id": "b", "name": "Fresh", "received_at": utc(DAY)},
        {
            "row_id": 3,
            "external_key": "grandchild",
            "parent_key": "child",
            "received_at": utc(DAY),
        },
        {
            "row_id": 4,
            "external_key": "child",
            "parent_key": "k",
            "received_at": utc(DAY),
        },
        {
            "row_id": 5,
            "external_key": "loop",
            "parent_key": "loop",
            "received_at": utc(DAY),
        },
    ],
    "load_jobs": [(1, "upsert", None, utc(DAY)), (2, None, None, utc(DAY))],
    "load_rows": [
        person("Ash", "ash@example.org", row_id=10, load_id=1),
        person("Cedar", None, row_id=11, load_id=1, id="old"),
        person(None, None, row_id=12, load_id=1, id="other"),
        person("Birch", "birch@example.org", row_id=20, load_id=2),
    ],
    # Load 1 has two responses; load 2 has none.
    "bulk_results": [
        response(
            1, 1, "09:10", [accepted("first"), accepted("old"), {"success": False}]
        ),
        response(
            2,
            1,
            "10:20",
            [
                accepted("second"),
                accepted("old"),
                {"errors": [{"message": "Over 80: Name"}]},
            ],
        ),
    ],
    "result_pages": [{"page_id": 1, "fetched_at": utc(f"{DAY}T10:59")}] * 2,
}

EXPECTED = {
    "load_conflicts": ("row_id id changed_fields", [(1, "a", "name")]),
    "service_call_usage": (
        "pages_fetched batches_sent period_calls",
        [(0, 1, 1), (1, 1, 3)],
    ),
    "schema_drift": (
        "field_name change old_type new_type",
        [
            ("Age", "retyped", "int", "double"),
            ("Fax", "removed", "phone", None),
            ("Web", "added", None, "url"),
        ],
    ),
    "load_verify": (
        "record_id row_id problem",
        [("old", 11, "different"), ("second", 10, "missing")],
    ),
    "load_in_doubt_check": ("row_id match_count contact_id", [(20, 1, "made")]),
    "load_match_existing": (
        "row_id action contact_id",
        [(10, "update", "old"), (20, "insert", None)],
    ),
    "load_double_creates": (
        "load_id pos extra_id kept_id",
        [(1, 0, "first", "second")],
    ),
    "load_error_breakdown": (
        "cause error_count example",
        [("Over #", 1, "Over 80: Name")],
    ),
    "load_parent_first": (
        "external_key wave",
        [("child", 0), ("grandchild", 1), ("loop", None)],
    ),
    "orphan_references": (
        "id missing_id shared_by",
        [("b", "gone", 2), ("deal", "A", 1), ("stray", "gone", 2)],
    ),
    "hot_parent_keys": ("account_id row_estimate", [("a", 4)]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, folder, job):
    columns, expected_rows = EXPECTED[job]
    assert (
        sorted(collect_tuples(discover_jobs()[job](spark, folder), *columns.split()))
        == expected_rows
    )
