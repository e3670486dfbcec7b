import random

import pytest
from pyspark.sql.functions import col

from recordsync import Table, TableLoader
from recordsync.jobs import feed, relations
from recordsync.sources.csv_files import write_csv
from recordsync.sources.data_folder import DataFolder
from tests.helpers import (
    collect_multiset,
    collect_dicts,
    make_df,
    collect_tuples,
    utc,
    write_table,
)

TARGET_SCHEMA = "id string, name string, staff bigint"


@pytest.fixture
def loader(spark, tmp_path):
    return TableLoader(
        make_df(
            spark, [("a", "Ann", 1), ("b", "Bo", 2), ("", "Empty", 3)], TARGET_SCHEMA
        ),
        str(tmp_path),
    )


def reference_load(table, rows, operation):
    """Apply rows sequentially in plain Python, using the row index as a placeholder for a generated id."""
    table, statuses = dict(table), []
    for row_index, (record_id, name) in enumerate(rows):
        if name == "bad":
            statuses.append(
                "bad name"
                + (
                    "; missing id"
                    if record_id is None and operation == "update"
                    else ""
                )
            )
        elif operation == "update" and record_id not in table:
            statuses.append("missing id" if record_id is None else "id not found")
        elif operation == "insert" and record_id in table:
            statuses.append("duplicate id")
        else:
            statuses.append("updated" if record_id in table else "inserted")
            table[row_index if record_id is None else record_id] = (
                name,
                table.get(record_id, (None, None))[1],
            )
    return table, statuses


@pytest.mark.parametrize("operation", ["insert", "update", "upsert"])
def test_load_matches_sequential_reference(loader, operation):
    rng = random.Random(operation)
    ids = [None, "", "a", "a", "A", "new", "other"]
    names = [None, "", "x", "y", "bad"]
    rows = [(rng.choice(ids), rng.choice(names)) for _ in range(60)]
    expected_table, expected_statuses = reference_load(
        {id_: (name, staff) for id_, name, staff in collect_tuples(loader.read())},
        rows,
        operation,
    )

    records = [{"id": record_id, "name": name} for record_id, name in rows]
    run_time = utc("2025-01-01")
    report = loader.load(
        records,
        operation,
        7,
        rules=[(col("name") == "bad", "bad name")],
        run_time=run_time,
    )
    outcomes = sorted(
        collect_dicts(report.outcomes), key=lambda outcome: outcome["row_id"]
    )
    assert [
        outcome["action"] or outcome["error_message"] for outcome in outcomes
    ] == expected_statuses
    assert [
        (o["batch_no"], o["original_record"], o["created_date"]) for o in outcomes
    ] == [
        (row_index // 7, record, run_time) for row_index, record in enumerate(records)
    ]
    num_accepted = sum(
        status in ("inserted", "updated") for status in expected_statuses
    )
    assert (report.total_records, report.successful_records, report.failed_records) == (
        60,
        num_accepted,
        60 - num_accepted,
    )
    assert sorted(collect_tuples(report.batches, "batch_no", "total_records")) == list(
        enumerate([7] * 8 + [4])
    )
    row_id_by_new_id = {
        o["record_id"]: o["row_id"]
        for o in outcomes
        if o["success"] and o["original_record"]["id"] is None
    }
    actual_rows = collect_tuples(loader.read())
    assert len(actual_rows) == len(expected_table)
    assert {
        row_id_by_new_id.get(id_, id_): (name, staff)
        for id_, name, staff in actual_rows
    } == expected_table

    loader.load(records, operation, rules=[(col("name") == "bad", "bad name")])
    assert collect_multiset(loader.read()) == dict.fromkeys(actual_rows, 1)


@pytest.mark.parametrize(
    "arguments",
    [
        {"operation": "delete"},
        {"operation": "Upsert"},
        {"batch_size": 0},
        {"batch_size": -1},
        {"order_by": "id"},
    ],
)
def test_rejects_invalid_arguments_even_with_empty_input(loader, tmp_path, arguments):
    with pytest.raises(ValueError):
        loader.load([], **arguments)
    assert list(tmp_path.iterdir()) == []


def test_unknown_fields_raise_and_cast_errors_fail_only_their_row(loader):
    with pytest.raises(ValueError, match="colour"):
        loader.load([{"id": "a", "colour": "red"}], "update")
    report = loader.load(
        [{"id": "a", "staff": "12"}, {"id": "b", "staff": "many"}], "update"
    )
    assert collect_tuples(report.failures, "original_record.id", "error_message") == [
        ("b", "bad staff")
    ]
    assert sorted(collect_tuples(loader.read(), "id", "staff")) == [
        ("", 3),
        ("a", 12),
        ("b", 2),
    ]


def test_non_string_keys_are_not_generated(spark, tmp_path):
    loader = TableLoader(
        make_df(spark, [(1, "x")], "number int, success string"),
        str(tmp_path),
        key="number",
    )
    report = loader.load(
        make_df(spark, [(None, "y"), (2, "z")], "number int, success string"), "upsert"
    )
    assert collect_tuples(report.failures, "error_message") == [("missing id",)]
    assert sorted(collect_tuples(loader.read())) == [(1, "x"), (2, "z")]


def test_retry_reprocesses_only_failed_rows_with_same_operation(spark, loader):
    report = loader.load(
        [
            {"id": "a", "name": "1"},
            {"id": "late", "name": "2"},
            {"id": "never", "name": "3"},
        ],
        "update",
    )
    loader.load([{"id": "late"}], "insert")
    retry_report = loader.retry(report)
    assert sorted(
        collect_tuples(
            retry_report.outcomes, "row_id", "attempt", "operation", "success"
        )
    ) == [
        (1, 2, "update", True),
        (2, 2, "update", False),
    ]
    assert ("late", "2", None) in collect_tuples(loader.read())
    assert collect_multiset(Table(spark, report.load.folder).read(), "attempt") == {
        (1,): 3,
        (2,): 2,
    }


def test_records_with_different_fields_can_only_be_inserted(loader):
    records = [{"id": "x", "name": "X"}, {"staff": 7}]
    with pytest.raises(ValueError, match="same keys"):
        loader.load(records, "upsert")
    assert loader.load(records, "insert").successful_records == 2
    assert {("X", None), (None, 7)} < set(
        collect_tuples(loader.read(), "name", "staff")
    )


def test_subsequent_insert_is_append_only(loader):
    loader.load([{"id": "a", "name": "first"}], "update")
    paths_before = loader.records.paths()
    loader.load(
        [{"id": "new", "colour": "red"}, {"id": "a", "colour": "blue"}],
        "insert",
        add_fields=True,
    )
    *existing_paths, new_path = loader.records.paths()
    assert existing_paths == paths_before and collect_tuples(
        loader.records.read([new_path]), "id"
    ) == [("new",)]
    assert sorted(collect_tuples(loader.read())) == [
        ("", "Empty", 3, None),
        ("a", "first", 1, None),
        ("b", "Bo", 2, None),
        ("new", None, None, "red"),
    ]


def test_interrupted_load_leaves_table_unchanged(loader, monkeypatch):
    loader.load([{"id": "a", "name": "first"}], "update")
    rows_before = collect_multiset(loader.read())

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(loader.records, "commit", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        loader.load([{"id": "a", "name": "second"}], "update")
    assert collect_multiset(loader.read()) == rows_before


def test_feed_insert_is_idempotent(spark, data_dir, tmp_path):
    accounts_df = DataFolder(spark, data_dir).records("Account")
    num_inserted = (
        feed.load_insert(spark, data_dir, str(tmp_path)).where("success").count()
    )
    assert (
        feed.load_insert(spark, data_dir, str(tmp_path)).where("success").count() == 0
    )
    target_df = TableLoader(accounts_df, str(tmp_path)).read()
    assert (
        target_df.count()
        == target_df.select("id").distinct().count()
        == accounts_df.count() + num_inserted
    )
    assert accounts_df.exceptAll(target_df).isEmpty()


def test_file_load_upserts_valid_rows_and_quarantines_invalid_rows(
    spark, data_dir, tmp_path
):
    rows = [
        (1, "x", " padded\n", " 12 "),
        (2, "x", " ", "1.0"),
        (3, None, "new", None),
        (None, "y", "no row id", None),
    ]
    feed_schema = DataFolder(spark, data_dir).table("account_feed").schema
    feed_df = make_df(
        spark, rows, "row_id bigint, id string, name string, employees string"
    ).to(feed_schema)
    write_csv(feed_df.union(feed_df), f"{tmp_path}/csv")
    outcomes_df = feed.load_from_files(
        spark, data_dir, f"{tmp_path}/csv", f"{tmp_path}/out"
    )
    assert sorted(collect_tuples(outcomes_df)) == [
        (1, " padded\n", True, None, "inserted"),
        (2, " ", False, "missing name; bad employees", None),
        (3, "new", True, None, "inserted"),
    ]
    assert collect_tuples(
        Table(spark, tmp_path / "out/quarantine").read(), "row_id", "employees"
    ) == [(2, "1.0")]
    assert collect_multiset(
        Table(spark, tmp_path / "out/malformed").read(), "name"
    ) == {("no row id",): 2}
    assert collect_tuples(
        Table(spark, tmp_path / "out/records").read().where("id = 'x'"), "employees"
    ) == [(12,)]


def test_rollup_writes_totals_to_new_account_fields(spark, data_dir, tmp_path):
    outcomes_df = relations.rollup_write_back(spark, data_dir, str(tmp_path))
    accounts_df = Table(spark, tmp_path / "records").read()
    assert collect_multiset(
        accounts_df.where("won_count IS NOT NULL"), "id", "won_count", "won_amount"
    ) == collect_multiset(
        outcomes_df.where("success"), "account_id", "won_count", "won_amount"
    )
    assert accounts_df.count() == DataFolder(spark, data_dir).records("Account").count()


def test_migration_remaps_contact_foreign_keys_with_deterministic_ids(
    spark, data_dir, tmp_path
):
    def read_output(table_name):
        return collect_dicts(Table(spark, tmp_path / table_name).read())

    first_result = collect_multiset(
        relations.migrate_with_new_ids(spark, data_dir, str(tmp_path))
    )
    assert (
        collect_multiset(relations.migrate_with_new_ids(spark, data_dir, str(tmp_path)))
        == first_result
    )
    id_map = {
        (row["object_name"], row["old_id"]): row["new_id"]
        for row in read_output("id_map")
    }
    assert len(set(id_map.values()) - {old_id for _, old_id in id_map}) == len(id_map)
    accounts = read_output("accounts")
    assert {row["id"] for row in accounts} == {
        id_ for (object_name, _), id_ in id_map.items() if object_name == "Account"
    }
    assert all(row["parent_id"] is None for row in accounts)
    migrated_by_id = {row["id"]: row for row in read_output("contacts")}
    failed_ids = {row["id"] for row in read_output("failed_contacts")}
    for contact in collect_dicts(DataFolder(spark, data_dir).records("Contact")):
        new_account_id = id_map.get(("Account", contact["account_id"]))
        if contact["account_id"] is not None and new_account_id is None:
            failed_ids.remove(contact["id"])
        else:
            new_id = id_map["Contact", contact["id"]]
            assert migrated_by_id.pop(new_id) == contact | {
                "id": new_id,
                "account_id": new_account_id,
            }
    assert not migrated_by_id and not failed_ids


def test_upsert_by_external_key_creates_each_account_once(spark, tmp_path):
    existing_accounts = [("a", "K1"), ("b", "shared"), ("c", "shared")]
    write_table(
        tmp_path,
        "accounts",
        [
            {"id": id_, "external_key": key, "name": "old"}
            for id_, key in existing_accounts
        ],
    )
    keys = ["K1", "k1", "k1", "shared", None]
    rows = [
        {"row_id": row_id, "id": "b", "external_key": key, "name": f"row {row_id}"}
        for row_id, key in enumerate(keys)
    ]
    write_table(tmp_path, "account_feed", rows)

    def run_upsert():
        outcomes_df = feed.load_upsert_by_external_key(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        outcome_rows = sorted(
            collect_tuples(outcomes_df, "row_id", "action", "error_message")
        )
        return [action or message for _, action, message in outcome_rows], Table(
            spark, tmp_path / "out/records"
        ).read()

    expected_errors = ["shared external key", "missing external key"]
    statuses, accounts_df = run_upsert()
    assert statuses == ["updated", "inserted", "updated", *expected_errors]
    assert collect_multiset(accounts_df, "external_key", "name") == {
        ("K1", "row 0"): 1,
        ("k1", "row 2"): 1,
        ("shared", "old"): 2,
    }
    rerun_statuses, rerun_df = run_upsert()
    assert rerun_statuses == ["updated"] * 3 + expected_errors and collect_multiset(
        rerun_df, "id", "name"
    ) == collect_multiset(accounts_df, "id", "name")


def test_merges_duplicate_contacts_unless_names_conflict(spark, tmp_path):
    # These contacts are synthetic test data.
    contacts = [
        ("kept", "Lee", "ann@x.example", None),
        ("older", " lee", "ANN@x.example", "1"),
        ("newer", None, "ann@x.example", "2"),
        ("stranger", "Roy", "none@x.example", None),
        ("another", "Kim", "none@x.example", "3"),
        ("alone", "Day", None, None),
    ]
    days = [utc(f"2025-01-0{day}") for day in range(1, 7)]
    columns = ("id", "last_name", "email", "phone", "created_date", "modified_date")
    write_table(
        tmp_path,
        "contacts",
        [
            dict(zip(columns, (*contact, day, day)))
            for contact, day in zip(contacts, days)
        ],
    )
    merged_df = relations.merge_duplicate_contacts(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert sorted(collect_tuples(merged_df, "id", "group_size", "needs_review")) == [
        ("kept", 3, False),
        ("stranger", 2, True),
    ]
    updates_df = Table(spark, tmp_path / "out/updates").read()
    assert collect_tuples(updates_df, "id", "last_name", "email", "phone") == [
        ("kept", "Lee", "ann@x.example", "2")
    ]
    assert sorted(
        collect_tuples(Table(spark, tmp_path / "out/redirects").read(), "id", "keep_id")
    ) == [
        ("newer", "kept"),
        ("older", "kept"),
    ]


def test_retry_skips_superseded_rows(spark, loader):
    rows = [{"id": "a", "name": "stale"}, {"id": "a", "name": "fresh"}]
    report = loader.load(rows, "update", rules=[(col("name") == "stale", "locked")])
    retry_report = loader.retry(report, rules=[])
    assert retry_report.total_records == 0 and collect_tuples(
        retry_report.held_back, "row_id", "superseded_by"
    ) == [(0, 1)]
    assert collect_tuples(loader.read().where("id = 'a'"), "name") == [("fresh",)]


def test_undo_restores_only_fields_without_later_changes(spark, tmp_path):
    write_table(
        tmp_path,
        "accounts",
        [{"id": "a", "name": "old", "industry": "old"}, {"id": "b", "name": "b"}],
    )
    changes = [("bad", "2025-11-01"), ("newer", "2025-12-02")]
    rows = [
        {"row_id": row_id, "id": "a", "name": name, "received_at": utc(day)}
        for row_id, (name, day) in enumerate(changes)
    ]
    write_table(tmp_path, "account_feed", rows)
    accounts_df = feed.load_undo(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(collect_tuples(accounts_df)) == [
        ("a", "newer", "old", None, 1, 1),
        ("b", "b", None, None, 0, 0),
    ]
    assert collect_tuples(Table(spark, tmp_path / "out/conflicts").read()) == [
        ("a", "name", "old", "bad", "newer")
    ]
