import json
import os
from decimal import Decimal

import pytest

from recordsync import Connector, Table
from recordsync.operators.paths import Relation
from tests.canned_service import StubService
from tests.helpers import collect_dicts, make_df, collect_tuples, utc, write_table


def pages(*record_lists):
    total = sum(map(len, record_lists))
    return [
        json.dumps(
            {
                "totalSize": total,
                "done": page_number == len(record_lists),
                "records": records,
            }
        )
        for page_number, records in enumerate(record_lists, 1)
    ]


@pytest.fixture
def service(tmp_path):
    return StubService(tmp_path / "calls")


def test_login_failure_is_raised_immediately(spark):
    def fail_login():
        raise PermissionError

    with pytest.raises(PermissionError):
        Connector(spark, fail_login)


def test_descriptions_are_cached_until_cleared(spark, service):
    connector = Connector(spark, service)
    for _ in range(2):
        connector.describe("Deal")
    connector.clear_caches()
    with pytest.raises(ValueError, match="Colour"):
        connector.extract("Deal", ["Colour"])
    assert service.calls("describe") == [["Deal"], ["Deal"]]


SELECT = "SELECT Name, Amount FROM Deal WHERE (Open = true) AND "
FIRST_RANGE_QUERY = (
    SELECT + "(CreatedDate < 2024-01-02T00:00:00.000Z OR CreatedDate = null)"
)
MIDDLE_RANGE_QUERY = (
    SELECT
    + "(CreatedDate >= 2024-01-02T00:00:00.000Z) AND (CreatedDate < 2024-01-03T00:00:00.000Z)"
)
LAST_RANGE_QUERY = SELECT + "(CreatedDate >= 2024-01-03T00:00:00.000Z)"


@pytest.fixture
def deals(service):
    service.limits = ("2024-01-01T00:00:00.000+0000", "2024-01-04T00:00:00.900Z")
    service.answers = {
        FIRST_RANGE_QUERY: pages(
            [{"attributes": {}, "Name": "a", "Amount": 1}],
            [{"Name": "flaky", "Amount": 1.55}],
        ),
        MIDDLE_RANGE_QUERY: pages([]),
        LAST_RANGE_QUERY: pages([{"Name": "c", "Amount": None}]),
    }
    return service


def extract_deals(spark, service, **options):
    return Connector(spark, service).extract(
        "Deal", ["Name", "Amount"], "Open = true", "CreatedDate", 3, **options
    )


def test_extract_fetches_ranges_once_on_executors_and_applies_schema(spark, deals):
    result_df = extract_deals(spark, deals)
    assert (
        result_df.dtypes == [("Name", "string"), ("Amount", "decimal(8,1)")]
        and result_df.count() == 3
    )
    assert sorted(collect_tuples(result_df)) == [
        ("a", Decimal("1.0")),
        ("c", None),
        ("flaky", Decimal("1.6")),
    ]
    assert deals.calls("fetch") == sorted(
        [
            [FIRST_RANGE_QUERY, 0],
            [FIRST_RANGE_QUERY, 1],
            [MIDDLE_RANGE_QUERY, 0],
            [LAST_RANGE_QUERY, 0],
        ]
    )
    assert deals.calls("bounds") == [
        ["SELECT MIN(CreatedDate), MAX(CreatedDate) FROM Deal WHERE (Open = true)"]
    ]
    assert os.getpid() not in deals.pids("fetch")


def test_extract_partitions_by_time_field_and_types_parent_fields_when_empty(
    spark, service
):
    select = "SELECT Id, Owner.Amount, Owner.Boss.Name FROM Deal WHERE "
    service.limits = ("09:00:00.000Z", "10:00:01.000Z")
    service.answers = {
        select + "(CallTime < 09:30:00.000Z OR CallTime = null)": pages([]),
        select + "(CallTime >= 09:30:00.000Z)": pages([]),
    }
    fields = ["Id", "Owner.Amount", "Owner.Boss.Name"]
    relations = {"Deal": {"Owner": Relation("OwnerId", "User")}}
    result_df = Connector(spark, service).extract(
        "Deal", fields, None, "CallTime", 2, relations=relations
    )
    assert (
        result_df.dtypes == list(zip(fields, ["string", "decimal(8,1)", "string"]))
        and collect_tuples(result_df) == []
    )


def test_empty_extract_has_requested_fields(spark, service):
    service.answers = {"SELECT CreatedDate, Id FROM Deal": pages([])}
    result_df = Connector(spark, service).extract(
        "Deal", ["CreatedDate", "Id"], partition_field="Id"
    )
    assert (
        result_df.dtypes == [("CreatedDate", "timestamp"), ("Id", "string")]
        and collect_tuples(result_df) == []
    )


def test_query_uses_inferred_or_explicit_schema(spark, service):
    owner = {"attributes": {"type": "User"}, "Name": "Ann"}
    service.answers = {
        "some text": pages(
            [{"attributes": {}, "N": 1, "Fax": None, "Owner": owner}],
            [{"N": 1.5, "Fax": None, "Owner": None}],
        ),
        "nothing": pages([]),
    }
    connector = Connector(spark, service)
    assert sorted(
        collect_dicts(connector.query("some text")), key=lambda row: row["N"]
    ) == [
        {"Fax": None, "N": 1.0, "Owner": {"Name": "Ann"}},
        {"Fax": None, "N": 1.5, "Owner": None},
    ]
    assert sorted(collect_tuples(connector.query("some text", "N string"))) == [
        ("1",),
        ("1.5",),
    ]
    assert connector.query("nothing").columns == ["Id"]


def test_parent_fields_can_be_extracted_with_explicit_boundaries(spark, service):
    select = "SELECT Id, Owner.Name FROM Deal WHERE "
    service.answers = {
        select
        + "(Name < 'M' OR Name = null)": pages(
            [{"Id": "a", "Owner": {"attributes": {}, "Name": "Ann"}}]
        ),
        select + "(Name >= 'M')": pages([{"Id": "b", "Owner": None}]),
    }
    result_df = Connector(spark, service).extract(
        "Deal", ["Id", "Owner.Name"], partition_field="Name", cuts=["M"]
    )
    assert sorted(collect_tuples(result_df, "Id", "`Owner.Name`")) == [
        ("a", "Ann"),
        ("b", None),
    ]


def test_mirror_syncs_incrementally_without_missing_concurrent_changes(
    spark, service, tmp_path
):
    def make_record(record_id, name, day):
        return {
            "Id": record_id,
            "Name": name,
            "ModifiedDate": f"2025-01-0{day}T00:00:00.000Z",
        }

    def refresh(pre_extract_watermark, fields=("Name",)):
        service.limits = (None, pre_extract_watermark)
        return sorted(
            collect_tuples(
                Connector(spark, service).mirror("Deal", fields, str(tmp_path)),
                "id",
                "name",
                "action",
            )
        )

    full_query = "SELECT Id, Name, ModifiedDate FROM Deal"
    watermark_filter = " WHERE (ModifiedDate >= 2025-01-02T00:00:00.000Z)"
    service.answers = {
        full_query: pages(
            [make_record("a", "Ann", 1), make_record("b", "Bo", 2)],
            [make_record("b", "Bob", 4)],
        ),
        full_query
        + watermark_filter: pages(
            [
                make_record("a", None, 3),
                make_record("b", "Bob", 4),
                make_record("c", "Cy", 2),
            ]
        ),
        "SELECT Id, ModifiedDate FROM Deal" + watermark_filter: pages([]),
    }
    assert refresh("2025-01-02T00:00:00.000+0000") == [
        ("a", "Ann", "inserted"),
        ("b", "Bob", "inserted"),
    ]
    assert refresh(None) == [
        ("a", None, "updated"),
        ("b", "Bob", "updated"),
        ("c", "Cy", "inserted"),
    ]
    with pytest.raises(ValueError, match="other fields"):
        refresh(None, fields=())


def make_named_records(*names, with_id=True):
    return [{"Id": "known" if with_id else None, "Name": name} for name in names]


def verdicts(report):
    return [
        row[1:]
        for row in sorted(
            collect_tuples(
                report.outcomes,
                "row_id",
                "status",
                "record_id",
                "error_message",
                "fault",
            )
        )
    ]


def test_batch_failures_are_isolated_and_retry_sends_only_failed_rows(spark, service):
    connector = Connector(spark, service, concurrency=2)
    report = connector.load(
        "Deal",
        make_named_records(
            "a", "locked once", "times out once", "b", "swallowed", "c", "invalid"
        ),
        "update",
        2,
    )
    assert verdicts(report) == [
        ("accepted", "id of a", None, None),
        ("rejected", None, "locked once; Unknown error", None),
        *[("in_doubt", None, None, "TimeoutError: no answer")] * 2,
        *[("in_doubt", None, None, "not one result per record")] * 2,
        ("rejected", None, "invalid; Unknown error", None),
    ]
    assert (
        list(report.counts().values()) == [7, 1, 6, 4] and report.failures.count() == 6
    )
    assert len(service.calls("submit")) == 4 and os.getpid() not in service.pids(
        "submit"
    )

    retry_report = connector.retry(report, batch_size=3)
    assert (
        retry_report.attempt,
        retry_report.total_records,
        retry_report.successful_records,
    ) == (2, 6, 3)
    assert ["update", ["locked once", "times out once", "b"]] in service.calls("submit")


@pytest.mark.parametrize(
    ("operation", "with_id", "resent"),
    [("insert", True, False), ("upsert", False, False), ("upsert", True, True)],
)
def test_task_failure_does_not_resubmit_completed_batches_or_inserts(
    spark, service, tmp_path, operation, with_id, resent
):
    def run_load():
        records = make_named_records("a", "kills the task", "b", with_id=with_id)
        return Connector(spark, service, concurrency=1).load(
            "Deal", records, operation, 1, folder=f"{tmp_path}/load"
        )

    with pytest.raises(Exception, match="Python worker exited"):
        run_load()
    report = run_load()
    assert [status for status, *_ in verdicts(report)] == [
        "accepted",
        "accepted" if resent else "in_doubt",
        "accepted",
    ]
    assert [names for _, names in service.calls("submit")] == [
        ["a"],
        ["b"],
        *[["kills the task"]] * (1 + resent),
    ]
    if operation == "insert":
        assert Connector(spark, service).retry(report).total_records == 0
        assert (
            Connector(spark, service)
            .retry(report, risk_duplicates=True)
            .successful_records
            == 1
        )


def test_dataframe_load_respects_order_by(spark, service, setting):
    df = make_df(
        spark, [(30, "c"), (10, "a"), (20, "b"), (10, "a")], "place int, Name string"
    ).repartition(3)
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        report = Connector(spark, service).load(
            "Deal", df, batch_size=2, order_by="place"
        )
    assert service.calls("submit") == [["insert", ["a", "b"]], ["insert", ["c"]]]
    assert sorted(
        collect_tuples(report.successes, "row_id", "original_record.Name")
    ) == [(10, "a"), (20, "b"), (30, "c")]


@pytest.mark.parametrize(
    ("consecutive", "batches"),
    [(False, [3, 0, 4, 1, 2, 5]), (True, [0, 1, 2, 3, 4, 5])],
)
def test_all_rows_for_a_record_are_applied_in_order(
    spark, service, consecutive, batches
):
    rows = [
        ("a", "slow"),
        ("b", "only b"),
        ("a", "second a"),
        (None, "new"),
        (None, "newer"),
        ("a", "last a"),
    ]
    records = [{"Id": key, "Name": name} for key, name in rows]
    report = Connector(spark, service).load(
        "Deal", records, "upsert", 1, consecutive=consecutive
    )
    applied = [name for _, (name,) in service.calls("applied")]
    assert [name for name in applied if ("a", name) in rows] == [
        "slow",
        "second a",
        "last a",
    ] and len(applied) == 6
    assert sorted(collect_tuples(report.successes, "row_id", "batch_no")) == list(
        enumerate(batches)
    )


def test_retry_filters_failures_and_skips_superseded_rows(spark, service):
    connector = Connector(spark, service)
    rows = [("a", "invalid"), ("a", "fresh"), ("b", "locked once"), ("c", "invalid")]
    report = connector.load(
        "Deal", [{"Id": key, "Name": name} for key, name in rows], "update"
    )
    for _ in range(2):
        retry_report = connector.retry(
            report, where="original_record.Id <> 'c'", operation="upsert"
        )
    assert collect_tuples(retry_report.successes, "row_id") == [(2,)]
    assert collect_tuples(retry_report.held_back, "row_id", "superseded_by") == [(0, 1)]
    assert [
        names for operation, names in service.calls("submit") if operation == "upsert"
    ] == [["locked once"]]
    assert collect_tuples(connector.retry(report).outcomes, "row_id") == [(3,)]


def test_reusing_load_folder_with_different_rows_is_rejected(spark, service, tmp_path):
    connector = Connector(spark, service)
    connector.load("Deal", make_named_records("a"), folder=f"{tmp_path}/load")
    with pytest.raises(ValueError, match="another load"):
        connector.load("Deal", make_named_records("b"), folder=f"{tmp_path}/load")


def test_load_and_retry_batch_rows_by_parent(spark, service):
    records = [
        {"Name": name, "Owner": owner}
        for name, owner in zip([*["invalid"] * 4, "z", "x"], "xyxyzx")
    ]
    connector = Connector(spark, service)
    report = connector.load("Deal", records, batch_size=3, parent_field="Owner")
    assert [names for _, names in service.calls("submit")] == [
        ["invalid", "invalid", "x"],
        ["invalid", "invalid", "z"],
    ]
    retry_report = connector.retry(report, batch_size=2)
    assert sorted(collect_tuples(retry_report.outcomes, "batch_no", "row_id")) == [
        (0, 0),
        (0, 2),
        (1, 1),
        (1, 3),
    ]
    with pytest.raises(ValueError, match="Unknown field 'Parent'"):
        connector.load("Deal", records, parent_field="Parent")


def test_missing_fields_are_not_sent_as_null(spark, service):
    connector = Connector(spark, service)
    report = connector.load(
        "Deal", [{"Name": "invalid", "Fax": None}, {"Name": "b", "Staff": 1}], "update"
    )
    connector.retry(report)
    first_payload = '{"Name":"invalid","Fax":null}'
    second_payload = '{"Name":"b","Staff":1}'
    assert service.calls("records") == [
        [first_payload],
        [first_payload, second_payload],
    ]


def test_invalid_load_arguments_are_rejected_before_submit(spark, service):
    for args in [("delete", 1), ("insert", 0)]:
        with pytest.raises(ValueError):
            Connector(spark, service).load("Deal", [], *args)
    assert service.calls("submit") == []
