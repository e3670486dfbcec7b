"""Tests for live extracts when the service returns malformed pages, duplicate records or no total count."""

import json
import random
from itertools import repeat

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from recordsync import Connector, Table
from recordsync.operators.answers import IncompleteQueryResultError, read_deduplicated
from recordsync.sources.pages import parse_pages, explode_typed_records
from tests.canned_service import FIELDS, StubService
from tests.helpers import collect_multiset, make_df, measure_shuffle, collect_tuples

# Synthetic response bodies that are deliberately malformed.
MALFORMED_BODIES = [
    None,
    '{"records":[{"Id":"cut',
    "<html>Busy</html>",
    '[{"message":"try later"}]',
]
ALL_FIELDS_QUERY = f"SELECT {', '.join(field['name'] for field in FIELDS)} FROM Account"


def make_page(*ids, **metadata):
    return json.dumps({**metadata, "records": [{"Id": record_id} for record_id in ids]})


@pytest.fixture
def service(tmp_path):
    return StubService(tmp_path / "calls")


@pytest.mark.parametrize(
    "bodies",
    [
        [make_page("a", totalSize=2)],
        [make_page("a", "b", totalSize=1)],
        [make_page("a", done=False)],
        [make_page("a", "b", totalSize=3), make_page("b", "b")],
    ],
)
def test_extract_raises_when_result_does_not_match_pagination_metadata(
    spark, service, bodies
):
    service.answers = {"SELECT Id FROM Deal": bodies}
    with pytest.raises(IncompleteQueryResultError):
        Connector(spark, service).extract("Deal", ["Id"])


def test_total_size_may_match_distinct_id_count_for_extract_but_not_raw_query(
    spark, service
):
    fields = ["Id", "(SELECT Id FROM Notes)"]
    query = f"SELECT {', '.join(fields)} FROM Deal"
    service.answers = {query: [make_page("a", "b", totalSize=3), make_page("b", "c")]}
    assert sorted(
        collect_tuples(Connector(spark, service).extract("Deal", fields))
    ) == [("a",), ("b",), ("c",)]
    with pytest.raises(IncompleteQueryResultError):
        Connector(spark, service).query(query)


def test_keeps_latest_version_and_shuffles_only_pages_with_duplicates(
    spark, nothing_is_small
):
    rng = random.Random(5)
    timestamps = [None, "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z"]
    rows, latest_by_id = [], {}
    for page_id in range(300):
        ids = [
            f"{page_id}-{pos}" if page_id % 10 else rng.choice(["hot", "hot", str(pos)])
            for pos in range(20)
        ]
        records = [
            {
                "Id": key,
                "Name": str(rng.random()),
                "ModifiedDate": rng.choice(timestamps),
            }
            for key in ids
        ]
        rows.append((page_id // 100, page_id, json.dumps({"records": records})))
        for pos, record in enumerate(records):
            version = (record["ModifiedDate"] or "", page_id, pos, record["Name"])
            latest_by_id[record["Id"]] = max(
                version, latest_by_id.get(record["Id"], version)
            )

    schema = StructType.fromDDL("Id string, Name string")
    pages_df = make_df(spark, rows, "query_id long, page_id long, body string")
    deduped_df = read_deduplicated(
        pages_df, lambda df: explode_typed_records(parse_pages(df, schema), schema)
    )
    assert collect_multiset(deduped_df, "Id", "Name") == {
        (key, version[-1]): 1 for key, version in latest_by_id.items()
    }
    assert 0 < measure_shuffle(deduped_df, "Name")[0] <= 35 * 20
