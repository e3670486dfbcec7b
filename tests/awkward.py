"""Generate a small, fully synthetic dataset that is dense in edge cases.

Values are drawn from low-cardinality pools, so ties, duplicates and nulls are common. The data is
also skewed: one load, one account and one email each cover about a third of their tables' rows.
"""

import json
import random
import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from recordsync.sources.schemas import TABLE_SCHEMAS
from tests.helpers import arrow, utc, write_table

ORDERS_SCHEMA = "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz"
CUSTOMER_SCHEMA = "c_custkey bigint, c_mktsegment string"

NAMES = [
    None,
    "",
    " ",
    "G",
    "gate",
    " Hill",
    "Mz",
    "N",
    'a "b",\nc',
    "Émile",
    "😀",
    "x" * 90,
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0.00", "-0.01", "5000.00", "25000.00", "100000.00", "9999999999999999.99"],
    ),
]
TIMESTAMPS = [
    utc("2021-03-14T02:20:00"),
    utc("2023-12-31T23:59:59.999999"),
    utc("2024-01-01T00:00:00"),
    utc("2025-11-02T08:30:00"),
    utc("2025-11-02T09:30:00"),
    utc("2025-12-01T00:00:00"),
    utc("2025-12-20T12:00:00.000001"),
]
TIMESTAMP_STRINGS = [
    None,
    "junk",
    "2025-11-31T00:00:00Z",
    "2025-12-01T05:30:00+05:30",
    "2025-11-02T01:30:00-0800",
]
TIMESTAMP_STRINGS += [
    timestamp.isoformat().replace("+00:00", "Z") for timestamp in TIMESTAMPS
]
MESSAGES = [None, "", "Rule 7: a", "Rule 12: b: c", "locked for 30 ms", ": bare"]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self, prefix: str, cardinality: int, nullable: bool = True) -> str | None:
        """Return a skewed key: a third are one hot key, and a few are null, empty, unknown or differ only in case."""
        edge_cases = [
            None if nullable else "",
            "",
            f"{prefix.lower()}1",
            f"{prefix}-unknown",
        ]
        return self.pick(
            [f"{prefix}0"] * 4
            + [self.pick(edge_cases)]
            + [f"{prefix}{self.random.randrange(cardinality)}"] * 7
        )

    def email(self) -> str | None:
        return self.pick(
            [
                None,
                " ",
                "none@x.example",
                " NONE@x.example ",
                *[f"p{self.random.randrange(250)}@x.example"] * 3,
            ]
        )

    def record(self, record_id: str) -> dict:
        return {
            "id": record_id,
            "created_date": self.pick(TIMESTAMPS),
            "modified_date": self.pick(TIMESTAMPS),
        }

    def row_ids(self, count: int) -> list[int]:
        ids = {
            -(2**63),
            2**63 - 1,
            *(self.random.randrange(-(2**62), 2**62) for _ in range(count // 2)),
        }
        return self.random.sample(sorted(ids | set(range(count - len(ids)))), count)

    def accounts(self) -> list[dict]:
        return [
            self.record(f"A{i}")
            | {
                "name": self.pick(NAMES),
                "parent_id": (
                    f"A{i - 1}"
                    if 40 < i < 100
                    else self.pick([None, self.key("A", 200)])
                ),
                "external_key": self.key("K", 60),
                "industry": self.pick([None, "Media", "media "]),
                "annual_revenue": self.pick(AMOUNTS),
                "employees": self.pick([None, 5, 100]),
                "is_active": self.pick([None, True, False]),
            }
            for i in range(200)
        ]

    def person(self) -> dict:
        phone = self.pick(
            [
                None,
                "n/a",
                f"+9 {self.random.randrange(400)}",
                f"(9) {self.random.randrange(400)}",
            ]
        )
        return {
            "account_id": self.key("A", 3),
            "last_name": self.pick(NAMES[:3] + NAMES[-1:]),
            "email": self.email(),
            "phone": phone,
        }

    def contacts(self) -> list[dict]:
        birthdates = [None, date(1979, 12, 31), date(1980, 1, 1)]
        return [
            self.record(f"C{i}") | self.person() | {"birthdate": self.pick(birthdates)}
            for i in range(500)
        ]

    def opportunities(self) -> list[dict]:
        return [
            self.record(f"O{i}")
            | {
                "account_id": self.key("A", 200),
                "name": self.pick(NAMES),
                "stage": self.pick([None, "Won", "Won", "won", "Lost", "Proposal"]),
                "amount": self.pick(AMOUNTS),
                "probability": self.pick(
                    [
                        None,
                        float("nan"),
                        float("inf"),
                        -0.1,
                        0.3,
                        33.3,
                        self.random.random(),
                    ]
                ),
                "close_date": self.pick(
                    [None, date(2024, 1, 1), date(2025, 1, 1), date(2099, 12, 31)]
                ),
            }
            for i in range(400)
        ]

    def object_describes(self) -> list[dict]:
        def make_field() -> dict | None:
            name = self.pick(
                [
                    None,
                    "Id",
                    "LastName",
                    "Birthdate",
                    "Name",
                    "Amount",
                    "ModifiedDate",
                    "name",
                ]
            )
            field_type = self.pick(
                [None, "date", "datetime", "int", "boolean", "id", "Date"]
            )
            metadata = {
                "name": name,
                "type": field_type,
                "length": self.pick([None, 0, 80]),
                "required": self.pick([None, True]),
            }
            return self.pick([None, *[metadata] * 9])

        object_names = [
            self.pick(["Account", "Account", "Contact", "Opportunity", "contact"])
            for _ in range(150)
        ]
        describes = [
            (name, self.pick([None, [], *[[make_field() for _ in range(9)]] * 4]))
            for name in object_names
        ]
        describes += [
            (name, [make_field() for _ in range(30)]) for name in ("Contact", "Account")
        ]
        return [
            {
                "describe_id": i * 3,
                "object_name": name,
                "described_at": TIMESTAMPS[0],
                "fields": fields,
            }
            for i, (name, fields) in enumerate(describes)
        ]

    def page_record(self) -> dict:
        amounts = [None, 5, -1.005, "2.5e3", "n/a", 1e17, True, {}]
        child = {
            "attributes": {},
            "Id": self.key("O", 9),
            "Stage": "Won",
            "Amount": self.pick(amounts),
        }
        modified_date = (
            TIMESTAMPS[0] + timedelta(seconds=self.random.randrange(300))
        ).isoformat()
        fields = {
            "attributes": {"type": "any"},
            "Id": self.key("A", 220),
            "Name": self.pick(NAMES[:4]),
            "Industry": self.pick([None, "Media"]),
            "AnnualRevenue": self.pick(amounts),
            "Amount": self.pick(amounts),
            "Employees": self.pick([None, 7, 7.0, 7.5, 2**63]),
            "CloseDate": self.pick([None, "2024-02-29", "2023-02-29", "2024-2-9"]),
            "CreatedDate": self.pick(TIMESTAMP_STRINGS),
            "ModifiedDate": self.pick([modified_date, self.pick(TIMESTAMP_STRINGS)]),
            "Account": self.pick(
                [None, {}, "text", {"attributes": {}, "Name": self.pick(NAMES)}]
            ),
            "Opportunities": self.pick(
                [
                    None,
                    {"records": []},
                    {"done": self.pick([None, True, False]), "records": [child] * 2},
                ]
            ),
        }
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.9
        }

    def result_pages(self) -> list[dict]:
        def make_body() -> str | None:
            records = [self.page_record() for _ in range(self.pick([0, 8, 8]))]
            valid_json = json.dumps(
                {
                    "totalSize": self.pick([0, 8, 16, None]),
                    "done": self.pick([True, False]),
                    "records": records,
                }
            )
            return self.pick(
                [
                    None,
                    valid_json[:-1],
                    valid_json + "x",
                    '{"records":[1]}',
                    *[valid_json] * 16,
                ]
            )

        pages = [
            {
                "page_id": i,
                "extract_id": 1,
                "query_id": self.random.randrange(90),
                "object_name": self.pick(
                    ["Account"] * 4 + ["Contact", "Opportunity", "account"]
                ),
                "page_no": self.pick([0, 0, 0, 1, 3]),
                "fetched_at": TIMESTAMPS[0],
                "body": make_body(),
            }
            for i in range(250)
        ]
        return (
            pages
            + self.random.sample(pages, 20)
            + [max(pages, key=lambda page: len(page["body"] or ""))] * 120
        )

    def account_feed(self) -> list[dict]:
        rows = [
            {
                "row_id": row_id,
                "id": self.pick([None, *[self.key("A", 300)] * 5]),
                "external_key": f"K{100 + i}" if i < 40 else self.key("K", 100),
                "parent_key": (
                    f"K{99 + i}" if 0 < i < 40 else self.key("K", 110) if i else None
                ),
                "name": self.pick(NAMES),
                "industry": self.pick([None, "Media"]),
                "annual_revenue": self.pick(AMOUNTS),
                "employees": self.pick(
                    [
                        None,
                        "",
                        "12",
                        " 12 ",
                        "12.0",
                        "-3",
                        "1e2",
                        "1" * 19,
                        "12\n",
                        "n/a",
                    ]
                ),
                "changed_at": self.pick(TIMESTAMP_STRINGS),
                "received_at": self.pick(TIMESTAMPS),
            }
            for i, row_id in enumerate(self.row_ids(600))
        ]
        return rows + self.random.sample(rows, 20) + [rows[-1]] * 250

    def result(self) -> dict | None:
        errors = [
            self.pick([None, {"message": self.pick(MESSAGES)}])
            for _ in range(self.pick([1, 1, 3]))
        ]
        result = {
            "success": self.pick([None, False, True]),
            "id": self.key("C", 600),
            "errors": self.pick([None, [], errors, errors]),
        }
        return self.pick([None, *[result] * 15])

    def loads(self) -> dict[str, list[dict]]:
        operations = [None, "insert", "update", "upsert", "upsert", "Upsert", "delete"]
        jobs = [
            (0, "upsert", 7, TIMESTAMPS[3]),
            (1, "insert", 2**31 - 1, TIMESTAMPS[5]),
            (2, "delete", 0, TIMESTAMPS[0]),
        ]
        jobs += [
            (
                i,
                self.pick(operations),
                self.pick([None, 1, 5, 5, 0, -1]),
                self.pick(TIMESTAMPS),
            )
            for i in range(3, 30)
        ]
        rows = [
            self.person()
            | {
                "row_id": row_id,
                "load_id": self.pick(
                    [
                        0,
                        self.random.randrange(28),
                        self.pick([1, 99, self.random.randrange(28)]),
                    ]
                ),
                "id": self.pick([None, self.key("C", 600)]),
                "birthdate": self.pick([None, "", "1990-02-28", "1990-02-30"]),
            }
            for row_id in self.row_ids(1200)
        ]
        responses = []
        for load_id, _, batch_size, _ in [*jobs, (99, None, 5, None)]:
            size, pending_count = max(batch_size or 10_000, 1), sum(
                row["load_id"] == load_id for row in rows
            )
            for attempt in (
                self.pick([[1], [1, 2], [1, 3], [2], [1, 2, 3]])
                if load_id
                else [1, 2, 3, 4]
            ):
                batch_lengths = [
                    min(size, pending_count - start)
                    for start in range(0, pending_count, size)
                ]
                pending_count = 0
                for batch_no, length in [
                    *enumerate(batch_lengths),
                    (-1, min(size, 9)),
                    (len(batch_lengths), 0),
                ]:
                    batch_responses = [
                        self.pick(
                            [
                                None,
                                *[
                                    [
                                        self.result()
                                        for _ in range(
                                            max(
                                                length + self.pick([-1, 1, *[0] * 14]),
                                                0,
                                            )
                                        )
                                    ]
                                ]
                                * 15,
                            ]
                        )
                        for _ in range(self.pick([0, 2, 3, *[1] * 9]))
                    ]
                    if (
                        batch_responses
                        and 0 <= batch_no < len(batch_lengths)
                        and len(batch_responses[-1] or ()) == length
                    ):
                        pending_count += sum(
                            not (result and result["success"])
                            for result in batch_responses[-1]
                        )
                    for results in batch_responses:
                        fault = None if results is not None else "timeout"
                        timestamps = (self.pick(TIMESTAMPS), self.pick(TIMESTAMPS))
                        responses.append(
                            (
                                len(responses),
                                load_id,
                                attempt,
                                batch_no,
                                *timestamps,
                                fault,
                                results,
                            )
                        )
        return {
            "load_jobs": jobs,
            "load_rows": rows,
            "bulk_results": self.random.sample(responses, len(responses)),
        }

    def orders(self) -> list[tuple]:
        prices = [None, float("nan"), float("-inf"), 1e16, 0.125, -2.675, 1234.5]
        order_dates = [
            None,
            *(timestamp.replace(tzinfo=None) for timestamp in TIMESTAMPS),
        ]
        customer_keys = [None, 0, 0, 0, 1, 2, 3, 99]
        return [
            (
                key,
                self.pick(customer_keys),
                self.pick("OOOF"),
                self.pick(prices),
                self.pick(order_dates),
            )
            for key in range(200)
        ]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write the edge-case dataset, splitting each main table into two files to separate duplicate and related rows."""
    generator = EdgeCaseGenerator(seed)
    table_names = (
        "accounts",
        "contacts",
        "opportunities",
        "object_describes",
        "result_pages",
        "account_feed",
    )
    tables = {
        name: getattr(generator, name)() for name in table_names
    } | generator.loads()
    for name, rows in tables.items():
        for part in (0, 1):
            write_table(data_dir, name, rows[part::2], part)
    previous_accounts = generator.accounts()
    candidate_ids = {row["account_id"] for row in tables["contacts"]} | {
        "deleted without a trace"
    }
    deleted_ids = sorted(
        candidate_ids - {None, *(row["id"] for row in previous_accounts)}
    )
    write_table(
        data_dir,
        "accounts_before",
        previous_accounts[::2]
        + [row | {"id": key} for row, key in zip(previous_accounts, deleted_ids)],
    )
    write_table(data_dir, "orders", arrow(generator.orders(), ORDERS_SCHEMA))
    write_table(
        data_dir,
        "customer",
        arrow(
            [(0, "HOME"), (1, None), (2, "home"), (3, "HOME"), (4, "IDLE")],
            CUSTOMER_SCHEMA,
        ),
    )
    write_table(
        data_dir, "service_pages", _as_single_query_result(tables["result_pages"])
    )


def _as_single_query_result(result_pages: list) -> list[tuple]:
    """Return the Account pages of all queries ordered by fetch time, with their pagination metadata masked."""
    sorted_pages = (
        arrow(result_pages, TABLE_SCHEMAS["result_pages"])
        .sort_by("fetched_at")
        .to_pylist()
    )
    account_pages = [
        (page["fetched_at"], page["body"])
        for page in sorted_pages
        if page["object_name"] == "Account"
    ]
    return [
        (
            page_id,
            fetched_at,
            fetched_at,
            body and re.sub('"(totalSize|done)"', '"unknown"', body),
        )
        for page_id, (fetched_at, body) in enumerate(account_pages)
    ]


def write_empty_tables(data_dir: Path) -> None:
    for name, schema in {
        **TABLE_SCHEMAS,
        "orders": ORDERS_SCHEMA,
        "customer": CUSTOMER_SCHEMA,
    }.items():
        write_table(data_dir, name, arrow([], schema))
