"""Extract from the remote service: executors fetch and store raw pages, and Spark parses them."""

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DataType, StringType

from recordsync.functions.field_types import TYPE_CLASSES, column_type
from recordsync.plans.compound import CompoundPlan
from recordsync.plans.cuts import (
    even_cuts,
    id_cuts,
    letter_boundaries,
    split_oversized_ranges,
)
from recordsync.plans.ranges import TIME_OF_DAY, RangePlan, parse_boundary
from recordsync.sources.client import (
    PAGE_COLUMNS,
    SERVICE_KEY,
    Client,
    Connect,
    Request,
    fetch_pages,
)


def get_boundary_type(field: Mapping) -> DataType:
    """Return the data type of a field's range boundaries, given its metadata."""
    return TIME_OF_DAY if field.get("type") == "time" else column_type(field)


def plan_service_ranges(
    client: Client, request: Request, field: Mapping, num_ranges: int, balance: bool
) -> CompoundPlan:
    """Plan ranges from the field's declared type and the bounds of the matching records.

    With ``balance``, no range exceeds an even share of the records, at the cost of one bounds query
    and one count query per boundary. Oversized time, numeric or id ranges are bisected.
    Any that remain oversized, such as when many records share a value or are null, are split by id.
    """
    data_type = get_boundary_type(field)
    if isinstance(data_type, BooleanType):
        raise ValueError(
            f"Cannot split on {field['name']!r}, which is a {field['type']}"
        )
    is_text = isinstance(data_type, StringType)
    compute_boundaries = (
        id_cuts if is_text else partial(even_cuts, scale=getattr(data_type, "scale", 0))
    )

    @cache
    def fetch_bounds(start, end) -> tuple:
        raw_bounds = client.bounds(replace(request, start=start, end=end))
        return tuple(
            None if bound is None else parse_boundary(str(bound), data_type)
            for bound in raw_bounds
        )

    @cache
    def count_rows_below(end) -> int:
        return client.count(replace(request, end=end))

    split_by_letter = is_text and field.get("type") not in TYPE_CLASSES["id"]
    boundaries = (
        letter_boundaries(num_ranges)
        if split_by_letter
        else sorted(set(compute_boundaries(*fetch_bounds(None, None), num_ranges)))
    )
    if not balance:
        return CompoundPlan(RangePlan(field["name"], data_type, tuple(boundaries)))

    max_rows = max(math.ceil(count_rows_below(None) / num_ranges), 1)
    if boundaries and not split_by_letter:
        boundaries = split_oversized_ranges(
            *fetch_bounds(None, None),
            boundaries,
            compute_boundaries,
            count_rows_below,
            share=max_rows,
            bounds=fetch_bounds,
            when_stuck=None,
        )
    range_plan = RangePlan(field["name"], data_type, tuple(boundaries))
    id_boundaries = (
        (
            _split_range_by_id(client, replace(request, start=start, end=end), max_rows)
            if count_rows_below(end) - (0 if start is None else count_rows_below(start))
            > max_rows
            else ()
        )
        for start, end in range_plan.edges()
    )
    return CompoundPlan(range_plan, tuple(id_boundaries))


def _split_range_by_id(
    client: Client, range_request: Request, max_rows: int
) -> tuple[str, ...]:
    @cache
    def fetch_bounds(start: str | None, end: str | None) -> tuple:
        return tuple(
            client.bounds(
                replace(
                    range_request, id_start=start, id_end=end, bounds_field=SERVICE_KEY
                )
            )
        )

    def count_rows_below(end: str | None) -> int:
        return client.count(replace(range_request, id_end=end))

    return tuple(
        split_oversized_ranges(
            *fetch_bounds(None, None),
            [],
            id_cuts,
            count_rows_below,
            share=max_rows,
            bounds=fetch_bounds,
        )
    )


def build_range_requests(
    request: Request, plan: CompoundPlan, first_range: int, last_range: int
) -> dict[int, Request]:
    range_bounds = plan.edges()
    return {
        i: replace(request, **range_bounds[i])
        for i in range(first_range, last_range + 1)
    }


def service_pages(
    spark: SparkSession,
    connect: Connect,
    requests: Mapping[int, Request],
    concurrency: int,
) -> DataFrame:
    """Return the result pages of consecutively numbered queries, fetched by at most ``concurrency`` tasks.

    Every action on the result calls the service again, so write it once and read from the stored copy.
    """
    query_ids = spark.range(
        min(requests), max(requests) + 1, 1, min(len(requests), concurrency)
    )
    pages = query_ids.mapInArrow(
        partial(fetch_pages, connect, dict(requests)), PAGE_COLUMNS
    )
    return pages.withColumn("page_id", expr("shiftleft(query_id, 32) + page_no"))
