"""Range-partitioned extracts that can resume from a checkpoint."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from recordsync.functions.text import named
from recordsync.operators.extract import Predicate, validate_fields
from recordsync.plans.compound import CompoundPlan
from recordsync.plans.ranges import DEFAULT_NUM_RANGES, RangePlan, plan_ranges
from recordsync.sources.table import StagedPart, Table

_PLAN_FILE = "_plan.json"
Plan = TypeVar("Plan", RangePlan, CompoundPlan)


class ResumableExtract:
    """One run of an extract that writes its ranges in order and checkpoints after each step.

    The first run saves the range boundaries, so later runs reuse them even if the source has
    grown. A step's rows and its checkpoint are committed atomically: uncommitted rows from an
    interrupted run are ignored and fetched again. Each row is tagged with the ``run_no`` that wrote it.

    ``fetch(plan, first, last)`` returns the rows in those ranges, and ``check`` can raise to
    reject them before they are committed. ``request`` identifies the extract,
    so that a folder cannot be resumed with a different one.
    """

    def __init__(
        self,
        table: Table,
        request: dict,
        make_plan: Callable[[], Plan],
        fetch: Callable[[Plan, int, int], DataFrame],
        check: Callable[[DataFrame], None] | None = None,
        plan_type: type[Plan] = RangePlan,
    ):
        self.table = table
        self._fetch, self._check = fetch, check
        metadata = table.folder.read_json(_PLAN_FILE)
        if metadata is None:
            metadata = {"request": request, "plan": make_plan().to_json()}
            table.folder.create_json(_PLAN_FILE, metadata)
        elif metadata["request"] != request:
            raise ValueError(
                f"{table.folder.path} holds another extract: {metadata['request']}"
            )
        self.plan = plan_type.from_json(metadata["plan"])
        checkpoint = table.notes()
        self.run_no = checkpoint.get("run_no", 0) + 1
        self.ranges_finished = checkpoint.get("ranges_finished", 0)

    def write_next(self, num_ranges: int) -> StagedPart:
        """Fetch and stage the next ranges without committing them."""
        last_range = min(self.ranges_finished + num_ranges, len(self.plan)) - 1
        df = self._fetch(self.plan, self.ranges_finished, last_range)
        return self.table.write(df.withColumn("run_no", lit(self.run_no)))

    def step(self, num_ranges: int) -> None:
        """Write the next ranges and commit them with an updated checkpoint."""
        part = self.write_next(num_ranges)
        if self._check:
            self._check(self.table.read_part(part))
        ranges_finished = min(self.ranges_finished + num_ranges, len(self.plan))
        is_done = ranges_finished == len(self.plan)
        self.table.commit(
            part,
            replace=False,
            ranges_finished=ranges_finished,
            run_no=self.run_no,
            done=is_done,
        )
        self.ranges_finished = ranges_finished

    def run(self, ranges_per_step: int | None = None) -> DataFrame:
        """Finish the extract and return all its rows.

        Each step is one Spark job. Smaller steps lose less work if interrupted; by default all
        remaining ranges run in a single step.
        """
        if ranges_per_step is not None and ranges_per_step < 1:
            raise ValueError(f"A step takes at least one range, not {ranges_per_step}")
        while self.ranges_finished < len(self.plan):
            self.step(ranges_per_step or len(self.plan))
        return self.table.read()


def resumable_table_extract(
    records: DataFrame,
    folder: str,
    fields: Sequence[str],
    partition_field: str,
    where: Predicate = None,
    num_ranges: int = DEFAULT_NUM_RANGES,
) -> ResumableExtract:
    """Start or resume a table extract. Each step's range predicate is pushed down to the scan."""
    validate_fields(records.columns, [*fields, partition_field])
    filtered_records = records if where is None else records.where(where)

    def fetch_ranges(plan: RangePlan, first_range: int, last_range: int) -> DataFrame:
        step_records = filtered_records.where(plan.holds(first_range, last_range))
        return step_records.select(
            *map(named, fields), plan.range_id().alias("range_id")
        )

    request = {
        "fields": list(fields),
        "where": str(where),
        "field": partition_field,
        "ranges": num_ranges,
    }
    return ResumableExtract(
        Table(records.sparkSession, folder),
        request,
        lambda: plan_ranges(filtered_records, partition_field, num_ranges),
        fetch_ranges,
    )
