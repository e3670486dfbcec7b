"""Row numbering and running aggregates that avoid shuffling a whole group to one task.

A window partitioned by a key sorts all of that key's rows in one task. Here each group is
range-partitioned into slices at quantiles of its ordering column. Each slice is sorted
independently and gets its starting value from one summary row per preceding slice.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc_nulls_first,
    expr,
    get,
    lit,
    row_number,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from recordsync.functions.text import named
from recordsync.operators.skew import (
    find_hot_keys,
    is_broadcastable,
    get_shuffle_partitions,
)
from recordsync.plans.ranges import RangePlan, literal_array
from recordsync.sources.storage import stage

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 10_000
_SAMPLES_PER_SLICE = 200

# An aggregate function that can merge its own partial results (sum, min, max), and its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column | str]


def plan_slices(df: DataFrame, order_column: str) -> RangePlan:
    """Plan slices of an integer column with roughly equal row counts, regardless of its distribution.

    Quantile sketches from all tasks are merged on one node, so large inputs are sampled first.
    Sampling affects only slice balance, not the result. The boundaries become literals in the
    plan, so a retried task sees the same slices.
    """
    num_slices = min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    values = df.select(order_column)
    if not is_broadcastable(values):
        sample_size = _SAMPLES_PER_SLICE * num_slices
        values = values.sample(sample_size / max(values.count(), sample_size), seed=0)
    quantiles = values.approxQuantile(
        order_column, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    # Keep at least one boundary; otherwise the slice id is constant and a window over it is unpartitioned.
    boundaries = {
        int(quantile) for quantile in quantiles if abs(quantile) < 2**63
    } or {0}
    return RangePlan(order_column, LongType(), tuple(sorted(boundaries)))


def with_row_number(df: DataFrame, slice_plan: RangePlan) -> DataFrame:
    """Add ``total_rows`` and ``seq``, a zero-based row number ordered by the slice column, which must be unique."""
    offsets = list(accumulate(slice_plan.sizes(df), initial=0))
    index_in_slice = (
        row_number().over(Window.partitionBy("_slice").orderBy(slice_plan.field)) - 1
    )
    return (
        df.withColumn("_slice", slice_plan.range_id())
        .withColumns(
            {
                "seq": get(literal_array(offsets, LongType()), col("_slice"))
                + index_in_slice,
                "total_rows": lit(offsets[-1]).cast("bigint"),
            }
        )
        .drop("_slice")
    )


def with_group_row_number(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    slice_plan: RangePlan,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows within each group like :func:`with_row_number`, and add the columns of ``groups``.

    ``groups`` has one row per key; rows with unmatched keys are dropped. It is joined to the
    slice summaries, so no join or window over ``df`` is partitioned by the group key alone.
    ``num_partitions`` sets how many tasks sort the rows; by default Spark chooses.
    """
    sliced = df.withColumn("_slice", slice_plan.range_id())
    offsets = (
        sliced.groupBy(key, "_slice")
        .agg(count("*").alias("_rows"))
        .selectExpr(
            key,
            "_slice",
            f"sum(_rows) OVER (PARTITION BY {key} ORDER BY _slice) - _rows AS _offset",
            f"sum(_rows) OVER (PARTITION BY {key}) AS total_rows",
        )
        .join(groups, key)
    )
    index_in_slice = (
        row_number().over(Window.partitionBy(key, "_slice").orderBy(slice_plan.field))
        - 1
    )
    partitioned = (
        sliced.repartition(num_partitions, key, "_slice") if num_partitions else sliced
    )
    return (
        partitioned.withColumn("_place", index_in_slice)
        .join(offsets, [key, "_slice"])
        .withColumn("seq", expr("_offset + _place"))
        .drop("_slice", "_place", "_offset")
    )


def with_row_number_by_time(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add ``seq``, a zero-based row number ordered by a non-null ``timestamp``, then by the unique ``row_id``."""
    timestamped = df.withColumn("_moment", unix_micros(timestamp))
    timestamp_counts = stage(
        timestamped.groupBy("_moment").count().withColumn("_all", lit(0)), "moments"
    )
    offsets = OrderedGroups(timestamp_counts, ["_all"], "_moment").preceding(
        timestamp_counts, _start=(F.sum, "count")
    )
    numbered = with_group_row_number(
        timestamped,
        offsets.select("_moment", "_start"),
        "_moment",
        plan_slices(df, "row_id"),
    )
    return numbered.select(
        *map(named, df.columns), expr("coalesce(_start, 0) + seq AS seq")
    )


class OrderedGroups:
    """Running aggregates over groups, ordered by an integer ``order_column`` that is unique within each group.

    Only groups with hot keys are sliced; small groups use a plain window. The slices are
    planned once from ``df`` and can be reused for any DataFrame with the same columns.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_column: str):
        self._keys = list(keys)
        self._position = order_column
        hot_keys = find_hot_keys(df, keys)
        self._is_hot = xxhash64(*keys).isin(list(hot_keys))
        self._slices = (
            plan_slices(df.where(self._is_hot), order_column) if hot_keys else None
        )

    def preceding(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each named aggregate over the group's preceding rows; null for the first row."""
        return self._running(df, aggregates, asc_nulls_first)

    def following(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each named aggregate over the group's following rows; null for the last row."""
        return self._running(df, aggregates, desc_nulls_first)

    def _running(
        self,
        df: DataFrame,
        aggregates: dict[str, RunningAggregate],
        sort_order: Callable,
    ) -> DataFrame:
        def aggregate_preceding(
            input_df: DataFrame, partition_by: list[str], order_by: str
        ) -> DataFrame:
            window = Window.partitionBy(*partition_by).orderBy(sort_order(order_by))
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return input_df.withColumns(
                {
                    name: agg_func(name).over(frame)
                    for name, (agg_func, _) in aggregates.items()
                }
            )

        inputs = df.select(
            "*",
            *(_to_column(value).alias(name) for name, (_, value) in aggregates.items()),
        )
        if self._slices is None:
            return aggregate_preceding(inputs, self._keys, self._position)

        sliced = inputs.withColumn(
            "_slice", when(self._is_hot, self._slices.range_id()).otherwise(0)
        )
        summaries = (
            sliced.where(self._is_hot)
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                )
            )
        )
        # Seed each slice with one row aggregating the preceding slices. Its order column is null, so it sorts first.
        seeded = sliced.unionByName(
            aggregate_preceding(summaries, self._keys, "_slice"),
            allowMissingColumns=True,
        )
        aggregated = aggregate_preceding(
            seeded, [*self._keys, "_slice"], self._position
        )
        return aggregated.where(col(self._position).isNotNull()).drop("_slice")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
