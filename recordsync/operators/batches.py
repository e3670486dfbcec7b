"""Split ordered input into consecutive, fixed-size batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from recordsync.functions.text import named
from recordsync.operators.sequence import (
    OrderedGroups,
    with_group_row_number,
    with_row_number,
    plan_slices,
)
from recordsync.operators.skew import skew_aware_join
from recordsync.plans.ranges import RangePlan
from recordsync.sources.storage import stage

# Supported load operations, and the defaults for settings that a load omits.
OPERATIONS = ("insert", "update", "upsert")
DEFAULT_OPERATION = "insert"
DEFAULT_BATCH_SIZE = 10_000


def validate_load_args(operation: str, batch_size: int) -> None:
    """Fail fast on an invalid operation or batch size, even if the input is empty."""
    if operation not in OPERATIONS:
        raise ValueError(
            f"Unknown operation {operation!r}; there are {', '.join(OPERATIONS)}"
        )
    if (
        isinstance(batch_size, bool)
        or not isinstance(batch_size, int)
        or batch_size < 1
    ):
        raise ValueError(
            f"The batch size must be a whole number of at least 1, not {batch_size!r}"
        )


def with_defaults(jobs: DataFrame) -> DataFrame:
    """Fill in the default operation and batch size where a load request omits them."""
    return jobs.fillna(
        {"operation": DEFAULT_OPERATION, "batch_size": DEFAULT_BATCH_SIZE}
    )


def validate_load_requests(jobs: DataFrame) -> DataFrame:
    """Apply defaults and add ``refused``: the reason a load request is invalid, or null if it is valid."""
    is_supported = col("operation").isin(*OPERATIONS)
    reason = when(~is_supported, "unsupported operation").when(
        col("batch_size") < 1, "bad batch size"
    )
    return with_defaults(jobs).withColumn("refused", reason)


def filter_valid_loads(jobs: DataFrame) -> DataFrame:
    return validate_load_requests(jobs).where("refused IS NULL").drop("refused")


def record_key(df: DataFrame, key: str = "id") -> Column:
    """Return the id of the record that a row writes, or null if the schema has no such key field."""
    return (
        col("original_record")[key]
        if key in df.schema["original_record"].dataType.names
        else lit(None)
    )


def creates_record(
    df: DataFrame, key: str = "id", operation: Column | None = None
) -> Column:
    """Return whether resending a row would create a duplicate record: an insert, or an upsert without an id."""
    operation = col("operation") if operation is None else operation
    return (operation == "insert") | (
        (operation == "upsert") & record_key(df, key).isNull()
    )


def pack_records(df: DataFrame, *metadata_cols: str) -> DataFrame:
    """Nest all non-metadata columns in the ``original_record`` struct, avoiding name collisions with load columns."""
    record = struct(*(named(name) for name in df.columns if name not in metadata_cols))
    return df.select(*metadata_cols, record.alias("original_record"))


def _batch_position_exprs(batch_size: str) -> list[str]:
    return [
        f"seq DIV {batch_size} AS batch_no",
        f"int(seq % {batch_size}) AS pos",
        f"int(least({batch_size}, total_rows - (seq - seq % {batch_size}))) AS batch_rows",
    ]


def assign_batches(df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Assign one input's distinct ``row_id`` values to batches in ascending order.

    Returns ``row_id``, its index ``seq`` in the input, ``batch_no``, its ``pos`` in the
    batch and the batch's size ``batch_rows``. Only the ids are shuffled.
    """
    validate_load_args(DEFAULT_OPERATION, batch_size)
    ids = df.select("row_id")
    numbered = with_row_number(ids.distinct(), plan_slices(ids, "row_id"))
    return numbered.selectExpr("row_id", "seq", *_batch_position_exprs(str(batch_size)))


def assign_load_batches(
    df: DataFrame,
    loads: DataFrame,
    slices: RangePlan | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Assign rows to batches within each load, in ``row_id`` order.

    Adds the load's columns, ``batch_no``, ``pos`` and ``batch_rows``, and drops rows whose
    load is not in ``loads``. Pass an existing ``row_id`` range plan as ``slices`` to save a scan.
    ``num_partitions`` is passed to :func:`with_group_row_number`.
    """
    return _with_batch_positions(
        with_group_row_number(
            df, loads, "load_id", slices or plan_slices(df, "row_id"), num_partitions
        )
    )


def assign_batches_by_parent(
    df: DataFrame, loads: DataFrame, parent_col: str
) -> DataFrame:
    """Assign batches like :func:`assign_load_batches`, keeping rows with the same ``parent_col`` contiguous.

    The service locks a parent while it writes a child, so batches that share a parent cause
    lock contention. Parents are ordered by their first row, and row order is preserved within
    each parent. ``contended`` flags the rows of a parent that still spans multiple batches.
    Rows without a parent are also grouped together, but are never flagged.
    """
    keyed_rows = df.select(
        "row_id", struct("load_id", named(parent_col).alias("parent")).alias("family")
    )
    group_sizes = keyed_rows.groupBy("family").agg(
        F.min("row_id").alias("first_row"), count("*").alias("family_rows")
    )
    groups = stage(group_sizes.select("*", "family.load_id"), "families")
    load_sizes = loads.join(
        groups.groupBy("load_id").agg(F.sum("family_rows").alias("load_rows")),
        "load_id",
    )
    offsets = OrderedGroups(groups, ["load_id"], "first_row").preceding(
        groups, start=(F.sum, "family_rows")
    )
    offsets = skew_aware_join(
        offsets.fillna({"start": 0}),
        load_sizes,
        ["load_id"],
        ["first_row"],
        "inner",
        sample_from=groups,
    )
    numbered = with_group_row_number(
        keyed_rows, offsets, "family", plan_slices(df, "row_id")
    ).select(
        "row_id",
        *loads.columns,
        col("family.parent").alias(parent_col),
        expr(
            "family.parent IS NOT NULL AND start % batch_size + family_rows > batch_size AS contended"
        ),
        expr("start + seq AS seq"),
        expr("load_rows AS total_rows"),
    )
    return _with_batch_positions(numbered)


def _with_batch_positions(numbered: DataFrame) -> DataFrame:
    batched = numbered.selectExpr(
        "* EXCEPT (seq, total_rows)", *_batch_position_exprs("batch_size")
    )
    return batched.withColumn("batch_no", col("batch_no").cast("int"))
