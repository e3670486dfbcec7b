"""Mix sources to target weights with a low-discrepancy schedule of fixed-size blocks.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with the
same word count. The schedule is a sequence of slots. Slot ``i`` is assigned to the source whose
cumulative weight interval contains the ``i``-th van der Corput point, and a source's ``n``-th
slot receives its ``n``-th block. As a result, the target proportions hold over every contiguous
range of the schedule as well as overall.

Only DataFrame functions are used. After one pass that counts words, no text is read or shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from recordsync.llm.corpus import (
    WORD_PATTERN,
    doc_id_join_key,
    pack_row,
    text_or_empty,
    with_cumulative_offset,
)
from recordsync.operators.skew import skew_aware_join, get_shuffle_partitions
from recordsync.sources.storage import stage

_DOCUMENT_KEY_COLUMNS = ["key", "fingerprint"]


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    return get(
        array(*map(lit, map(float, weights))),
        (col("source_no") % len(weights)).cast("int"),
    )


@dataclass(frozen=True)
class MixPlan:
    """Per-source targets, document sizes and the block schedule for a data mix.

    Each ``schedule`` row assigns ``n_words`` words of a document, starting at ``first_word``, to
    position ``block_offset`` in the block for ``slot``. Slots are ordered but not contiguous.
    """

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, scheduled word count (``taken``), ``source_size`` and source ``target``."""
        scheduled_words = self.schedule.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(
            scheduled_words, _DOCUMENT_KEY_COLUMNS, "left"
        ).fillna(0, ["taken"])

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return complete rows of ``docs``, each repeated as many times as the mix samples it.

        The copy count of the document that straddles a source's target is rounded to the nearest integer.
        Duplicates of a document resolve to an arbitrary row. Null ids are kept, and empty input returns no rows.
        """
        copy_counts = self.usage().selectExpr(
            *_DOCUMENT_KEY_COLUMNS, "int(round(try_divide(taken, size))) AS copies"
        )
        unique_docs = docs.select(
            *_build_document_keys(), pack_row(docs).alias("row")
        ).dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        sampled_docs = unique_docs.join(
            copy_counts.where("copies > 0").hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS
        )
        return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the word count of ``docs``, which must have a ``source`` column.

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size``; sources with a
    null or non-positive weight are excluded. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources by weight. Each source contributes
    exactly its target, rounded down to a whole word. The result depends only on the rows and the seed.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    sampled. Rows are deduplicated on id, text and source; other rows with a duplicate or null id
    remain separate documents. Empty input produces an empty mix.
    """
    if total_share < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "total_share must not be negative, and max_epochs and block_words must be positive"
        )
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = stage(
        docs.select(
            *_build_document_keys(),
            "doc_id",
            struct("source").alias("origin"),
            word_count,
        ).distinct(),
        "sizes",
    )
    sources = stage(
        _plan_sources(doc_sizes, weight, total_share, max_epochs, block_words),
        "sources",
    )
    documents = stage(
        skew_aware_join(
            doc_sizes, sources.drop("source"), ["origin"], _DOCUMENT_KEY_COLUMNS
        ).drop("origin"),
        "sizes",
    )

    n_buckets = 4 * get_shuffle_partitions(docs.sparkSession)
    blocks = _build_shuffled_blocks(
        documents, math.ceil(max_epochs), block_words, seed, n_buckets
    )
    schedule = _rank_slots(sources, n_buckets).join(blocks, ["source_no", "block"])
    return MixPlan(
        sources.select("source", "source_no", "source_size", "weight", "target"),
        documents.select(
            *_DOCUMENT_KEY_COLUMNS,
            "doc_id",
            "size",
            "source_no",
            "source_size",
            "target",
        ),
        schedule,
    )


def _build_document_keys() -> list[Column]:
    return [
        doc_id_join_key().alias("key"),
        xxhash64(text_or_empty(), "source").alias("fingerprint"),
    ]


def _plan_sources(
    doc_sizes: DataFrame,
    weight: Column,
    total_share: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Return one row per source with its target and its interval of ``blocks`` points from ``first_point``.

    Targets are ``min(cap, level * weight)``, computed by water-filling. In saturation order, each
    source yields a candidate level assuming all earlier sources are capped; the maximum is the true level.
    """
    name_window = Window.orderBy(col("source").asc_nulls_last())
    saturation_window = Window.orderBy(expr("try_divide(cap, weight)"), "source_no")
    global_window = Window.partitionBy()
    preceding_rows = (Window.unboundedPreceding, -1)
    remaining_rows = (0, Window.unboundedFollowing)

    budget = total_share * F.sum("source_size").over(global_window)
    remaining_budget = budget - coalesce(
        F.sum("cap").over(saturation_window.rowsBetween(*preceding_rows)), lit(0.0)
    )
    return (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("origin.source"))
        .withColumn("source_no", row_number().over(name_window) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "cap",
            when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(
                0.0
            ),
        )
        .withColumn(
            "level",
            try_divide(
                remaining_budget,
                F.sum("weight").over(saturation_window.rowsBetween(*remaining_rows)),
            ),
        )
        .withColumn(
            "target", least("cap", col("weight") * F.max("level").over(global_window))
        )
        .withColumn("blocks", ceil(floor("target") / block_words))
        .withColumn(
            "first_point",
            coalesce(
                F.sum("blocks").over(name_window.rowsBetween(*preceding_rows)), lit(0)
            ),
        )
        .drop("cap", "level")
    )


def _rank_slots(sources: DataFrame, n_buckets: int) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and return its rank within that source as ``block``.

    The first 2**n_bits van der Corput points are exactly the multiples of 2**-n_bits, so each source
    gets one slot per block. Points beyond the last source's interval are unused.
    """
    n_bits = max(1, (sources.agg(F.sum("blocks")).first()[0] or 0).bit_length())
    bucket_width = math.ceil(2**n_bits / n_buckets)
    slots = sources.sparkSession.range(2**n_bits).selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10)) AS point",
    )
    # Use equal-width buckets to turn the point-in-interval range join into an equi-join.
    intervals = sources.where("blocks > 0").selectExpr(
        "source_no",
        "first_point",
        "blocks",
        f"explode(sequence(first_point div {bucket_width}, (first_point + blocks - 1) div {bucket_width})) AS cell",
    )
    assigned_slots = (
        slots.withColumn("cell", expr(f"point div {bucket_width}"))
        .join(intervals, "cell")
        .where("point >= first_point AND point < first_point + blocks")
        .select("slot", "source_no")
    )
    ranked_slots = with_cumulative_offset(
        assigned_slots,
        ["source_no"],
        expr(f"slot div {bucket_width}"),
        ["slot"],
        lit(1),
    )
    return ranked_slots.withColumnRenamed("offset", "block")


def _build_shuffled_blocks(
    documents: DataFrame, n_epochs: int, block_words: int, seed: int, n_buckets: int
) -> DataFrame:
    """Shuffle each source per epoch and return the document spans in each block, up to the source's target."""
    epoch_docs = (
        documents.where("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(n_epochs - 1))))
        .where("epoch * source_size < floor(target)")
        .withColumn(
            "draw",
            shiftrightunsigned(xxhash64(lit(seed), "epoch", *_DOCUMENT_KEY_COLUMNS), 1),
        )
    )
    bucket = expr(f"draw div {(2**63 - 1) // n_buckets}")
    return (
        with_cumulative_offset(
            epoch_docs,
            ["source_no", "epoch"],
            bucket,
            ["draw", *_DOCUMENT_KEY_COLUMNS],
            col("size"),
        )
        .withColumn("start", expr("epoch * source_size + offset"))
        .withColumn("end", expr("least(start + size, floor(target))"))
        .where("start < end")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .withColumn("cut", expr(f"greatest(start, block * {block_words})"))
        .selectExpr(
            "source_no",
            "block",
            f"cut % {block_words} AS block_offset",
            *_DOCUMENT_KEY_COLUMNS,
            "doc_id",
            "epoch",
            "cut - start AS first_word",
            f"least(end, (block + 1) * {block_words}) - cut AS n_words",
        )
    )
