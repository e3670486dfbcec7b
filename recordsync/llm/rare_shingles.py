"""Split groups of documents that share most of their text, such as pages generated from one template.

MinHash tokens mostly come from the shared text, so they cannot separate such a group. This module
branches on the rarest shingles instead, using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).
With shingles in one global order, rarest first, two sets with 80% similarity must overlap within the
first 20% of each. All bounds are exact: a matching pair always ends up in the same leaf.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    least,
    row_number,
    struct,
)

from recordsync.operators.skew import skew_aware_join
from recordsync.sources.storage import stage


def branch_on_rare_shingles(
    shingles: DataFrame, threshold_pct: int, leaf_size: int
) -> DataFrame:
    """Assign sets to leaves so that every pair whose Jaccard similarity reaches ``threshold_pct`` shares a leaf.

    The input has one row per ``shingle`` per set, with the set's ``set_id``, ``doc_id`` and size ``n``.
    Returns ``node``, ``doc_id`` and the leaf's ``size``.
    """
    counts = stage(
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where("holders > 1"),
        "counts",
    )
    shared_shingles = skew_aware_join(
        shingles, counts.hint("shuffle_hash"), ["shingle"], ["set_id"], "inner"
    )
    # Ranked by descending frequency, ``left`` is a set's maximum overlap if this is its first matching shingle.
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("holders"), desc("shingle")
    )
    prefixes = shared_shingles.withColumn(
        "left", row_number().over(frequency_window).cast("bigint")
    )
    prefixes = stage(
        prefixes.where(100 * col("left") >= threshold_pct * col("n")), "prefixes"
    )

    is_rare = col("holders") <= leaf_size
    members = _find_rare_shingle_candidates(
        prefixes.where(is_rare), threshold_pct
    ).union(_find_common_shingle_candidates(prefixes.where(~is_rare), threshold_pct))
    members = stage(members.distinct(), "members")
    sizes = stage(
        members.groupBy("node").agg(count("*").alias("size")).where("size > 1"), "nodes"
    )
    return stage(
        skew_aware_join(
            members, sizes.hint("shuffle_hash"), ["node"], ["doc_id"], "inner"
        ),
        "members",
    )


def _max_candidate_size(overlap: Column, size: Column, threshold_pct: int) -> Column:
    """Return the largest size a set can have and still match a set of ``size``, given their ``overlap``."""
    return floor(overlap * (100 + threshold_pct) / threshold_pct) - size


def _find_rare_shingle_candidates(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Find sets that share enough rare shingles to reach the threshold if their remaining shingles also match."""
    remaining = (F.min("left").over(Window.partitionBy("set_id")) - 1).alias("rest")
    pairs = (
        prefixes.select(
            "shingle", struct("set_id", "doc_id", "n", remaining).alias("holder")
        )
        .groupBy("shingle")
        .agg(collect_list("holder").alias("holders"))
        .selectExpr("shingle", "holders", "explode(holders) AS a")
        .selectExpr(
            "shingle", "a", "explode(filter(holders, b -> a.doc_id < b.doc_id)) AS b"
        )
        .groupBy("a", "b")
        .agg(count("*").alias("meetings"), F.min("shingle").alias("node"))
    )
    max_overlap = least(
        col("meetings") + greatest("a.rest", "b.rest"), col("a.n"), col("b.n")
    )
    candidates = pairs.where(
        col("b.n") <= _max_candidate_size(max_overlap, col("a.n"), threshold_pct)
    )
    return candidates.selectExpr("node", "explode(array(a.doc_id, b.doc_id)) AS doc_id")


def _find_common_shingle_candidates(
    prefixes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find sets that could match another set with the same common shingle, even without sharing a rarer one."""
    postings = prefixes.withColumn(
        "reach", _max_candidate_size(col("left"), col("n"), threshold_pct)
    )
    size_bounds = stage(
        postings.groupBy("shingle").agg(
            F.min("n").alias("least"), F.max("reach").alias("most")
        ),
        "nodes",
    )
    postings = skew_aware_join(
        postings, size_bounds.hint("shuffle_hash"), ["shingle"], ["set_id"], "inner"
    )
    return postings.where("least <= reach AND n <= most").selectExpr(
        "shingle AS node", "doc_id"
    )
