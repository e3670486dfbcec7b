"""Find collocations per language: phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    map_from_entries,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from recordsync.llm.corpus import text_or_empty
from recordsync.llm.phrase_counts import ToivonenMiner
from recordsync.operators.skew import skew_aware_join, get_shuffle_partitions

UNKNOWN_LANG = "und"
_MERGE_FAN_IN = 32


def find_collocations(
    docs: DataFrame,
    miner: ToivonenMiner = ToivonenMiner(),
    top: int = 2000,
    subsumed_percent: int = 100,
) -> DataFrame:
    """Return the top phrases per ``lang``: 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ASCII letters are lowercased, and phrases never cross clause boundaries. ``a`` is the phrase count,
    including overlaps, and ``n`` is the language's word count. Each two-way split, with part counts ``l``
    and ``r``, scores exactly ``floor(1000 a n / (l r))``. The lowest-scoring split is used, with ties
    going to the first. A phrase is dropped if a frequent phrase containing it accounts for at least
    ``subsumed_percent`` of its occurrences. The rest are ranked by score, then ``a``, then byte order.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are counted; ids and
    other columns are ignored. Empty input and languages with no frequent phrases produce no rows.
    Long texts are processed a few megabytes of clauses at a time. Only a single clause must fit in
    memory, where it takes about 50 times its size.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANG))
    counts = miner.frequent_phrases(
        docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    )
    candidates = counts.where("n_words > 1").selectExpr(
        "lang", "phrase", "n_words", "count AS a"
    )
    return _select_top_per_language(
        _score_candidates(_drop_subsumed_phrases(candidates, subsumed_percent), counts),
        top,
    )


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases where a longer phrase accounts for at least ``percent`` of their occurrences.

    A phrase is at least as frequent as any phrase containing it, so checking one-word extensions is enough.
    """
    subphrases_sql = "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    subphrases = candidates.where("n_words > 2").selectExpr(
        "lang", f"explode({subphrases_sql}) AS phrase", "a"
    )
    max_extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    joined = candidates.join(max_extension_counts, ["lang", "phrase"], "left")
    return joined.where(f"longer IS NULL OR 100 * longer < {percent:d} * a").drop(
        "longer"
    )


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split.

    Counts are keyed by ``side``: k for the first k words, -k for the last k, and 0 for the empty phrase.
    """
    sides = candidates.selectExpr(
        "*", "explode(sequence(1 - n_words, n_words - 1)) AS side"
    )
    parts = sides.withColumn("part", expr("substring_index(phrase, ' ', side)"))
    part_counts = skew_aware_join(
        parts,
        counts.selectExpr("lang", "phrase AS part", "count"),
        ["lang", "part"],
        ["phrase"],
        "inner",
    )
    min_split_sql = """array_min(transform(sequence(1, n_words - 1), k -> named_struct(
        'score', (CAST(1000 * a AS decimal(19)) * f[0]) DIV (CAST(f[k] AS decimal(19)) * f[k - n_words]),
        'k', k, 'l', f[k], 'r', f[k - n_words])))"""
    return (
        part_counts.groupBy(*candidates.columns)
        .agg(map_from_entries(collect_list(struct("side", "count"))).alias("f"))
        .withColumn("cut", expr(min_split_sql))
        .selectExpr("lang", "phrase", "a", "cut.l", "cut.r", "f[0] AS n", "cut.score")
    )


def _select_top_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Select the top phrases per hash bucket, then merge buckets in rounds so no task ranks a whole language."""

    def select_top(df: DataFrame, *bucket_columns: Column) -> DataFrame:
        window = Window.partitionBy("lang", *bucket_columns).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window).cast("bigint")).where(
            col("rank") <= top
        )

    num_buckets = _MERGE_FAN_IN
    while num_buckets < get_shuffle_partitions(scored.sparkSession):
        num_buckets *= _MERGE_FAN_IN
    while num_buckets > 1:
        scored = select_top(scored, pmod(xxhash64("phrase"), lit(num_buckets)))
        num_buckets = num_buckets // _MERGE_FAN_IN
    return select_top(scored).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
