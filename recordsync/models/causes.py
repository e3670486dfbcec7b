"""Group free-text error messages by cause using unsupervised clustering.

Messages with the same cause share a template and differ in ids, numbers and values, which are
rare words. Each message is reduced to a template of its common words, a few representative
templates are chosen as cluster centres, and each message is assigned to the most similar centre.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
)

from recordsync.sources.storage import stage

# A word that occurs in less than this fraction of all errors is treated as a value, not as part of a template.
_MIN_WORD_FREQUENCY = 0.001
# Each additional cluster centre must explain at least this fraction of all errors.
_MIN_GAIN = 0.001
# Matches a sequence of letters, or an alphanumeric code with at most three digits, such as E101 or 5xx.
# Tokens with more digits, such as ids, and purely numeric tokens are treated as values.
_WORD_PATTERN = (
    r"(?<![\p{L}\p{N}])(?=\p{N}*+\p{L})\p{L}*+(?:\p{N}\p{L}*+){0,3}+(?!\p{N})"
)

MessageTokens = Sequence[str]


def _find_common_words(messages: DataFrame, total_errors: int) -> list[str]:
    """Collect the words that meet the minimum frequency.

    Regardless of error volume, the result size is at most the mean words per error divided by ``_MIN_WORD_FREQUENCY``.
    """
    words = messages.select(explode("words").alias("word"), "error_count")
    word_counts = words.groupBy("word").agg(F.sum("error_count").alias("weight"))
    return [
        row.word
        for row in word_counts.where(
            col("weight") >= _MIN_WORD_FREQUENCY * total_errors
        ).collect()
    ]


def _compute_similarities(centres: Sequence[MessageTokens]) -> Column:
    """Return the Jaccard similarity between the row's ``wording`` and each centre."""

    def jaccard_similarity(centre: Column) -> Column:
        overlap = size(array_intersect("wording", centre))
        union_size = size(array_union("wording", centre))
        return coalesce(try_divide(overlap, union_size), lit(1.0))

    return transform(
        from_json(lit(json.dumps(centres)), "array<array<string>>"), jaccard_similarity
    )


def _choose_centres(
    templates: DataFrame, total_errors: int, max_groups: int
) -> list[MessageTokens]:
    """Greedily select templates as centres, maximising error count times Jaccard distance to the nearest centre."""
    centres: list[MessageTokens] = []
    while len(centres) < max_groups:
        gain = col("weight") * (
            1 - coalesce(array_max(_compute_similarities(centres)), lit(0.0))
        )
        candidate = (
            templates.withColumn("gain", gain).orderBy(desc("gain"), "wording").first()
        )
        if candidate is None or candidate.gain < _MIN_GAIN * total_errors:
            break
        centres.append(candidate.wording)
    return centres


def group_messages(responses: DataFrame, max_groups: int = 20) -> DataFrame:
    """Return each distinct error ``message`` with its ``error_count`` and a zero-based ``group_id``."""
    result_errors = responses.select(explode("results.errors").alias("errors"))
    errors = result_errors.select(explode("errors.message").alias("message")).where(
        "message IS NOT NULL"
    )
    words = sort_array(
        array_distinct(regexp_extract_all("message", lit(_WORD_PATTERN), 0))
    )
    message_counts = errors.groupBy("message").agg(count("*").alias("error_count"))
    messages = stage(message_counts.withColumn("words", words), "messages")
    total_errors = messages.agg(F.sum("error_count")).first()[0] or 0

    common_words = _find_common_words(messages, total_errors)
    templated_messages = messages.withColumn(
        "wording", F.filter("words", lambda word: word.isin(common_words))
    )
    templates = stage(
        templated_messages.groupBy("wording").agg(F.sum("error_count").alias("weight")),
        "wordings",
    )
    centres = _choose_centres(templates, total_errors, max_groups)
    return templated_messages.withColumn(
        "likeness", _compute_similarities(centres or [[]])
    ).selectExpr(
        "message",
        "error_count",
        "int(array_position(likeness, array_max(likeness)) - 1) AS group_id",
    )
