"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for their own intermediate or output columns.
CONFLICTING_COLUMNS = "key row fingerprint size draw bucket shard slot kept digest score start node docs wanted".split()
EDGE_CASE_ROWS = [
    (-5, None, "a"),
    (-4, "", None),
    (-3, " \t\r\n\x0b\x0c ", None),
    (-2, "Été  日本語 😀 ▁x \x00", "ü"),
    (None, "a row without any id", "a"),
    (None, None, None),
    (2**40, "the same row twice", "b"),
    (2**40, "the same row twice", "b"),
    (2**40 + 1, "one id", "b"),
    (2**40 + 1, "two texts", "b"),
]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with extra columns to expose name collisions."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    extra_columns = {name: lit(name) for name in [*CONFLICTING_COLUMNS, "with.point"]}
    return (
        make_df(spark, padded_rows, DOCUMENTS_SCHEMA)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"e{rng.randrange(10**9)}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]
