"""Convert raw documents to training token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables, and
processes the full output of the previous stage. All but the last return the columns of ``docs``.
See each operator's docstring for how it handles null texts, null or duplicate ids, extra
columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from recordsync.llm import queries
from recordsync.llm.exact_dedup import drop_exact_duplicates
from recordsync.llm.near_dedup import ChosenPathJoin
from recordsync.llm.segmentation import sample_segmentations
from recordsync.llm.toxicity import drop_toxic
from recordsync.sources.storage import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, queries.train_production_toxicity_model(docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by 80% five-word shingle similarity and keep the smallest id per cluster."""
    return ChosenPathJoin(shingle_words=5, percent=80).drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each zero, one or two times."""
    return queries.plan_production_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct encodings per row and check that each decodes back to the original text."""
    return sample_segmentations(docs, queries.load_production_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    # Fail fast on a missing vocabulary instead of after four stages.
    queries.load_production_vocabulary()
    docs = queries.documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
