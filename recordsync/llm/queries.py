"""Jobs that run the corpus operators on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from recordsync.llm import warc
from recordsync.llm.collocations import find_collocations
from recordsync.llm.corpus import text_or_empty
from recordsync.llm.exact_dedup import find_exact_duplicates
from recordsync.llm.infilling import FillInMiddle
from recordsync.llm.mixing import MixPlan, round_robin_weights, mix_sources
from recordsync.llm.near_dedup import ChosenPathJoin
from recordsync.llm.packing import pack_documents
from recordsync.llm.phrase_counts import ToivonenMiner
from recordsync.llm.pieces import Vocabulary
from recordsync.llm.repetition import evaluate_repetition
from recordsync.llm.sanitising import PII_ENTITY_KINDS, sanitise
from recordsync.llm.segmentation import sample_segmentations
from recordsync.llm.sharding import write_shards
from recordsync.llm.substring_dedup import remove_repeated_passages
from recordsync.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from recordsync.sources.data_folder import DataFolder

NUM_SHARDS = 8
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("documents")


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with round-robin source weights of 5, 2 and 1, a budget of 150% of the words and at most two epochs."""
    return mix_sources(
        docs, round_robin_weights(5, 2, 1), total_share=1.5, max_epochs=2
    )


def train_production_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the ``labels`` table, excluding the 25% holdout set."""
    return train_toxicity(
        docs,
        DataFolder(docs.sparkSession, data_dir).table("labels").where(~_is_held_out()),
    )


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return (
        plan_production_mix(documents(spark, data_dir))
        .usage()
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, with the largest id as the canonical record."""
    return find_exact_duplicates(documents(spark, data_dir), keep="largest")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages, and return each document's word counts and cleaned-text digest."""
    cleaned = remove_repeated_passages(documents(spark, data_dir), window=20)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shuffled shards with equal row counts, and return a manifest of their contents."""
    return write_shards(documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicating large payloads, and read the records back."""
    archives = warc.write_archives(
        warc.build_page_chunks(DataFolder(spark, data_dir).table("pages"))
    )
    records = warc.archived_pages(warc.read_archives(archives))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "digest_ok",
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct segmentations per document, with their scores and a round-trip decoding check."""
    return sample_segmentations(
        documents(spark, data_dir), load_production_vocabulary(tokenizer_dir)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, with the spans of the PII and of the terms that reveal it."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return sanitise(documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_ENTITY_KINDS),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "term")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("term"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of word bigrams, with the smallest id as the canonical record."""
    return ChosenPathJoin(shingle_words=2, percent=80).components(
        documents(spark, data_dir)
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_repetition(documents(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
        "reason",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = documents(spark, data_dir)
    scores = score_toxicity(docs, train_production_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's checksum and position."""
    packing = pack_documents(
        documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        2048,
        end_id=0,
    )
    return packing.placed(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with digests of the output and restored text."""
    infilling = FillInMiddle(seed=1, percent=90, suffix_first_percent=20)
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(infilling.restored(), 256),
    }
    return (
        infilling.transform(documents(spark, data_dir))
        .withColumns(digests)
        .drop("output")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return find_collocations(
        documents(spark, data_dir), ToivonenMiner(min_count=100, max_words=5), top=2000
    )
