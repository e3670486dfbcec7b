import random
from collections import Counter

from pyspark.sql.functions import size

import corpus_pipeline
from recordsync.sources.storage import stage
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_words,
)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(13)
    clean = [(n, " ".join(random_words(rng, 150)), "abc"[n % 3]) for n in range(200)]
    # "grobnik" is a synthetic toxic term.
    toxic = [
        (n, " ".join([*random_words(rng, 150), "grobnik"]), "a")
        for n in range(200, 260)
    ]
    duplicates = [(n + 300, text.upper(), source) for n, text, source in clean[:10]]
    near_duplicates = [
        (n + 400, " ".join(replace_random_words(rng, text.split(), 1)), source)
        for n, text, source in clean[10:20]
    ]
    labels = [(n, int(n >= 200)) for n in range(260)]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df, ids_by_stage = (
        documents(spark, clean + toxic + duplicates + near_duplicates + EDGE_CASE_ROWS),
        {},
    )
    columns = docs_df.columns
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        ids_by_stage[name] = Counter(
            doc_id
            for (doc_id,) in collect_tuples(docs_df, "doc_id")
            if doc_id in range(1000)
        )

    assert ids_by_stage["toxicity"] == Counter(
        row[0] for row in clean + duplicates + near_duplicates
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        row[0] for row in clean[10:] + duplicates + near_duplicates
    )
    assert ids_by_stage["near_dedup"] == Counter(
        row[0] for row in clean[10:] + duplicates
    )
    assert set(ids_by_stage["source_mix"]) < set(ids_by_stage["near_dedup"]) and set(
        ids_by_stage["source_mix"].values()
    ) <= {1, 2}
    assert abs(ids_by_stage["source_mix"].total() - 300) <= 3
    assert (
        ids_by_stage["segmentation"]
        == ids_by_stage["source_mix"] + ids_by_stage["source_mix"]
    )
    assert docs_df.where("NOT round_trip").isEmpty()


def test_long_document_is_deduplicated_and_encoded_without_truncation(spark, tmp_path):
    rng = random.Random(14)
    long_doc_words = random_words(rng, 100_000)
    rows = [
        (1, " ".join(long_doc_words), "a"),
        (2, " ".join(replace_random_words(rng, long_doc_words, 50)), "a"),
    ]
    rows += [(n, " ".join(random_words(rng, 50)), "a") for n in range(3, 40)]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, [(n, 0) for n in range(40)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).withColumn(
        "is_long", size("piece_ids") > len(long_doc_words)
    )
    assert set(
        collect_tuples(
            encoded_df.where("doc_id < 3"), "doc_id", "round_trip", "is_long"
        )
    ) == {(1, True, True)}


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
