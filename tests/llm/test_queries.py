"""Check the corpus jobs against their reference SQL or invariants, using the sample tables."""

import zlib

import pytest

from recordsync.llm import queries
from recordsync.llm.definitions import get_query_sql
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_dedup, "exact_duplicates"),
        (queries.substring_dedup, "repeated_passages"),
        (queries.warc_round_trip, "archived_pages"),
        (queries.near_dedup, "near_duplicates"),
        (queries.fill_in_middle, "infilled_texts"),
        (queries.phrase_collocations, "collocations"),
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert assert_same_rows(job(spark, data_dir), get_query_sql(sql), data_dir) > 0


def test_shards_contain_every_document(spark, data_dir):
    source_rows = (
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, encode(coalesce(text, '')) FROM documents")
        .fetchall()
    )
    written_rows = collect_tuples(
        queries.shuffled_shards(spark, data_dir), "doc_id", "size", "text_crc32"
    )
    assert sorted(written_rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in source_rows
    )


def test_sampled_segmentations_are_distinct_and_round_trip(spark, data_dir):
    encodings = collect_dicts(queries.sampled_segmentations(spark, data_dir))
    (n_nontrivial_docs,) = (
        connect_duckdb(data_dir)
        .sql("SELECT count(*) FROM documents WHERE length(text) > 20")
        .fetchall()[0]
    )
    assert all(row["round_trip"] for row in encodings)
    assert (
        len({(row["doc_id"], *row["piece_ids"]) for row in encodings})
        == len(encodings)
        >= 2 * n_nontrivial_docs
    )


def test_toxicity_errors_on_held_out_set_are_within_bounds(spark, data_dir):
    labels = dict(
        connect_duckdb(data_dir).sql("SELECT doc_id, toxic FROM labels").fetchall()
    )
    scores = collect_dicts(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scores
    )
    held_out = [row for row in scores if row["held_out"] and row["doc_id"] in labels]
    outcomes = [(labels[row["doc_id"]], row["predicted"]) for row in held_out]
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes) and outcomes.count(
        (1, 1)
    ) > outcomes.count((1, 0))
