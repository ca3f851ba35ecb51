"""Test the queries and corpus pipeline on sample tables, edge-case rows and empty input."""

from collections import Counter
from random import Random

import duckdb
import pytest

import corpus_pipeline
from spokelake.files import StoragePath
from spokelake.llm import queries
from spokelake.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from spokelake.scratch import materialize
from spokelake.sources.tables import get_table_location
from spokelake.sql_definitions import sql_definition
from tests.builders import collect_rows
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_rows_with_ids,
    prose,
    split_words,
)

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "query",
    [queries.exact_top_k, queries.repeated_passages, queries.similar_document_groups],
)
def test_query_matches_sql_definition(spark, medium_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(get_table_location(medium_dir, name)).create_view(name)
        expected = conn.sql(sql_definition(query.__name__)).to_arrow_table()
    assert_same_table(query(spark, medium_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.repeated_bytes, "documents"),
        (queries.sentencepiece_round_trip, "documents"),
        (queries.source_mix, "documents"),
        (queries.warc_round_trip, "pages"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, small_dir, query, name):
    input_df = read_corpus_table(spark, small_dir, name)
    assert collect_rows(query(spark, small_dir), input_df.columns[0]) == collect_rows(
        input_df, input_df.columns[0]
    )


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter(collect_rows(held_out_df, "quality", "predicted"))
    assert (
        confusion[1, 1] >= 19 * confusion[1, 0]
        and confusion[0, 0] >= 9 * confusion[0, 1]
    )


def test_quality_rules_keep_good_documents_and_reject_most_bad_ones(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, medium_dir).filter("n_words >= 20")
    confusion = Counter(
        collect_rows(verdicts_df.join(labels_df, "doc_id"), "quality", "kept")
    )
    assert confusion[1, True] >= 19 * confusion[1, False]
    assert confusion[0, False] >= 9 * confusion[0, True]


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(11)
    passage = prose(rng, 60)
    clean_texts = [prose(rng, 300) for _ in range(200)]
    overlapping_texts = [prose(rng, 300) + passage for _ in range(2)]
    texts = [
        *clean_texts,
        *overlapping_texts,
        clean_texts[2],
        replace_random_words(rng, clean_texts[3], 2),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (*row, "en", rng.choice(["a", "b", None]), None)
        for row in make_rows_with_ids(texts)
    ]

    outputs = [documents(spark, rows, EXTRA_COLUMNS_SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    assert all(tuple(output.columns) == DOCUMENT_COLUMNS for output in outputs[1:-1])
    filtered, deduplicated, trimmed, mixed = (
        collect_rows(output, "doc_id", "text") for output in outputs[1:-1]
    )

    assert [doc_id for doc_id, _ in filtered] == [0, *range(204)]
    assert deduplicated == list(enumerate(texts[:202]))
    assert trimmed[:200] == deduplicated[:200]
    assert [split_words(text) for _, text in trimmed[200:]] == [
        split_words(text)[:300] for text in overlapping_texts
    ]
    assert set(mixed) <= set(trimmed) and len(mixed) == 303
    assert collect_rows(outputs[-1], "doc_id", "is_lossless") == [
        (doc_id, True) for doc_id, _ in mixed
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    rows = [(*row, None, None, None) for row in make_rows_with_ids(EDGE_CASE_TEXTS)]
    expected = dict(
        quality_rules=0, ngram_jaccard_join=10, substring_dedup=6, sentencepiece=11
    )
    count = stage(spark, documents(spark, rows, EXTRA_COLUMNS_SCHEMA), "").count()
    assert count == expected[name] if name in expected else 0 < count <= 2 * len(rows)


def test_pipeline_handles_empty_documents_table(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS_SCHEMA).write.parquet(
        get_table_location(tmp_path, "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_output_without_overwriting_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda settings: spark)
    input_df = documents(
        spark, [(7, prose(Random(3), 300), "en", "a", None)], EXTRA_COLUMNS_SCHEMA
    )
    input_df.write.parquet(get_table_location(tmp_path, "documents"))
    scratch_dir = StoragePath(spark, spark.conf.get("spark.checkpoint.dir"))
    entries_before = scratch_dir.children()
    output_path = str(tmp_path / "tokens")
    argv = ["--data", str(tmp_path), "--output", output_path]

    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)

    assert (
        collect_rows(spark.read.parquet(output_path), "doc_id", "is_lossless")
        == [(7, True)] * 2
    )
    assert scratch_dir.children() == entries_before
