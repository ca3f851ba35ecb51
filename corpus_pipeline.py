"""Prepare raw documents for training: filter, deduplicate documents and passages, mix and tokenize.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return the `documents` columns and drop any others. Null text is treated as empty, null is a regular
language or source value, and empty input produces empty output. Duplicate rows get the same quality
result and count as near duplicates of each other.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from spokelake.files import StoragePath
from spokelake.llm.frames import store
from spokelake.llm.jaccard_join import drop_near_duplicates
from spokelake.llm.mixing import mix_sources, repeating_weights
from spokelake.llm.piece_model import load_piece_model
from spokelake.llm.quality_rules import apply_quality_rules
from spokelake.llm.substring_dedup import remove_repeated_passages
from spokelake.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from spokelake.llm.tokenization import round_trip
from spokelake.scratch import drop_materialized, scratch_scope
from spokelake.session import build_session, get_local_spark_conf


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside their language's perplexity range."""
    return apply_quality_rules(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard 0.8 on 5-word shingles)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word spans and drop documents with no remaining words."""
    return (
        remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS), window=35)
        .filter(col("n_removed") < col("n_words"))
        .withColumns(
            {"text": col("kept_text"), "n_chars": length("kept_text").cast("long")}
        )
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the corpus word count in training order, cycling source weights 3, 1 and 2.

    A document can be sampled up to twice. Documents with no words are never sampled.
    """
    mix = mix_sources(
        docs, repeating_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )
    return mix.documents().orderBy("mix_offset").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token `ids` ending in EOS, and flag whether decoding is lossless."""
    return round_trip(
        docs.select("doc_id", "lang", "source", "text"), load_piece_model()
    ).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    docs = store(
        first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in middle_stages:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return last_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result of `run` to a new directory and clean up the intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, not via spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(
        settings=get_local_spark_conf(args.cores) if args.cores else None
    )
    # Fail fast: Spark would only reject an existing path after all but the last stage had run.
    if StoragePath(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
