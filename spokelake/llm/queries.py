"""Queries that run each operator on a full table in a data directory, hashing large outputs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha1, sha2, size

from spokelake.llm.jaccard_join import cluster_similar_documents
from spokelake.llm.mixing import mix_sources, repeating_weights
from spokelake.llm.neighbor_classifier import fit_classifier
from spokelake.llm.piece_model import load_piece_model
from spokelake.llm.quality_rules import apply_quality_rules
from spokelake.llm.substring_dedup import remove_repeated_passages
from spokelake.llm.suffix_dedup import remove_repeated_bytes
from spokelake.llm.tables import read_corpus_table
from spokelake.llm.tokenization import round_trip
from spokelake.llm.top_k_search import quantize_vector, top_k
from spokelake.llm.warc_archive import PAGE_ID_FIELD, WarcArchive
from spokelake.llm.warc_format import sha1_to_base32, extract_header_field
from spokelake.scratch import new_scratch_location


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and summarize the result per document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(documents, length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word window and summarize the result per document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, window=35, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity and quality filter result."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "log2_perplexity", "band_low", "band_high"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from labeled neighbors, holding out a quarter of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = fit_classifier(documents, labels).score(documents)
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    clustered = cluster_similar_documents(documents, shingle_words=3, threshold=0.9)
    return clustered.select("doc_id", "n_shingles", "component_id")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by integer inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), quantize_vector("embedding", 1024).alias("vector")
    )
    hits = top_k(vectors.filter(col("id") % 100 == 0), vectors, k=10)
    return hits.withColumnRenamed("id", "vec_id")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a WARC record and read it back, resolving revisit records."""
    archive = WarcArchive(spark, new_scratch_location(spark, "archive"))
    archive.write_pages(read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC))
    records = archive.read().withColumn("sha1", sha1("payload"))
    return records.select(
        extract_header_field("record", PAGE_ID_FIELD).cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_to_base32("sha1").alias("payload_digest"),
        extract_header_field("record", "WARC-Type").alias("record_type"),
        extract_header_field("original_head", PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
        octet_length("record").cast("long").alias("record_bytes"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with an EOS token and decode it again."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(documents, load_piece_model()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, in up to 2 epochs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(
        documents, repeating_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )
    return mix.report().select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )
