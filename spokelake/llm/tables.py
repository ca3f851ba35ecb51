"""Read the text corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokelake.sources.tables import get_table_location

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw `documents`, `labels`, `embeddings`, `pages` or `conversations` table."""
    return spark.read.parquet(get_table_location(data_dir, table_name))
