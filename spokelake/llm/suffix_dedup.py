"""Byte-level exact substring deduplication, using one suffix array per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokelake.llm.arrays import concat_ranges, segment_sums
from spokelake.llm.frames import join_on_key, with_arrow_columns, row_key, to_utf8
from spokelake.llm.shards import RepeatFinder, make_array_symbolizer
from spokelake.llm.spans import SPANS_TYPE, Spans
from spokelake.llm.suffix_array import build_permuted_lcp, build_suffix_array


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 400,
    identifier: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 1 << 21,
    passages_per_anchor: int = 512,
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings are matched against the original input and never cross document boundaries. Adds
    `n_bytes`, `n_removed`, `removed_spans` (merged, in byte offsets) and `kept_bytes`. Removal can
    split a multi-byte character, so `kept_bytes` may not be valid UTF-8.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. `shard_bytes` and `passages_per_anchor` limit
    per-task memory and do not affect the result.
    """
    key = row_key(identifier, text)
    byte_symbolizer = make_array_symbolizer(np.uint8)
    finder = RepeatFinder(
        length,
        np.uint8,
        byte_symbolizer,
        repeated_starts,
        shard_bytes,
        passages_per_anchor,
    )
    spans_df = finder.covered_spans(
        documents.select(key.alias("key"), to_utf8(text).alias("data"))
    )
    joined_df = join_on_key(
        documents, key, spans_df.withColumnRenamed("spans", "removed_spans")
    )
    added_schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    return with_arrow_columns(
        joined_df, [to_utf8(text), col("removed_spans")], _remove_spans, added_schema
    )


def repeated_starts(
    symbols: np.ndarray, offsets: np.ndarray, copies: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions in a shard where a repeated substring of `length` starts.

    Identical substrings form a contiguous run in the suffix array. A run is repeated if the copy
    counts of its suffixes sum to at least two, excluding substrings that cross a passage boundary.
    """
    suffix_array = build_suffix_array(symbols)
    is_run_start = (build_permuted_lcp(symbols, suffix_array) < length)[suffix_array]
    window_counts = np.diff(offsets) - length + 1
    weights = np.zeros(len(suffix_array), np.int8)
    weights[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.minimum(copies, 2), window_counts
    )

    run_offsets = np.append(np.flatnonzero(is_run_start), len(suffix_array))
    is_repeated = np.zeros(len(suffix_array), bool)
    is_repeated[suffix_array] = np.repeat(
        segment_sums(weights[suffix_array], run_offsets) > 1, np.diff(run_offsets)
    )
    return (is_repeated & (weights > 0))[:-1]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array | np.ndarray]:
    texts = texts.to_pylist()
    text_lengths = np.array([len(text) for text in texts], np.int64)
    removed_spans = Spans.from_arrow(spans)
    kept_bytes = [
        b"".join(text[start:end] for start, end in gaps)
        for text, gaps in zip(texts, removed_spans.gaps(text_lengths))
    ]
    return [
        text_lengths,
        removed_spans.totals(),
        removed_spans.to_arrow(),
        pa.array(kept_bytes, pa.binary()),
    ]
