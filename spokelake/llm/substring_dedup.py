"""Word-level exact substring deduplication, using one FM-index per shard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokelake.llm.fm_index import FmIndex
from spokelake.llm.frames import join_on_key, with_arrow_columns, row_key, to_utf8
from spokelake.llm.shards import RepeatFinder
from spokelake.llm.spans import SPANS_TYPE, Spans
from spokelake.llm.words import TokenizedTexts


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    keep_layout: bool = True,
    identifier: str = "doc_id",
    text: str = "text",
    shard_words: int = 1 << 19,
    passages_per_anchor: int = 512,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Windows are matched against the original input, ignoring whitespace between words. Adds
    `n_words`, `n_removed`, `removed_spans` (merged, in word offsets) and `kept_text`. With
    `keep_layout`, texts with no removals are unchanged and the remaining segments of other texts
    are joined with newlines. Otherwise, all remaining words are joined with a single space.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. `shard_words` and `passages_per_anchor` limit
    per-task memory and do not affect the result.
    """
    key = row_key(identifier, text)
    finder = RepeatFinder(
        window,
        np.uint64,
        _symbolize_words,
        repeated_starts,
        shard_words,
        passages_per_anchor,
    )
    spans_df = finder.covered_spans(
        documents.select(key.alias("key"), to_utf8(text).alias("data"))
    )
    joined_df = join_on_key(
        documents, key, spans_df.withColumnRenamed("spans", "removed_spans")
    )
    added_schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
    )
    remove_spans = partial(_remove_spans, keep_layout=keep_layout)
    return with_arrow_columns(
        joined_df, [to_utf8(text), col("removed_spans")], remove_spans, added_schema
    )


def repeated_starts(
    symbols: np.ndarray, offsets: np.ndarray, copies: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions in a shard's passages where a repeated window starts.

    The passages are queried against their own index, so a match requires a second occurrence.
    """
    index = FmIndex(symbols, offsets, doubled=copies > 1)
    return index.matching_statistics(symbols, offsets, occurrences=2) >= window


def _symbolize_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts)
    return words.hashes(), words.bounds


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, keep_layout: bool
) -> list[pa.Array | np.ndarray]:
    texts = texts.to_pylist()
    words = TokenizedTexts(texts)
    removed_spans = Spans.from_arrow(spans)
    removed_counts = removed_spans.totals()
    kept_texts = []
    for text, offset, gaps, n_removed in zip(
        texts, words.bounds, removed_spans.gaps(words.counts), removed_counts
    ):
        if n_removed:
            starts, ends = words.starts[offset:], words.ends[offset:]
            text = b"\n".join(
                words.data[starts[start] : ends[end - 1]] for start, end in gaps
            )
        kept_texts.append(text if keep_layout else b" ".join(text.split()))
    return [
        words.counts,
        removed_counts,
        removed_spans.to_arrow(),
        pa.array(kept_texts, pa.binary()).view(pa.string()),
    ]
