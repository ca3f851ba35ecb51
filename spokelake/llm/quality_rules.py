"""Document quality filtering with heuristic metrics and per-language perplexity bands."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, median, rint, sqrt

from spokelake.llm.arrays import lengths_to_offsets, segment_ids, segment_sums
from spokelake.llm.frames import (
    join_on_key,
    with_arrow_columns,
    row_key,
    store,
    to_valid_utf8,
)
from spokelake.llm.ngram_model import (
    PARTIAL_SCORE_SCHEMA,
    NgramModel,
    language_code,
    train_model,
    with_log2_probability,
)
from spokelake.llm.words import TokenizedTexts, hash_ngrams
from spokelake.operators.joins import skew_join_aggregate
from spokelake.scratch import drop_materialized

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_MEASURES_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
# Each distinct n-gram is looked up once per batch, so larger batches save lookups.
_BATCH_BYTES = 1 << 22
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_PUNCTUATION = string.punctuation.encode()
# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A language's band extends from `spreads_below` spreads below its median log perplexity to
    `spreads_above` spreads above it. The spread is the scaled MAD, with a floor of `min_spread`
    times the median. Short texts have higher sampling variance, so their band is wider: a text of
    `steady_words` words is allowed twice the variance of a very long one.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    spreads_below: float = 4.0
    spreads_above: float = 6.0
    min_spread: float = 0.015
    steady_words: int = 300


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    max_broadcast_entries: int = 1 << 22,
) -> DataFrame:
    """Add quality metrics, perplexity, the allowed perplexity band and a `kept` flag.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that duplicate an
    earlier line) and `n_repeat_words` (words in repeated 8-grams). `base_failed` flags texts that
    are too short or too repetitive. The remaining documents determine the bands, and are kept if
    their per-word `log2_perplexity` is between `band_low` and `band_high`: boilerplate falls below
    the band and noise above it. Standalone punctuation is excluded from the perplexity word count,
    so separators cannot lower the score of noisy text. If no `model` is given, one is trained on
    all the documents.

    Null text is treated as empty and fails. Null is treated as a separate language, and a
    language's only document is always within its band. Duplicate rows get the same result and
    count once toward the bands. `max_broadcast_entries` limits how much of the model is broadcast
    to each task and does not affect the result.
    """
    ngram_model = model or train_model(documents, text=text_col, language=language_col)
    common_model, rare_entries = ngram_model.split(max_broadcast_entries)

    def compute_metrics(
        texts: pa.Array, languages: pa.Array
    ) -> list[np.ndarray | pa.Array]:
        texts = texts.to_pylist()
        word_counts = [
            len(text.translate(None, _PUNCTUATION).split()) for text in texts
        ]
        return [
            *measure_texts(texts),
            np.array(word_counts),
            *common_model.score(texts, languages.to_numpy()),
        ]

    key = row_key(id_col, text_col, language_code(language_col))
    passthrough_cols = {"key": key, "language": language_code(language_col)}
    input_cols = [to_valid_utf8(text_col), language_code(language_col)]
    output_schema = f"{_MEASURES_SCHEMA}, spoken long, {PARTIAL_SCORE_SCHEMA}"
    metrics = with_arrow_columns(
        documents,
        input_cols,
        compute_metrics,
        output_schema,
        passthrough_cols,
        size=_BATCH_BYTES,
    )
    metrics = store(metrics.dropDuplicates(["key"]))

    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    scored = store(
        with_log2_probability(metrics, rare_entries)
        .withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)
        .withColumn("log2_perplexity", -col("log2_probability") / (col("spoken") + 1))
        .drop("log2_probability", "spoken")
    )
    drop_materialized(metrics, *([] if model else [ngram_model.entries]))
    in_band = col("log2_perplexity").between(col("band_low"), col("band_high"))
    results = _with_perplexity_bands(scored, rules).withColumn(
        "kept", ~col("base_failed") & in_band
    )
    return join_on_key(documents, key, results.drop("language"))


def measure_texts(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Count words, word characters, symbols, duplicate lines and repeated words per UTF-8 text."""
    words = TokenizedTexts(texts)
    char_counts = [len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts]
    symbol_counts = [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    dup_line_counts = [len(lines) - len(set(lines)) for lines in non_blank_lines]
    counts = np.array([char_counts, symbol_counts, dup_line_counts], np.int64)
    return [words.counts, *counts, _count_repeated_words(words)]


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts, counts = words.windows(REPEAT_WINDOW)
    window_hashes = hash_ngrams(words.hashes(), REPEAT_WINDOW)[starts] + segment_ids(
        counts
    ).view(np.uint64)
    codes = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(codes)[codes] > 1
    # Count a repeated window's words only up to the next one, so overlaps are not double counted.
    covered_words = np.zeros(len(starts), np.int64)
    gaps = np.diff(starts[is_repeated], append=words.bounds[-1])
    covered_words[is_repeated] = np.minimum(gaps, REPEAT_WINDOW)
    return segment_sums(covered_words, lengths_to_offsets(counts))


def _with_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Add `band_low` and `band_high`. Rounding keeps the exact medians' aggregation state small."""
    log_perplexity = col("log2_perplexity")
    length_factor = sqrt(1 + rules.steady_words / (col("n_words") + 1))
    passing = scored.filter(~col("base_failed"))
    medians = passing.groupBy("language").agg(
        median(rint(log_perplexity * 256) / 256).alias("centre")
    )
    deviation = rint(F.abs(log_perplexity - col("centre")) / length_factor * 256) / 256
    spread = greatest(
        _MAD_SCALE_FACTOR * median(deviation), rules.min_spread * col("centre")
    )
    with_medians = skew_join_aggregate(passing, medians, ["language"])
    bands = store(
        with_medians.groupBy("language", "centre").agg(spread.alias("spread"))
    )
    return (
        scored.join(bands, "language", "left")
        .withColumn(
            "band_low",
            col("centre") - rules.spreads_below * col("spread") * length_factor,
        )
        .withColumn(
            "band_high",
            col("centre") + rules.spreads_above * col("spread") * length_factor,
        )
        .drop("centre", "spread")
    )
