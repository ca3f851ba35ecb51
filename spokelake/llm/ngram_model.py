"""A per-language byte n-gram model with modified Kneser-Ney smoothing, trained with Spark.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). Byte n-grams need no vocabulary, work for every script, and are too short for the
model to memorize the documents that it later scores.

The log probability of a byte is a sum of independent terms: a backoff weight for each of its known
contexts, and a lift (the log ratio to the backed-off probability) for each known n-gram ending in
it. The model is therefore just a sorted array of hashes with a weight for each. The most frequent
entries are broadcast, up to a limit. The rest are looked up with a join, since each text has few
of them and they are never hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    log2,
    rint,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spokelake.llm.arrays import (
    to_list_array,
    sliding_uint64,
    find_sorted,
    lengths_to_offsets,
    splitmix64,
    segment_sums,
    unique_with_inverse,
)
from spokelake.llm.frames import split_batches, store, to_valid_utf8
from spokelake.operators.joins import skew_join_aggregate
from spokelake.scratch import drop_materialized

# Weights are fixed-point integers, so their sums do not depend on summation order.
UNITS_PER_BIT = 1 << 20
PARTIAL_SCORE_SCHEMA = "units long, unseen array<long>"

_ENTRIES_SCHEMA = "hash long, weight int, occurrences long"
# Safe as sentinels because neither byte occurs in valid UTF-8.
_BEGIN, _END = b"\xff", b"\xfe"
_LIFT, _BACKOFF = 0, 8


@dataclass(frozen=True)
class NgramModel:
    """A trained model. `entries` (`hash`, `weight`, `occurrences`) can be saved like any table."""

    order: int
    entries: DataFrame

    def split(self, max_broadcast_entries: int) -> tuple[BroadcastEntries, DataFrame]:
        """Split into a size-limited broadcast of the most frequent entries and the remainder."""
        frequency_bucket = floor(log2("occurrences"))
        bucket_sizes = dict(self.entries.groupBy(frequency_bucket).count().collect())
        min_bucket = 0
        while (
            sum(count for bucket, count in bucket_sizes.items() if bucket >= min_bucket)
            > max_broadcast_entries
        ):
            min_bucket += 1
        frequent_entries = (
            self.entries.filter(frequency_bucket >= min_bucket)
            .select("hash", "weight")
            .toArrow()
        )
        arrays = [
            column.to_numpy() for column in frequent_entries.sort_by("hash").columns
        ]
        broadcast_arrays = self.entries.sparkSession.sparkContext.broadcast(arrays)
        return BroadcastEntries(self.order, broadcast_arrays), self.entries.filter(
            frequency_bucket < min_bucket
        )


@dataclass(frozen=True)
class BroadcastEntries:
    """The broadcast part of a model: sorted hashes and their weights."""

    order: int
    arrays: Broadcast

    def score(
        self, texts: Sequence[bytes], languages: np.ndarray
    ) -> list[np.ndarray | pa.Array]:
        """Return each text's summed weights and unmatched hashes, as in `PARTIAL_SCORE_SCHEMA`."""
        hashes, weights = self.arrays.value
        units = np.zeros(len(texts), np.int64)
        unmatched_hashes = [np.zeros(0, np.int64)]
        unmatched_rows = [np.zeros(0, np.int64)]
        for language, row_indices, ngrams, offsets in _iter_ngrams_by_language(
            texts, languages, self.order
        ):
            unique_ngrams, ngram_inverse = unique_with_inverse(ngrams)
            ngram_scores = np.full(len(unique_ngrams), -8 * UNITS_PER_BIT)
            for kind, subgrams in _iter_score_terms(unique_ngrams, self.order):
                lookup_hashes = _hash_entries(language, kind, subgrams)
                # Look up each hash once, in sorted order, for cache locality.
                unique_hashes, hash_inverse = unique_with_inverse(lookup_hashes)
                entry_indices = find_sorted(hashes, unique_hashes)[hash_inverse]
                ngram_scores[entry_indices >= 0] += weights[
                    entry_indices[entry_indices >= 0]
                ]
                if (entry_indices < 0).any():
                    positions = np.flatnonzero((entry_indices < 0)[ngram_inverse])
                    unmatched_hashes.append(lookup_hashes[ngram_inverse[positions]])
                    unmatched_rows.append(
                        row_indices[
                            np.searchsorted(offsets, positions, side="right") - 1
                        ]
                    )
            units[row_indices] = segment_sums(ngram_scores[ngram_inverse], offsets)
        unmatched_hashes = np.concatenate(unmatched_hashes)
        unmatched_rows = np.concatenate(unmatched_rows)
        counts = np.bincount(unmatched_rows, minlength=len(texts))
        return [
            units,
            to_list_array(
                unmatched_hashes[np.argsort(unmatched_rows)], lengths_to_offsets(counts)
            ),
        ]


def language_code(language: str) -> Column:
    """Hash the language column to the model's language id. Null counts as a separate language."""
    return xxhash64(language, isnull(language))


def with_log2_probability(
    partial_scores: DataFrame, rare_entries: DataFrame
) -> DataFrame:
    """Add `log2_probability` by combining partial scores with the weights of rare entries.

    `partial_scores` must be materialized and have a unique `key` and the columns of
    `PARTIAL_SCORE_SCHEMA`.
    """
    rare_scores = (
        partial_scores.select("key", explode("unseen").alias("hash"))
        .join(rare_entries, "hash")
        .groupBy("key")
        .agg(F.sum("weight").alias("rare_units"))
    )
    log2_prob = (col("units") + zeroifnull("rare_units")) / UNITS_PER_BIT
    scored = partial_scores.join(rare_scores, "key", "left").withColumn(
        "log2_probability", log2_prob
    )
    return scored.drop("units", "unseen", "rare_units")


def train_model(
    documents: DataFrame, order: int = 5, text: str = "text", language: str = "lang"
) -> NgramModel:
    """Train and materialize a model from all n-gram counts. Null text is treated as empty."""
    if not 1 <= order <= 7:
        raise ValueError("The order must be from 1 to 7")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", size=1 << 22):
            texts = batch["data"].to_pylist()
            languages = batch["language"].to_numpy()
            for language_id, _, ngrams, _ in _iter_ngrams_by_language(
                texts, languages, order
            ):
                ngrams, counts = np.unique(ngrams, return_counts=True)
                columns = [np.repeat(language_id, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["language", "gram", "occurrences"])

    highest_order_counts = store(
        documents.select(
            language_code(language).alias("language"), to_valid_utf8(text).alias("data")
        )
        .mapInArrow(count_ngrams, "language long, gram long, occurrences long")
        .groupBy("language", "gram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    estimates = store(
        _apply_discounts(_compute_adjusted_counts(highest_order_counts, order))
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_arrays = (
                batch[name].to_numpy() for name in ("language", "kind", "gram")
            )
            hashes = pa.array(_hash_entries(*key_arrays))
            yield batch.select(["weight", "occurrences"]).add_column(0, "hash", hashes)

    entries = _compute_weights(estimates, order).mapInArrow(
        hash_batches, _ENTRIES_SCHEMA
    )
    model = NgramModel(order, store(entries.sortWithinPartitions("hash")))
    drop_materialized(highest_order_counts, estimates)
    return model


def _compute_adjusted_counts(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for lower orders.

    A continuation count is the number of distinct bytes that precede an n-gram. `gram` packs the
    n-gram's bytes into one integer in little-endian order.
    """
    suffix = expr(f"shiftright(gram, 8 * ({order} - size))")
    lower_order_counts = (
        highest_order_counts.withColumn("size", explode(sequence(lit(1), lit(order))))
        .filter(col("size") > 1)
        .groupBy("language", "size", suffix.alias("gram"))
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumns({"size": col("size") - 1, "gram": shiftright("gram", 8)})
        .groupBy("language", "size", "gram")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("count"))
    )
    return lower_order_counts.unionByName(
        highest_order_counts.withColumns(
            {"size": lit(order), "count": col("occurrences")}
        )
    )


def _apply_discounts(ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (`own`) and its context's `backoff` weight."""
    counts_of_counts = {
        count: count_if(col("count") == count) for count in (1, 2, 3, 4)
    }
    scale = try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )

    def estimate_discount(count: int) -> Column:
        value = count - (count + 1) * scale * try_divide(
            counts_of_counts[count + 1], counts_of_counts[count]
        )
        return when((value > 0) & (value < count), value).otherwise(count / 2)

    discounts_by_count = array(*map(estimate_discount, (1, 2, 3)))
    discounts = ngrams.groupBy("language", "size").agg(
        discounts_by_count.alias("discounts")
    )
    discount = col("discounts")[least("count", lit(3)) - 1]
    # Window partitions stay small: a context is followed by at most 256 distinct bytes.
    context_window = Window.partitionBy("language", "size", "context")
    context_total = F.sum("count").over(context_window)
    return (
        skew_join_aggregate(ngrams, discounts, ["language", "size"])
        .withColumn("context", expr("gram & (shiftleft(1L, 8 * (size - 1)) - 1)"))
        .withColumn("own", (col("count") - discount) / context_total)
        .withColumn("backoff", F.sum(discount).over(context_window) / context_total)
        .drop("discounts", "count")
    )


def _compute_weights(estimates: DataFrame, order: int) -> DataFrame:
    """Compute the backoff weight of every context and the lift of every n-gram."""

    def select_entries(
        df: DataFrame, kind: int, gram_col: str, factor: Column
    ) -> DataFrame:
        return df.select(
            "language",
            (col("size") + kind).alias("kind"),
            col(gram_col).alias("gram"),
            rint(log2(factor) * UNITS_PER_BIT).cast("int").alias("weight"),
            "occurrences",
        )

    backoff_probability = col("backoff") * col("of_suffix")
    probability = col("own") + backoff_probability
    levels = [estimates.filter(col("size") == 1).withColumn("of_suffix", lit(1 / 256))]
    for size in range(2, order + 1):
        suffixes = levels[-1].select(
            "language", col("gram").alias("suffix"), probability.alias("of_suffix")
        )
        level = estimates.filter(col("size") == size).withColumn(
            "suffix", shiftright("gram", 8)
        )
        levels.append(level.join(suffixes, ["language", "suffix"]).drop("suffix"))
    contexts = estimates.groupBy("language", "size", "context").agg(
        F.max("backoff").alias("backoff"), F.sum("occurrences").alias("occurrences")
    )
    lifts = select_entries(
        reduce(DataFrame.unionByName, levels),
        _LIFT,
        "gram",
        probability / backoff_probability,
    )
    return lifts.unionByName(
        select_entries(contexts, _BACKOFF, "context", col("backoff"))
    )


def _iter_ngrams_by_language(
    texts: Sequence[bytes], languages: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield `(language, row_indices, ngrams, offsets)` for each language.

    Each text has one n-gram ending at each of its bytes, plus one ending at the end sentinel.
    """
    for language in np.unique(languages)[:, None]:
        row_indices = np.flatnonzero(languages == language)
        data = b"".join(_BEGIN * (order - 1) + texts[row] + _END for row in row_indices)
        is_predicted = np.frombuffer(data, np.uint8)[order - 1 :] != _BEGIN[0]
        ngrams = sliding_uint64(data)[: len(is_predicted)] & np.uint64(
            (1 << 8 * order) - 1
        )
        offsets = lengths_to_offsets([len(texts[row]) + 1 for row in row_indices])
        yield language, row_indices, ngrams[is_predicted].view(np.int64), offsets


def _iter_score_terms(
    ngrams: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    for size in range(1, order + 1):
        suffixes = ngrams >> 8 * (order - size)
        yield _LIFT + size, suffixes
        yield _BACKOFF + size, suffixes & ((1 << 8 * (size - 1)) - 1)


def _hash_entries(
    languages: np.ndarray, kinds: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    salt = splitmix64((languages + kinds).view(np.uint64))
    return splitmix64(salt ^ ngrams.view(np.uint64)).view(np.int64)
