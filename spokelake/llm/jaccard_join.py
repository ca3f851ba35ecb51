"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Documents with identical shingle sets are deduplicated into one node. A prefix filter prunes nodes
with too many unique shingles, and signature trees compare the remaining candidates. Shingles are
identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from spokelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    segment_sums,
)
from spokelake.llm.frames import (
    join_on_key,
    with_arrow_columns,
    row_key,
    store,
    unique_column_name,
    to_utf8,
)
from spokelake.llm.set_blocks import SetSimilarityJoin, min_required_overlap
from spokelake.llm.words import TokenizedTexts, hash_ngrams
from spokelake.operators.components import connected_components
from spokelake.operators.joins import skew_join_aggregate
from spokelake.scratch import drop_materialized


def cluster_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    identifier: str = "doc_id",
    text: str = "text",
    tile_tokens: int = 1 << 20,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the document's connected component.

    Two documents are linked if the Jaccard similarity of their shingles is at least `threshold`.
    ASCII letters are lowercased, and a text shorter than `shingle_words` forms a single shingle.
    With `count_links`, also add `n_links`, the number of other documents each one is linked to.
    This costs one comparison per similar pair of distinct sets, whereas components alone cost
    about one per set.

    Null texts and texts without words have no links. Each row is treated as a document, so
    duplicate rows are linked to each other. Null ids sort last when choosing `component_id`.
    `tile_tokens` limits memory use per task and does not affect the result.
    """
    similarity_join = SetSimilarityJoin(
        _to_fraction(threshold), count_links, tile_tokens
    )
    clusters = _compute_components(
        _select_keyed_texts(documents, identifier, text), shingle_words, similarity_join
    ).drop("is_first")
    return join_on_key(documents, row_key(identifier, text), clusters)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    identifier: str = "doc_id",
    text: str = "text",
    tile_tokens: int = 1 << 20,
) -> DataFrame:
    """Keep the row with the smallest id in each component of `cluster_similar_documents`."""
    similarity_join = SetSimilarityJoin(_to_fraction(threshold), False, tile_tokens)
    clusters = _compute_components(
        _select_keyed_texts(documents, identifier, text), shingle_words, similarity_join
    )
    key_col = unique_column_name(documents, "_key")
    representatives = clusters.filter("is_first").select(col("key").alias(key_col))
    keyed_docs = documents.withColumn(
        key_col, row_key(identifier, text)
    ).dropDuplicates([key_col])
    return keyed_docs.join(representatives, key_col, "left_semi").drop(key_col)


def build_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = TokenizedTexts([text.lower() for text in texts])
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], shingle_words - 1), 0
    )
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(texts))
    tokens = hash_ngrams(padded_hashes, shingle_words)[
        concat_ranges(starts, counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first_occurrence = run_start_mask(tokens)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return tokens[is_first_occurrence], lengths_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )


def _to_fraction(threshold: float) -> Fraction:
    fraction = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < fraction <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return fraction


def _select_keyed_texts(documents: DataFrame, identifier: str, text: str) -> DataFrame:
    return documents.select(
        row_key(identifier, text).alias("key"), to_utf8(text).alias("data")
    )


def _compute_components(
    texts: DataFrame, shingle_words: int, similarity_join: SetSimilarityJoin
) -> DataFrame:
    """Materialize one result per distinct `key`; `is_first` marks component representatives."""
    if shingle_words < 1:
        raise ValueError("A shingle must hold at least one word")
    summaries = store(
        _summarize_shingle_sets(texts, shingle_words, similarity_join.threshold)
    )
    nodes = store(_deduplicate_sets(summaries, similarity_join.threshold))

    def shingle_batch(data: pa.Array) -> list[pa.Array]:
        return [to_list_array(*build_shingle_sets(data.to_pylist(), shingle_words))]

    candidates = nodes.filter("may_link").select("first.key", "node", "size", "copies")
    passthrough_cols = {name: col(name) for name in ("node", "size", "copies")}
    candidate_texts = texts.dropDuplicates(["key"]).join(candidates, "key")
    shingle_sets = store(
        with_arrow_columns(
            candidate_texts,
            [col("data")],
            shingle_batch,
            "tokens array<long>",
            passthrough_cols,
        )
    )
    links = similarity_join.links(shingle_sets)
    components = connected_components(links)

    labeled_nodes = nodes.join(components, "node", "left")
    labeled_nodes = labeled_nodes.withColumn("component", coalesce("component", "node"))
    representatives = labeled_nodes.groupBy("component").agg(
        F.min("first")["key"].alias("first_key")
    )
    node_results = skew_join_aggregate(labeled_nodes, representatives, ["component"])
    link_count_cols = []
    if similarity_join.count_links:
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        node_results = node_results.join(link_counts, "node", "left")
        link_count_cols = [
            zeroifnull(col("copies") - 1 + zeroifnull("links")).alias("n_links")
        ]
    representative_key = coalesce("first_key", "key")
    clusters = store(
        summaries.select("key", "digest", col("size").alias("n_shingles"))
        .distinct()
        .join(node_results, "digest", "left")
        .select(
            "key",
            "n_shingles",
            representative_key["id"].alias("component_id"),
            (representative_key == col("key")).alias("is_first"),
            *link_count_cols,
        )
    )
    drop_materialized(summaries, nodes, shingle_sets, links, components)
    return clusters


def _summarize_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute the `size`, `digest` and `probe` prefix of each shingle set.

    The prefix holds up to 2k + 1 tokens, where k is the number of the set's tokens that can go
    unmatched while still meeting the threshold.
    """

    def summarize_batch(data: pa.Array) -> list[np.ndarray | pa.Array]:
        tokens, offsets = build_shingle_sets(data.to_pylist(), shingle_words)
        sizes = np.diff(offsets)
        digests = [
            xxh3_128_digest(tokens[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        max_unmatched = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        prefix_lengths = np.minimum(sizes, 2 * max_unmatched + 1)
        prefixes = to_list_array(
            tokens[concat_ranges(offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        )
        return [sizes, pa.array(digests, pa.binary()), prefixes]

    summary_schema = "size long, digest binary, probe array<long>"
    return with_arrow_columns(
        texts, [col("data")], summarize_batch, summary_schema, kept={"key": col("key")}
    )


def _deduplicate_sets(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct non-empty set, with `node`, `first`, `copies` and `may_link`.

    `node` is a unique id, `first` is the representative document, and `copies` is the row count.
    `may_link` is the result of a prefix filter: if the smaller of two similar sets allows k
    unmatched tokens, their k + 1 smallest shared tokens appear in both `probe` prefixes. A set
    whose prefix shares fewer tokens with all other prefixes combined cannot have a match.
    """
    unique_token_counts = (
        summaries.select(
            xxhash64("digest").alias("owner"), explode("probe").alias("token")
        )
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("lone"))
    )
    size = col("size")
    min_overlap = min_required_overlap(size, threshold)
    prefix_length = least(size, 2 * (size - min_overlap) + 1)
    min_prefix_overlap = least(
        min_overlap, min_overlap - min_required_overlap(min_overlap, threshold) + 1
    )
    nulls_last_key = struct(isnull("key.id").alias("nameless"), "key")
    return (
        summaries.filter(size > 0)
        .groupBy("digest", "size")
        .agg(F.min(nulls_last_key).alias("first"), count("*").alias("copies"))
        .withColumn("owner", xxhash64("digest"))
        .join(unique_token_counts, "owner", "left")
        .withColumn(
            "may_link", prefix_length - zeroifnull("lone") >= min_prefix_overlap
        )
        .withColumn("node", monotonically_increasing_id())
        .drop("owner", "lone")
    )
