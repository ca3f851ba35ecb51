"""Exact top-k inner product search, using term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
builds an inverted index over one shard. For each query in one block, it accumulates the weighted
postings of the query's terms into a dense score array and selects the top k with a partial sort.
The per-shard results are then merged.
Nothing is broadcast or collected, so the query set can be as large as the candidate set.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from spokelake.llm.arrays import (
    find_sorted,
    from_list_array,
    lengths_to_offsets,
    run_start_mask,
    segment_ids,
)

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)
_INT64_LIMITS = np.iinfo(np.int64)


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize a dense vector to the nonzero `(term, weight)` entries of floor(scale * x).

    Returns null if the vector is null or has a null or non-finite component.
    """
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    entries = transform(
        vector,
        lambda x, i: struct(
            i.alias("term"), floor(x.cast("double") * scale).alias("weight")
        ),
    )
    return when(is_finite, F.filter(entries, lambda entry: entry["weight"] != 0))


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    tile_entries: int = 1 << 20,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `id` and `score`.

    Both inputs have an integer `id` and a sparse `vector` of integer `(term, weight)` entries.
    Ties are broken by the smaller id. Every candidate is scored, so one with no terms in common
    scores 0. Scores are exact and saturate at the int64 limits. Each shard or block holds about
    `tile_entries` entries.

    Rows with a null id or vector are ignored, as are entries containing a null. Duplicate
    candidates each get their own rank. Duplicate queries are deduplicated, and queries with the
    same id share one result list.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = _filter_valid_vectors(queries_df)
    candidates_df = _filter_valid_vectors(candidates_df)
    num_blocks = ceil(_count_entries(queries_df) / tile_entries)
    parallelism = candidates_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(_count_entries(candidates_df) / tile_entries),
        ceil(parallelism / num_blocks),
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    # Collapse duplicates into one row with a count, so heavily duplicated rows cannot skew a shard.
    deduped_df = candidates_df.groupBy("id", "vector").agg(count("*").alias("copies"))
    query_tiles = _replicate_to_tiles(
        queries_df.distinct(), ("block", num_blocks), ("shard", num_shards)
    )
    candidate_tiles = _replicate_to_tiles(
        deduped_df, ("shard", num_shards), ("block", num_blocks)
    )
    hits_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "query_id long, id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    ranked_df = hits_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(col("id").cast("long"), "vector").dropna()


def _count_entries(df: DataFrame) -> int:
    """Return the total number of vector entries plus one per row, with a minimum of 1."""
    return df.agg(F.sum(size("vector") + 1)).first()[0] or 1


def _replicate_to_tiles(
    df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
):
    """Hash-partition rows along one axis of the tile grid and replicate them along the other."""
    tiled_df = df.select(
        "*",
        pmod(xxhash64("id", "vector"), lit(hash_axis[1]))
        .cast("int")
        .alias(hash_axis[0]),
        explode(sequence(lit(0), lit(replica_axis[1] - 1))).alias(replica_axis[0]),
    )
    # Tiles are compute-heavy for their size in bytes, so AQE must not coalesce their partitions.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(4 * hash_axis[1] * replica_axis[1], 64 * parallelism)
    return tiled_df.repartition(num_partitions, "block", "shard").groupBy(
        "block", "shard"
    )


class _InvertedIndex:
    """Maps each term to its posting list: the shard rows that contain it and their weights."""

    def __init__(self, vectors: pa.ChunkedArray):
        terms, weights, lengths = _entries(vectors)
        order = np.argsort(terms, kind="stable")
        term_starts = np.flatnonzero(run_start_mask(terms[order]))
        self.terms = terms[order[term_starts]]
        self.bounds = np.append(term_starts, len(terms))
        self.rows = segment_ids(lengths)[order]
        self.weights = weights[order]
        self.size = len(lengths)
        self.heaviest_row = np.bincount(self.rows, np.abs(self.weights * 1.0), 1).max()

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the inner product of one query with every row."""
        may_overflow = self.heaviest_row * np.abs(weights * 1.0).sum() >= 2.0**62
        scores = np.zeros(self.size, object if may_overflow else np.int64)
        term_indices = find_sorted(self.terms, terms)
        for i, weight in zip(
            term_indices[term_indices >= 0].tolist(),
            weights[term_indices >= 0].tolist(),
        ):
            postings = slice(self.bounds[i], self.bounds[i + 1])
            products = self.weights[postings].astype(scores.dtype, copy=False) * weight
            np.add.at(scores, self.rows[postings], products)
        return (
            scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)
            if may_overflow
            else scores
        )


def _entries(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries, lengths = from_list_array(vectors)
    terms, weights = (field.cast(pa.int64()) for field in entries.flatten())
    is_valid = terms.is_valid().to_numpy(zero_copy_only=False)
    return (
        terms.fill_null(0).to_numpy(),
        weights.fill_null(0).to_numpy() * is_valid,
        lengths,
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not (block.num_rows and shard.num_rows):
        return _HITS_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    copies = np.minimum(shard["copies"].to_numpy(), k)
    index = _InvertedIndex(shard["vector"])
    all_rows = np.arange(len(ids))
    terms, weights, lengths = _entries(block["vector"])

    hits = []
    for query_id, (start, end) in zip(
        block["id"].to_pylist(), pairwise(lengths_to_offsets(lengths))
    ):
        scores = index.scores(terms[start:end], weights[start:end])
        rows = np.flatnonzero(ids != query_id) if skip_own_id else all_rows
        rows = rows[_top_k_indices(scores[rows], k)]
        rows = np.repeat(rows, copies[rows])
        hits.append(np.stack([np.full(len(rows), query_id), ids[rows], scores[rows]]))
    return pa.table(list(np.concatenate(hits, axis=1)), schema=_HITS_SCHEMA)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, unsorted, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
