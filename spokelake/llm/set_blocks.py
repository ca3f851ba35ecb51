"""Set similarity self-join over distinct sets, processed in tiles of bounded size.

Uses prefix filtering: with tokens ordered from rarest to most frequent, two similar sets must share
a prefix token. A token's blocking key is the lowest node id among the sets that contain it, and a
set is assigned to the *block* of each of its prefix tokens. Near-duplicates have almost the same
blocking keys, so each set lands in few blocks, and boilerplate tokens sort too late to generate
candidate pairs. Blocks too large for one tile are split into slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokelake.llm.arrays import from_list_array, run_start_mask, segment_ids
from spokelake.llm.frames import store
from spokelake.llm.signature_tree import IntegerSets, SignatureTree, merge_labels
from spokelake.operators.components import connected_components
from spokelake.operators.joins import skew_join_aggregate, disable_broadcast
from spokelake.scratch import drop_materialized

_TILE_KEY = ["block", "row", "column"]
_TILE_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("node", "neighbor", "links")]
)
# Fixed overhead of each set in a tile, measured in tokens.
_TOKENS_PER_SET = 64


def min_required_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of tokens that a set must share with any similar set."""
    ceil_numerator = size * threshold.numerator + (threshold.denominator - 1)
    return call_function("div", ceil_numerator, lit(threshold.denominator))


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Similarity self-join of materialized sets with `node`, `size`, `copies` and `tokens` columns."""

    threshold: Fraction
    count_links: bool
    tile_tokens: int

    def links(self, sets: DataFrame) -> DataFrame:
        """Return materialized (`node`, `neighbor`) edges with the similarity graph's components.

        With `count_links`, a node's `links` sum to the total `copies` of all other similar sets.
        """
        members = self._members(sets)
        max_block_weight, total_weight = members.agg(
            F.max("block_weight"), F.sum("weight")
        ).first()
        num_buckets = ceil(4 * (total_weight or 1) / self.tile_tokens)
        if self.count_links or (max_block_weight or 0) <= self.tile_tokens:
            singletons = members.withColumns(
                {"label": col("node"), "in_core": lit(False)}
            )
            edges = store(
                self._search(self._slice_pairs(singletons), sets, members, num_buckets)
            )
            drop_materialized(members)
            return edges

        # An oversized block is mostly one near-duplicate cluster, its core. Two random partitionings
        # connect the core in linear time, leaving only pairs with a non-core set to compare.
        sampled_edges = store(
            self._search(self._two_cuts(members), sets, members, num_buckets)
        )
        components = connected_components(sampled_edges)
        labeled = store(_with_component_labels(members, components))
        remaining_edges = self._search(
            self._slice_pairs(labeled), sets, members, num_buckets
        )
        edges = store(remaining_edges.unionByName(sampled_edges))
        drop_materialized(members, sampled_edges, components, labeled)
        return edges

    def _members(self, sets: DataFrame) -> DataFrame:
        """Materialize the `node` and `weight` of each set in every `block` with multiple sets."""
        tokens = sets.select("node", "size", explode("tokens").alias("token"))
        shared_tokens = store(
            tokens.groupBy("token")
            .agg(count("*").alias("holders"), F.min("node").alias("block"))
            .filter(col("holders") > 1)
        )
        suffix_window = Window.partitionBy("node").orderBy(
            desc("holders"), desc("block")
        )
        assignments = store(
            tokens.join(disable_broadcast(shared_tokens), "token")
            .groupBy("node", "size", "holders", "block")
            .count()
            .withColumn("from_here_on", F.sum("count").over(suffix_window))
            .filter(
                col("from_here_on") >= min_required_overlap(col("size"), self.threshold)
            )
            .select("block", "node", (col("size") + _TOKENS_PER_SET).alias("weight"))
            .distinct()
        )
        block_weights = assignments.groupBy("block").agg(
            F.sum("weight").alias("block_weight")
        )
        members = store(
            skew_join_aggregate(assignments, block_weights, ["block"]).filter(
                "block_weight > weight"
            )
        )
        drop_materialized(shared_tokens, assignments)
        return members

    def _two_cuts(self, members: DataFrame) -> DataFrame:
        num_slices = F.ceil(col("block_weight") / self.tile_tokens)
        return (
            members.filter(num_slices > 1)
            .withColumn("row", explode(lit([0, 1])))
            .withColumn("column", pmod(xxhash64("row", "node"), num_slices))
            .select(*_TILE_KEY, "node", col("node").alias("label"))
        )

    def _slice_pairs(self, members: DataFrame) -> DataFrame:
        """Build a tile for each slice and pair of slices in a block, skipping core-only tiles."""
        in_core = col("in_core")
        weight = col("weight")
        slice_counts = members.groupBy("block").agg(
            *(
                F.ceil(
                    F.sum(when(condition, weight).otherwise(0)) / self.tile_tokens
                ).alias(name)
                for name, condition in {"outer": ~in_core, "inner": in_core}.items()
            )
        )
        node_hash = xxhash64("node")
        num_outer = col("outer")
        num_inner = col("inner")
        slice_id = when(in_core, num_outer + pmod(node_hash, num_inner)).otherwise(
            pmod(node_hash, num_outer)
        )
        num_partners = when(in_core, num_outer).otherwise(num_outer + num_inner)
        label = col("label")
        if self.count_links:
            # Pairs within a slice are counted in its diagonal tile. In other tiles, give the whole
            # slice one label to avoid double counting.
            label = when(slice_id == col("partner"), label).otherwise(slice_id)
        return (
            skew_join_aggregate(members, slice_counts.filter(num_outer > 0), ["block"])
            .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
            .select(
                "block",
                greatest(slice_id, "partner").alias("row"),
                least(slice_id, "partner").alias("column"),
                "node",
                label.alias("label"),
            )
        )

    def _search(
        self, tiles: DataFrame, sets: DataFrame, members: DataFrame, num_buckets: int
    ) -> DataFrame:
        """Find similar pairs in each tile. Most tiles are tiny, so send them to Python in buckets."""
        tile_sets = tiles.join(
            disable_broadcast(sets.select("node", "copies", "tokens")), "node"
        )
        if self.count_links:
            node_blocks = members.groupBy("node").agg(
                collect_list("block").alias("blocks")
            )
            tile_sets = tile_sets.join(node_blocks, "node")
        search_args = self.threshold, self.count_links

        def search_bucket(bucket: pa.Table) -> pa.Table:
            results = [_search_tile(tile, *search_args) for tile in _iter_tiles(bucket)]
            return pa.table(
                list(np.concatenate(results, axis=1)), schema=_TILE_RESULT_SCHEMA
            )

        bucket_id = pmod(xxhash64(*_TILE_KEY), lit(num_buckets))
        bucketed = tile_sets.withColumn("bundle", bucket_id).groupBy("bundle")
        return bucketed.applyInArrow(
            search_bucket, "node long, neighbor long, links long"
        )


def _search_tile(
    tile: pa.RecordBatch, threshold: Fraction, count_links: bool
) -> np.ndarray:
    tokens, sizes = from_list_array(tile["tokens"])
    tree = SignatureTree(tokens.to_numpy(), sizes, threshold)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    _, first_indices, group_ids = np.unique(tile["label"].to_numpy(), True, True)
    labels = first_indices[group_ids]
    links = np.zeros(len(nodes), np.int64)
    if count_links:
        components = np.arange(len(nodes))
        earlier_blocks = _get_earlier_blocks(tile)
        for left, right in tree.similar_pairs(labels):
            merge_labels(components, left, right)
            is_first_shared_block = earlier_blocks.overlaps(left, right) == 0
            np.add.at(links, left, copies[right] * is_first_shared_block)
            np.add.at(links, right, copies[left] * is_first_shared_block)
    else:
        components = labels
        for left, right in tree.similar_pairs(components):
            merge_labels(components, left, right)
    return np.stack([nodes, nodes[components], links])[
        :, (nodes != nodes[components]) | (links > 0)
    ]


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each set's current component as `label`, and `in_core` if it is the block's heaviest."""
    labeled = members.join(components, "node", "left").select(
        "block", "node", "weight", coalesce("component", "node").alias("label")
    )
    component_weights = labeled.groupBy("block", "label").agg(
        F.sum("weight").alias("weight")
    )
    cores = component_weights.groupBy("block").agg(
        F.max(struct("weight", "label"))["label"].alias("core")
    )
    in_core = col("label") == col("core")
    return skew_join_aggregate(labeled, cores, ["block"]).withColumn("in_core", in_core)


def _iter_tiles(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
    (batch,) = (
        bucket.sort_by([(name, "ascending") for name in _TILE_KEY])
        .combine_chunks()
        .to_batches()
    )
    starts = np.flatnonzero(
        run_start_mask(*(batch[name].to_numpy() for name in _TILE_KEY))
    )
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, batch.num_rows])
    )


def _get_earlier_blocks(tile: pa.RecordBatch) -> IntegerSets:
    blocks, counts = from_list_array(tile["blocks"])
    blocks = blocks.to_numpy()
    is_earlier = blocks < tile["block"][0].as_py()
    _, block_indices = np.unique(blocks[is_earlier], return_inverse=True)
    return IntegerSets(segment_ids(counts)[is_earlier], block_indices, len(counts))
