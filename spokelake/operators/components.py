"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from spokelake.scratch import drop_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of an undirected graph with `component`, a representative node.

    `edges` has the columns `node` and `neighbor`. Each iteration maps every node to the node with
    the minimum hash among itself and its neighbours. This shrinks the graph by a constant factor
    on average, so the number of iterations is logarithmic even for a long chain. No component is
    collected into a single task.
    """
    edges = materialize(_symmetrize_edges(edges))
    merge_maps = []
    for seed in count():
        merge_map = materialize(_choose_merge_targets(edges, seed))
        merge_maps.append(merge_map)
        previous_edges = edges
        edges = materialize(_contract_edges(edges, merge_map))
        drop_materialized(previous_edges)
        if edges.isEmpty():
            break

    # Later iterations have fewer nodes, so composing the mappings in reverse keeps each join small.
    labels = merge_maps[-1]
    for earlier_map in reversed(merge_maps[:-1]):
        later_map = labels.toDF("component", "merged_into")
        labels = earlier_map.join(later_map, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    labels = materialize(labels)
    drop_materialized(edges, *merge_maps)
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("neighbor").alias("node"), col("node").alias("neighbor"))
    return edges.select(
        inline(array(struct("node", "neighbor"), reverse_edge))
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        "node", explode(array("node", "neighbor")).alias("candidate")
    )
    candidate_hash = xxhash64(lit(seed), "candidate")
    return candidates.groupBy("node").agg(
        min_by("candidate", candidate_hash).alias("component")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    return (
        edges.join(merge_map.toDF("node", "one"), "node")
        .join(merge_map.toDF("neighbor", "other"), "neighbor")
        .filter(col("one") != col("other"))
        .select(col("one").alias("node"), col("other").alias("neighbor"))
        .distinct()
    )
