"""Test exact top-k search against brute-force scoring."""

from random import Random

import pytest

from spokelake.llm.top_k_search import quantize_vector, top_k
from tests.builders import collect_rows, table
from tests.llm.corpora import with_colliding_columns

SPARSE_VECTOR_SCHEMA = "id long, vector array<struct<term: long, weight: long>>"


def sparse(spark, rows):
    vector_rows = [
        (vector_id, None if vector is None else list(vector.items()))
        for vector_id, vector in rows
    ]
    return with_colliding_columns(table(spark, SPARSE_VECTOR_SCHEMA, vector_rows))


@pytest.mark.parametrize("tile_entries", [60, 1 << 20], ids=["many tiles", "one block"])
def test_ranks_by_score_and_breaks_ties_by_smallest_id(spark, tile_entries):
    rng = Random(6)
    rows = [
        (
            vector_id,
            {term: rng.randint(-2, 2) for term in rng.sample(range(9), vector_id % 5)},
        )
        for vector_id in rng.sample(range(-100, 100), 200)
    ]
    queries = rows[:30]
    candidates = [*rows, *[rows[40]] * 12]
    expected = []
    for query_id, query_vector in queries:
        neg_scores = [
            (
                -sum(
                    weight * vector.get(term, 0)
                    for term, weight in query_vector.items()
                ),
                candidate_id,
            )
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        top_hits = enumerate(sorted(neg_scores)[:10], 1)
        expected += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in top_hits
        ]

    invalid_rows = [(None, {0: 9}), (500, None)]
    queries_df = sparse(spark, queries * 2 + invalid_rows)
    candidates_df = sparse(spark, candidates + invalid_rows)
    assert collect_rows(
        top_k(queries_df, candidates_df, tile_entries=tile_entries)
    ) == sorted(expected)


def test_computes_large_scores_exactly_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    vectors_df = sparse(
        spark, [(1, {0: 2**31 + 1, None: 5}), (2, {0: 2**31 + 3, 1: None})]
    )
    score = (2**31 + 1) * (2**31 + 3)
    assert collect_rows(top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, score),
        (2, 1, 1, score),
    ]


def test_quantize_vector_rounds_down_and_returns_null_for_invalid_vectors(spark):
    dense_vectors = [
        [0.5, 0.0, -0.0001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    vectors_df = table(
        spark, "id long, dense array<float>", list(enumerate(dense_vectors))
    )
    assert [
        row[1]
        for row in collect_rows(vectors_df.select("id", quantize_vector("dense", 1024)))
    ] == [
        [{"term": 0, "weight": 512}, {"term": 2, "weight": -1}],
        [],
        *[None] * 4,
    ]


def test_empty_queries_or_candidates_return_no_hits(spark):
    non_empty_df = sparse(spark, [(1, {0: 1})])
    empty_df = sparse(spark, [])
    assert (
        collect_rows(top_k(non_empty_df, empty_df))
        == collect_rows(top_k(empty_df, non_empty_df))
        == []
    )
