"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from spokelake.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_rows_with_ids,
    prose,
    collect_records,
    split_words,
)


@pytest.fixture(scope="module")
def rows():
    rng = Random(2)
    base_text = prose(rng, 150)
    header = prose(rng, 30)
    long_text = prose(rng, 20_000)
    texts = [prose(rng, 80), "ONE", "école", "ÉCOLE", "a b", "A\nB"]
    texts += [long_text, replace_random_words(rng, long_text, 9)]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [header + prose(rng, rng.randint(0, 40)) for _ in range(60)]
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    # With three-word shingles, the first two have a Jaccard similarity of exactly 0.9.
    boundary_texts = [" ".join(map(str, range(num_words))) for num_words in (12, 11, 9)]
    texts += [*edit_chain, *boundary_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return make_rows_with_ids([texts[0], *rng.sample(texts[1:], len(texts) - 1)])


def brute_force_jaccard_join(rows, shingle_size, threshold):
    """Yield each row with its shingle count, its component's minimum id and its link count."""
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )

    def is_similar(a, b):
        return a and len(a & b) >= Fraction(str(threshold)) * (
            len(a) + len(b) - len(a & b)
        )

    adjacency = [
        {j for j, b in enumerate(shingle_sets) if j != i and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    for index, row in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        doc_ids = {rows[node][0] for node in visited} - {None}
        yield *row, len(shingle_sets[index]), min(doc_ids, default=None), len(
            adjacency[index]
        )


@pytest.mark.parametrize("count_links", [False, True], ids=["components", "links"])
@pytest.mark.parametrize(
    ("size", "threshold", "tile_tokens"),
    [(3, 0.9, 6000), (5, 0.8, 1 << 20)],
    ids=["sliced blocks", "whole blocks"],
)
def test_clusters_and_links_match_brute_force(
    spark, rows, size, threshold, tile_tokens, count_links
):
    clustered_df = cluster_similar_documents(
        documents(spark, rows), size, threshold, count_links, tile_tokens=tile_tokens
    )
    columns = [
        "doc_id",
        "text",
        "n_shingles",
        "component_id",
        *["n_links"] * count_links,
    ]
    actual = Counter(
        tuple(row[name] for name in columns) for row in collect_records(clustered_df)
    )
    assert actual == Counter(
        row[: len(columns)] for row in brute_force_jaccard_join(rows, size, threshold)
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a  b"),
        (5, "c"),
        (6, None),
        (7, None),
    ]
    deduplicated = collect_records(drop_near_duplicates(documents(spark, rows)))
    assert sorted(row["doc_id"] for row in deduplicated) == [2, 5, 6, 7]


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert (
        collect_records(
            cluster_similar_documents(documents(spark, []), count_links=True)
        )
        == []
    )
    for invalid_kwargs in ({"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            cluster_similar_documents(documents(spark, []), **invalid_kwargs)
