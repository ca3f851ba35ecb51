"""Score documents with a k-nearest-neighbors (k-NN) classifier.

The model is a bounded set of labeled LSA vectors. It is broadcast, and each task computes the
cosine similarity between a block of documents and every example, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from spokelake.llm.arrays import to_list_array, from_list_array
from spokelake.llm.frames import with_arrow_columns, row_key, store, to_utf8
from spokelake.llm.latent_semantics import BYTES_PER_ROW, LsaModel, fit_lsa_model
from spokelake.scratch import drop_materialized

NEUTRAL_SCORE = 0.5

_PRODUCTS_PER_BLOCK = 1 << 21


@dataclass(frozen=True)
class NeighborClassifier:
    """A k-NN classifier over labeled `examples` in an LSA space, where k is `neighbors`."""

    space: LsaModel
    examples: np.ndarray
    labels: np.ndarray
    neighbors: int

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a `score` from 0 to 1 based only on the text. Null text is treated as empty."""
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (
                self.space.rarity,
                self.space.directions,
                self.examples,
                self.labels,
                self.neighbors,
            )
        )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            idf, components, *knn_args = broadcast_model.value
            return [
                predict_knn_scores(
                    LsaModel(idf, components).vectors(texts.to_pylist()), *knn_args
                )
            ]

        return with_arrow_columns(
            documents,
            [to_utf8(text)],
            score_batch,
            "score double",
            row_size=BYTES_PER_ROW,
        )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    neighbors: int = 15,
    dimensions: int = 64,
    max_examples: int = 16_384,
    identifier: str = "doc_id",
    text: str = "text",
) -> NeighborClassifier:
    """Fit a classifier on at most `max_examples` documents labeled 0 or 1 in `labels`.

    Examples are sampled by hash, and IDF weights are computed over all documents. Null labels and
    labels without a matching document are ignored, multiple labels for a document are averaged,
    and examples are deduplicated. `neighbors` is capped at the square root of the example count.
    """
    if min(neighbors, dimensions, max_examples) < 1:
        raise ValueError("neighbors, dimensions and max_examples must be at least 1")
    corpus = documents.select(
        row_key(identifier, text).alias("key"), to_utf8(text).alias("data")
    )
    mean_labels = labels.groupBy(col(identifier).alias("id")).agg(
        avg(col(label).cast("double")).alias("label")
    )
    sampled_labels = (
        corpus.select("key", "key.id")
        .join(mean_labels.dropna(), "id")
        .distinct()
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    examples = store(
        corpus.join(broadcast(sampled_labels), "key").dropDuplicates(["key"])
    )
    lsa_model = fit_lsa_model(corpus, examples, dimensions)
    embedding_dim = lsa_model.directions.shape[1]

    def embed_batch(texts: pa.Array) -> list[pa.Array]:
        flat_vectors = lsa_model.vectors(texts.to_pylist()).ravel()
        return [to_list_array(flat_vectors, embedding_dim * np.arange(len(texts) + 1))]

    passthrough_cols = {"label": col("label")}
    embeddings = with_arrow_columns(
        examples,
        [col("data")],
        embed_batch,
        "vector array<float>",
        passthrough_cols,
        row_size=BYTES_PER_ROW,
    ).toArrow()
    drop_materialized(examples)
    vectors = (
        from_list_array(embeddings["vector"])[0]
        .to_numpy()
        .reshape(embeddings.num_rows, embedding_dim)
    )
    effective_neighbors = min(neighbors, int(np.sqrt(len(vectors))))
    return NeighborClassifier(
        lsa_model, vectors, embeddings["label"].to_numpy(), effective_neighbors
    )


def predict_knn_scores(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbors: int
) -> np.ndarray:
    """Return the mean label of each vector's nearest examples, weighted by cosine similarity.

    All examples tied with the k-th nearest are included. A vector that has no example with
    positive similarity gets `NEUTRAL_SCORE`.
    """
    scores = np.full(len(vectors), NEUTRAL_SCORE)
    if not len(examples):
        return scores
    block_size = max(_PRODUCTS_PER_BLOCK // len(examples), 1)
    for start in range(0, len(vectors), block_size):
        similarities = vectors[start : start + block_size] @ examples.T
        kth_similarity = np.partition(similarities, -neighbors, axis=1)[
            :, -neighbors, None
        ]
        flat_indices = np.flatnonzero(similarities >= np.maximum(kth_similarity, 1))
        row_indices, neighbor_indices = np.divmod(flat_indices, len(examples))
        weights = similarities.ravel()[flat_indices].astype(np.float64)
        total_weight = np.bincount(row_indices, weights, len(similarities))
        positive_weight = np.bincount(
            row_indices, weights * labels[neighbor_indices], len(similarities)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + block_size],
            where=total_weight > 0,
        )
    return scores
