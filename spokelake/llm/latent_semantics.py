"""Document-level latent semantic analysis (LSA) over a fixed-size term space.

A text's terms are its hashed words, their word shapes, and a log-scale length bucket. Word shapes
capture stylistic similarity even between texts that have no words in common.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake.llm.arrays import run_start_mask, segment_ids
from spokelake.llm.frames import split_batches
from spokelake.llm.words import TokenizedTexts

# Vectors are scaled to about this norm and rounded to integers, so float32 dot products are exact.
VECTOR_LENGTH = 1 << 11
# Limits the number of rows per batch, and therefore the size of the batch's dense matrices.
BYTES_PER_ROW = 2048

# A word shape combines the character classes of the first and last byte, a length bucket, and
# whether the word repeats the previous one.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:?",
)
_OTHER_ASCII, _NOT_ASCII = 4, 5
_SIZE_CLASS = np.array([0, 0, 1, 1, 1, 2, 2, 2, 2, 3], np.int16)
_SHAPE_AXES = (6, 6, 4, 2)

_SHAPES = int(np.prod(_SHAPE_AXES))
_LENGTHS = 16
TERMS = 1024
_FIT_TASKS = 8


@dataclass(frozen=True)
class LsaModel:
    """Per-term IDF weights (`rarity`) and the top singular vectors (`directions`)."""

    rarity: np.ndarray
    directions: np.ndarray

    def vectors(self, texts: Sequence[bytes]) -> np.ndarray:
        """Embed each text as a row of norm `VECTOR_LENGTH`, or zeros if its projection is zero."""
        return _normalize_rows(
            _compute_tfidf(texts, self.rarity) @ self.directions
        ).astype(np.float32)


def fit_lsa_model(corpus: DataFrame, examples: DataFrame, dimensions: int) -> LsaModel:
    """Fit IDF weights on `corpus` and a truncated SVD on `examples`, using their `data` column."""
    doc_freqs = _count_document_frequencies(corpus)
    idf = 1 + np.log((1 + doc_freqs[:_LENGTHS].sum()) / (1 + doc_freqs))
    eigenvalues, eigenvectors = np.linalg.eigh(_compute_gram_matrix(examples, idf))
    top_indices = np.flatnonzero(eigenvalues > 1e-9 * eigenvalues[-1])[-dimensions:]
    return LsaModel(idf, eigenvectors[:, top_indices])


def count_terms(texts: Sequence[bytes]) -> np.ndarray:
    """Return the document-term count matrix. Every text has exactly one length-bucket term."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    row_offsets = segment_ids(words.counts) * TERMS
    byte_class = np.where(np.arange(256) < 0x80, _OTHER_ASCII, _NOT_ASCII).astype(
        np.int16
    )
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_class[list(characters.encode())] = class_id
    shape_features = (
        byte_class[words.octets[words.starts]],
        byte_class[words.octets[words.ends - 1]],
        _SIZE_CLASS.take(words.ends - words.starts, mode="clip"),
        run_start_mask(hashes, row_offsets),
    )
    length_buckets = np.minimum(
        np.log2(words.counts + 1).astype(np.int64), _LENGTHS - 1
    )
    flat_indices = [
        np.arange(len(texts)) * TERMS + length_buckets,
        row_offsets + _LENGTHS + np.ravel_multi_index(shape_features, _SHAPE_AXES),
        row_offsets
        + _LENGTHS
        + _SHAPES
        + (hashes % (TERMS - _LENGTHS - _SHAPES)).view(np.int64),
    ]
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * TERMS
    ).reshape(-1, TERMS)


def _compute_tfidf(texts: Sequence[bytes], idf: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.sqrt(count_terms(texts)) * idf)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.rint(matrix * (VECTOR_LENGTH / np.maximum(norms, 1)))


def _iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    return (
        batch["data"].to_pylist()
        for batch in split_batches(batches, "data", row_size=BYTES_PER_ROW)
    )


def _count_document_frequencies(corpus: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_sparse_batch(
            sum(
                (count_terms(texts) > 0).sum(axis=0)
                for texts in _iter_text_batches(batches)
            )
        )

    return _sum_to_dense(
        corpus.select("data").mapInArrow(count_partition, "cell long, value long"),
        TERMS,
    )


def _compute_gram_matrix(examples: DataFrame, idf: np.ndarray) -> np.ndarray:
    """Return the lower triangle of `X.T @ X` for the TF-IDF matrix `X`.

    The eigenvectors of this Gram matrix are the right singular vectors of `X`.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((TERMS, TERMS))
        for texts in _iter_text_batches(batches):
            tfidf = _compute_tfidf(texts, idf)
            gram_matrix += tfidf.T @ tfidf
        yield _to_sparse_batch(np.tril(gram_matrix))

    repartitioned = examples.select("data").repartition(_FIT_TASKS)
    return _sum_to_dense(
        repartitioned.mapInArrow(compute_partial_gram, "cell long, value long"),
        TERMS**2,
    ).reshape(TERMS, -1)


def _to_sparse_batch(values: np.ndarray | int) -> pa.RecordBatch:
    values = np.ravel(values).astype(np.int64)
    nonzero_indices = np.flatnonzero(values)
    return pa.record_batch(
        [nonzero_indices, values[nonzero_indices]], ["cell", "value"]
    )


def _sum_to_dense(sparse_entries: DataFrame, size: int) -> np.ndarray:
    sums = sparse_entries.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), size).astype(
        np.float64
    )
