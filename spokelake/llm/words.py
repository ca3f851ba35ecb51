"""Vectorized word tokenization and hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh3_64_intdigest

from spokelake.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice of `data`."""
    slices = zip(starts.tolist(), ends.tolist())
    return np.array(
        [xxh3_64_intdigest(data[start:end]) for start, end in slices], np.uint64
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` words, including those that cross text boundaries."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return splitmix64(ngram_hashes)


class TokenizedTexts:
    """A batch of texts tokenized into words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words, starting at word index
    `bounds[t]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b""])
        self.octets = np.frombuffer(self.data, np.uint8)
        is_whitespace = (self.octets == 0x20) | (
            (self.octets >= 0x09) & (self.octets <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        first_chunk = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(first_chunk) + lengths.view(np.uint64) * _GOLDEN_RATIO
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ next_chunk)
            pending = pending[remaining > 8]
        hashes[pending] = hash_slices(
            self.data, self.starts[pending], self.ends[pending]
        )
        return hashes

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each n-gram within a text, and the count per text."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts
