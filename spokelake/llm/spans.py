"""Utilities for the spans (half-open intervals) to remove from a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from spokelake.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    segment_sums,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: Column) -> Column:
    """Sort an array of spans and merge those that are adjacent or overlapping."""

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    # Bind the sorted endpoints to a lambda argument so they are sorted once, not once per span.
    endpoints = struct(
        *(sort_array(spans[name]).alias(f"{name}s") for name in ("start", "end"))
    )
    return transform(array(endpoints), merge)[0]


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint, half-open spans. Those of text `t` are at `bounds[t]:bounds[t + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, spans: pa.ListArray) -> Spans:
        """Build from a column produced by `merge_spans`, treating null as no spans."""
        flat_spans, counts = from_list_array(spans)
        return cls(
            *(field.to_numpy() for field in flat_spans.flatten()),
            lengths_to_offsets(counts),
        )

    def totals(self) -> np.ndarray:
        """Return the total span length for each text."""
        return segment_sums(self.ends - self.starts, self.bounds)

    def gaps(self, text_lengths: np.ndarray) -> Iterator[list[tuple[int, int]]]:
        """Yield, for each text, the ranges not covered by any span."""
        starts = self.starts.tolist()
        ends = self.ends.tolist()
        for (lo, hi), length in zip(
            pairwise(self.bounds.tolist()), text_lengths.tolist()
        ):
            gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], length])
            yield [(start, end) for start, end in gaps if start < end]

    def to_arrow(self) -> pa.ListArray:
        pairs = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return to_list_array(pairs, self.bounds)
