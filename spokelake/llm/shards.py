"""Partition a corpus into small shards so that identical windows always land in the same shard.

A window's *anchor* is its minimizer: the substring that starts at the position with the smallest
hash. It depends only on the window's content, so identical windows have identical anchors.
Consecutive windows usually share an anchor too, and together they form a *passage*. Passages are
hash-partitioned by anchor, so a per-shard index finds every repeated window without reading any
other shard.

Three optimizations keep shards small without changing the result. Passages whose anchor occurs
only once are filtered out. Identical passages, identified by two 64-bit hashes, are deduplicated
and carry a copy count. Skewed anchors, which are shared by many distinct passages, have their
passages split recursively using longer anchors, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    pmod,
    struct,
)

from spokelake.llm.arrays import (
    to_binary_array,
    sliding_uint64,
    from_list_array,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    segment_sums,
)
from spokelake.llm.frames import split_batches, extend_schema, store
from spokelake.llm.spans import merge_spans
from spokelake.llm.words import hash_slices
from spokelake.scratch import drop_materialized

# Maps texts to (concatenated symbols, offsets of each text).
Symbolizer = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]
# Maps a shard's (symbols, passage offsets, passage copy counts, window size) to a boolean mask of
# the positions where a repeated window starts.
ShardSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]

_PASSAGE_KEY = ["anchor", "fingerprint"]
_PASSAGE_SCHEMA = "anchor long, fingerprint long"
_MATCH_SCHEMA = f"{_PASSAGE_SCHEMA}, start long, end long"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_array_symbolizer(dtype: type) -> Symbolizer:
    """Return a symbolizer for texts that are already packed arrays of `dtype` symbols."""

    def symbolize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.frombuffer(b"".join(texts), dtype)
        return (
            symbols,
            lengths_to_offsets([len(text) for text in texts]) // symbols.itemsize,
        )

    return symbolize


@dataclass(frozen=True)
class RepeatFinder:
    """Finds windows of `window` symbols that occur at more than one position in a corpus."""

    window: int
    dtype: type
    symbolize: Symbolizer
    search: ShardSearch
    shard_symbols: int
    passages_per_anchor: int = 512

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A window must hold at least one symbol")

    def covered_spans(self, texts_df: DataFrame) -> DataFrame:
        """Return the `spans` covered by repeated windows, for each `key` whose `data` has any.

        Spans have a `start` and an `end`, and are merged and sorted. The result is materialized.
        """
        sequences_df = texts_df.select(
            "key", "data", lit(1).cast("long").alias("copies")
        )
        return self._covered_spans(sequences_df, choices=ceil(0.6 * self.window))

    def _covered_spans(self, sequences_df: DataFrame, choices: int) -> DataFrame:
        """Compute `covered_spans` for sequences weighted by a `copies` count.

        A window's anchor starts at one of its first `choices` positions.
        """
        candidates_df = self._candidates(sequences_df, choices)
        representative = F.min(struct("key", "start", "windows")).alias("example")
        distinct_df = store(
            candidates_df.groupBy(*_PASSAGE_KEY)
            .agg(F.sum("copies").alias("copies"), representative)
            .select(*_PASSAGE_KEY, "copies", "example.*")
        )
        symbol_count = (
            distinct_df.agg(F.sum(col("windows") + self.window - 1)).first()[0] or 1
        )
        is_skewed = (col("count") > self.passages_per_anchor) & lit(choices > 1)
        skewed_anchors_df = store(
            distinct_df.groupBy("anchor").count().filter(is_skewed)
        )
        passages_df = self._cut(sequences_df, distinct_df)

        shard_id = pmod("anchor", lit(ceil(symbol_count / self.shard_symbols)))
        search_args = self.dtype, self.search, self.window
        matches_df = store(
            passages_df.join(skewed_anchors_df, "anchor", "left_anti")
            .withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _search_shard(shard, *search_args), _MATCH_SCHEMA
            )
        )
        intermediates = [
            candidates_df,
            distinct_df,
            skewed_anchors_df,
            passages_df,
            matches_df,
        ]
        if not skewed_anchors_df.isEmpty():
            skewed_df = passages_df.join(skewed_anchors_df, "anchor", "left_semi")
            skewed_df = skewed_df.select(
                struct(*_PASSAGE_KEY).alias("key"), "data", "copies"
            )
            skew_finder = replace(self, symbolize=make_array_symbolizer(self.dtype))
            intermediates.append(
                skew_finder._covered_spans(skewed_df, max(choices // 12, 1))
            )
            matches_df = matches_df.unionByName(
                intermediates[-1].select("key.*", inline("spans"))
            )

        span = struct(
            *((col("offset") + col(name)).alias(name) for name in ("start", "end"))
        )
        spans_df = store(
            candidates_df.select(*_PASSAGE_KEY, "key", col("start").alias("offset"))
            .join(matches_df, _PASSAGE_KEY)
            .groupBy("key")
            .agg(collect_set(span).alias("spans"))
            .withColumn("spans", merge_spans(col("spans")))
        )
        drop_materialized(*intermediates)
        return spans_df

    def _candidates(self, sequences_df: DataFrame, choices: int) -> DataFrame:
        """Materialize the locations of passages whose anchor occurs more than once."""
        added_schema = (
            "start long, windows long, anchor long, fingerprint long, anchor_count long"
        )
        schema = extend_schema(sequences_df, ["key", "copies"], added_schema)
        symbolize, window = self.symbolize, self.window

        def locate_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "data", size=1 << 18):
                symbols, offsets = symbolize(batch["data"].to_pylist())
                rows, *columns = find_passages(symbols, offsets, window, choices)
                source_rows = batch.select(["key", "copies"]).take(rows)
                yield pa.record_batch([*source_rows.columns, *columns], schema.names)

        locations_df = store(sequences_df.mapInArrow(locate_passages, schema))
        occurrences = F.sum(col("anchor_count") * col("copies")).alias("uses")
        repeated_df = store(
            locations_df.groupBy("anchor").agg(occurrences).filter(col("uses") > 1)
        )
        candidates_df = store(
            locations_df.drop("anchor_count").join(repeated_df, "anchor", "left_semi")
        )
        drop_materialized(locations_df, repeated_df)
        return candidates_df

    def _cut(self, sequences_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
        """Extract and materialize each distinct passage from one sequence that contains it."""
        symbolize, window = self.symbolize, self.window

        def extract_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(_deduplicate_batches(batches), "data"):
                symbols, offsets = symbolize(batch["data"].to_pylist())
                requests, counts = from_list_array(batch["wanted"])
                requests = pa.RecordBatch.from_struct_array(requests)
                starts = np.repeat(offsets[:-1], counts) + requests["start"].to_numpy()
                lengths = requests["windows"].to_numpy() + window - 1
                data = symbols[concat_ranges(starts, lengths)].tobytes()
                data = to_binary_array(
                    data, lengths_to_offsets(lengths) * symbols.itemsize
                ).cast(pa.binary())
                yield requests.select([*_PASSAGE_KEY, "copies"]).append_column(
                    "data", data
                )

        request = struct(*_PASSAGE_KEY, "copies", "start", "windows")
        requests_df = store(
            distinct_df.groupBy("key").agg(collect_list(request).alias("wanted"))
        )
        sources_df = sequences_df.select("key", "data").join(requests_df, "key")
        passages_df = store(
            sources_df.mapInArrow(
                extract_passages, f"{_PASSAGE_SCHEMA}, copies long, data binary"
            )
        )
        drop_materialized(requests_df)
        return passages_df


def _search_shard(
    shard: pa.Table, dtype: type, search: ShardSearch, window: int
) -> pa.Table:
    symbols, offsets = make_array_symbolizer(dtype)(shard["data"].to_pylist())
    is_repeated = search(symbols, offsets, shard["copies"].to_numpy(), window)
    is_run_start = run_start_mask(is_repeated)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    window_counts = np.diff(starts, append=len(symbols))[is_repeated[starts]]
    starts = starts[is_repeated[starts]]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    starts -= offsets[rows]
    spans = shard.select(_PASSAGE_KEY).take(rows).append_column("start", [starts])
    return spans.append_column("end", [starts + window_counts + window - 1])


def find_passages(
    symbols: np.ndarray, offsets: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's row, start, window count, anchor, fingerprint and anchor count."""
    data = symbols.tobytes()
    itemsize = symbols.itemsize

    def hash_ranges(starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return hash_slices(data, starts * itemsize, (starts + lengths) * itemsize).view(
            np.int64
        )

    # Rank each position by its first eight bytes, or by the whole anchor if that is shorter.
    anchor_size = window - choices + 1
    prefixes = sliding_uint64(data)[:-1:itemsize] << np.uint64(
        max(64 - 8 * anchor_size * itemsize, 0)
    )
    anchor_starts = _sliding_argmin(prefixes * _HASH_MULTIPLIER, choices)

    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.append(run_start_mask(anchor_starts), True)
    is_boundary[offsets] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < stops[rows]
    rows, starts, window_counts = (
        rows[in_bounds],
        boundaries[:-1][in_bounds],
        np.diff(boundaries)[in_bounds],
    )
    anchors = hash_ranges(anchor_starts[starts].astype(np.int64), anchor_size)

    # Periodic text selects the same anchor repeatedly. Merge such runs, up to a bounded length.
    run_starts = np.flatnonzero(
        run_start_mask(rows, anchors, (starts - offsets[rows]) // window)
    )
    run_offsets = np.append(run_starts, len(starts))
    rows, starts, window_counts = (
        rows[run_starts],
        starts[run_starts],
        segment_sums(window_counts, run_offsets),
    )
    fingerprints = hash_ranges(starts, window_counts + window - 1)
    return (
        rows,
        starts - offsets[rows],
        window_counts,
        anchors[run_starts],
        fingerprints,
        np.diff(run_offsets),
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the high 32 bits."""
    minima = values & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(values), dtype=np.uint64
    )
    buffer, current_width = np.empty_like(minima), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        np.minimum(minima[:-step], minima[step:], out=buffer[:-step])
        buffer[-step:] = minima[-step:]
        minima, buffer, current_width = buffer, minima, current_width + step
    return minima.astype(np.uint32)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by key within a task. Duplicates across tasks are harmless."""
    seen = set()
    for batch in batches:
        keys = zip(*(field.to_pylist() for field in batch["key"].flatten()))
        new_rows = {key: row for row, key in enumerate(keys) if key not in seen}
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))
