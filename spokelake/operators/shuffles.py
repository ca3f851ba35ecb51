"""Repartitioning helpers that size shuffle partitions by row count.

Spark sizes them by compressed bytes. Readings compress so well that the resulting tasks can run
out of memory.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    nanvl,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 250_000

# Approximate number of bytes a task buffers before compressing.
_BUFFER_BYTES = 32 << 20
_ROWS_PER_BLOCK = 16_384


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], row_counts: DataFrame
) -> DataFrame:
    """Repartition by `keys` and an added salt column, `_lane`, that splits keys too big for a task.

    `row_counts` is a materialized table whose `count` sums to each key's row count. Keys must have
    low cardinality, such as table partitions. A key's rows with equal `salt_by` values share a salt.
    """
    total_rows = row_counts.agg(F.sum("count")).first()[0] or 0
    if total_rows <= ROWS_PER_TASK:
        return df.repartition(_choose_num_partitions(df, total_rows), *keys).withColumn(
            "_lane", lit(0)
        )
    # Comparing structs makes the join null-safe.
    join_key = struct(*keys)
    num_buckets = ceil(F.sum("count") / ROWS_PER_TASK).alias("_lanes")
    skewed_keys = (
        row_counts.groupBy(join_key.alias("_key"))
        .agg(num_buckets)
        .where(col("_lanes") > 1)
    )
    salt = pmod(xxhash64(*salt_by), coalesce("_lanes", lit(1)))
    return (
        df.join(broadcast(skewed_keys), join_key == col("_key"), "left")
        .select(*df.columns, salt.alias("_lane"))
        .repartition(_choose_num_partitions(df, total_rows), *keys, "_lane")
    )


def repartition_by_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`. Best for many small key groups in input that is cheap to count.

    Downstream per-key aggregations and windows need no shuffle, and sort too few rows to spill.
    """
    return df.repartition(_choose_num_partitions(df, df.count()), *keys)


def repartition_compressed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`. Best for large inputs with wide rows that are cheap to count.

    Each key's rows are shuffled as compressed columnar blocks, which are several times smaller
    than Spark's row-based shuffle format.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_deserialize_block, batch["_block"])

    shuffled = _pack_blocks(df, list(keys)).repartition(
        _choose_num_partitions(df, df.count()), *keys
    )
    return shuffled.mapInArrow(unpack_batches, df.schema)


def deduplicate_compressed(
    df: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Repartition like `repartition_compressed` and drop duplicate rows in the same shuffle.

    `salt_col` splits each key's rows into groups, each of which must fit in memory.
    """
    utc_schema = to_arrow_schema(df.schema)

    def unpack_and_deduplicate(blocks: pa.Table) -> pa.Table:
        group = pa.Table.from_batches(list(map(_deserialize_block, blocks["_block"])))
        return (
            group.group_by(group.column_names, use_threads=False)
            .aggregate([])
            .cast(utc_schema)
        )

    # Arrow compares floats bitwise, so normalize -0.0 to 0.0 and all NaNs to a single value.
    normalized_floats = {
        name: nanvl(col(name) + 0.0, lit(math.nan)).cast(dtype)
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    return (
        _pack_blocks(df.withColumns(normalized_floats), [*keys, salt_col])
        .repartition(_choose_num_partitions(df, df.count()), *keys)
        .groupBy(*keys, salt_col)
        .applyInArrow(unpack_and_deduplicate, df.schema)
    )


def _pack_blocks(df: DataFrame, keys: list[str]) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in _buffer_batches(batches, _BUFFER_BYTES):
            yield from _serialize_blocks(
                pa.Table.from_batches(buffered).combine_chunks(), keys
            ).to_batches()

    packed_schema = StructType(
        [*df.select(*keys).schema, StructField("_block", BinaryType())]
    )
    return df.mapInArrow(pack_batches, packed_schema)


def _choose_num_partitions(df: DataFrame, count: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / ROWS_PER_TASK),
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_bytes:
            yield buffered
            buffered, buffered_bytes = [], 0
    if buffered:
        yield buffered


def _serialize_blocks(table: pa.Table, keys: list[str]) -> pa.Table:
    """Return one row per block, with its `keys` and its rows as a compressed Arrow IPC stream."""
    indexed = table.select(keys).append_column("_row", pa.array(np.arange(len(table))))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    group_indices, blocks = [], []
    for group_index, row_indices in enumerate(groups["_row_list"]):
        for batch in (
            table.take(row_indices.values).combine_chunks().to_batches(_ROWS_PER_BLOCK)
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch)
            group_indices.append(group_index)
            blocks.append(sink.getvalue().to_pybytes())
    block_keys = groups.select(keys).take(pa.array(group_indices, pa.int64()))
    return block_keys.append_column("_block", pa.array(blocks, pa.binary()))


def _deserialize_block(block: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block.as_py(), options=options).read_next_batch()
