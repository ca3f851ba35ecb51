"""Spark helpers shared by the operators: join keys, size-bounded batches and materialization.

Operators select only the columns they need, under internal names, and then add their results to
the input DataFrame. A result column replaces any input column of the same name; all others pass
through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import StructType

from spokelake.llm.arrays import lengths_to_offsets, run_start_mask
from spokelake.scratch import materialize

_STEP_SETTINGS = {
    # A step's shuffle files are never read again once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so that it survives executor loss."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def to_utf8(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def to_valid_utf8(text_col: str) -> Column:
    """Like `to_utf8`, but replace invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text_col), lit("")).cast("binary")


def row_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a non-null join key, with a content hash to distinguish rows that share an id."""
    return struct(col(id_col).alias("id"), xxhash64(*content_cols).alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_on_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `df`, joining `key` to its "key" column."""
    key_col = unique_column_name(df, "_key")
    struct_col = unique_column_name(df, "_facts")
    value_cols = [name for name in lookup_df.columns if name != "key"]
    packed = lookup_df.select(
        col("key").alias(key_col), struct(*value_cols).alias(struct_col)
    )
    joined = df.withColumn(key_col, key).join(packed, key_col, how)
    return joined.withColumns(
        {name: col(struct_col)[name] for name in value_cols}
    ).drop(key_col, struct_col)


def extend_schema(df: DataFrame, kept: Sequence[str], added_ddl: str) -> StructType:
    """Return the schema of the `kept` columns of `df`, followed by the fields in `added_ddl`."""
    return StructType(
        [*(df.schema[name] for name in kept), *StructType.fromDDL(added_ddl)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    size: int = 1 << 20,
    row_size: int = 64,
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `size` bytes or list elements of `column`.

    Each row adds an overhead of `row_size`. Rows are never split, so memory use scales with
    `size` plus the longest row, regardless of Spark's batch size.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(
            length_fn(values).fill_null(0).to_numpy() + row_size
        )[:-1]
        split_points = np.flatnonzero(run_start_mask(row_offsets // size))
        for start, end in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, end - start)


def with_arrow_columns(
    df: DataFrame,
    sources: Sequence[Column],
    compute_fn: Callable[..., Sequence[pa.Array | np.ndarray]],
    added_ddl: str,
    kept: Mapping[str, Column] | None = None,
    **batch_options: int,
) -> DataFrame:
    """Add the columns computed by applying `compute_fn` to Arrow batches of `sources`.

    Batches are sized by the first source column. The new columns follow the `kept` columns,
    which default to all columns of `df`.
    """
    added_schema = StructType.fromDDL(added_ddl)
    source_names = [unique_column_name(df, f"_source_{i}") for i in range(len(sources))]
    kept_cols = (
        ["*"] if kept is None else [column.alias(name) for name, column in kept.items()]
    )
    source_cols = (source.alias(name) for name, source in zip(source_names, sources))
    input_df = df.select(*kept_cols, *source_cols).drop(*added_schema.names)
    # Use temporary column names, since Spark cannot pass a name like "a.b" to the Python worker.
    passthrough = input_df.columns[: -len(source_names)]
    input_df = input_df.toDF(
        *(f"_passing_{i}" for i in range(len(passthrough))), *source_names
    )
    schema = StructType([*input_df.schema.fields[: len(passthrough)], *added_schema])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, source_names[0], **batch_options):
            results = compute_fn(*batch.columns[len(passthrough) :])
            yield pa.record_batch(
                [*batch.columns[: len(passthrough)], *results], schema.names
            )

    return input_df.mapInArrow(append_columns, schema).toDF(
        *passthrough, *added_schema.names
    )
