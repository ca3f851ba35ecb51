"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Jobs cut lineage by writing Parquet there. Such a table survives the loss of any executor, is
read column by column, and tells Spark its true size, so it is broadcast only when it is small.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spokelake.files import StoragePath

_scoped_paths: ContextVar[list[StoragePath] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, StoragePath] = WeakKeyDictionary()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `rows` once, write them to the scratch directory and return the stored copy.

    The result is bound to `spark`, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    path = StoragePath(spark, new_scratch_location(spark, "table"))
    cleanup_paths = _scoped_paths.get()
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    rows.write.parquet(path.uri)
    materialized_df = spark.read.schema(rows.schema).parquet(path.uri)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        _materialized_paths.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete, on exit, the tables that `materialize` wrote inside the block.

    DataFrames built in the block must not be used after it. Yields a function that materializes
    a DataFrame in the enclosing scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    cleanup_paths: list[StoragePath] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            path.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokelake-"))
    return sc.getCheckpointDir()
