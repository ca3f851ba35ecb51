"""External catalog tables over existing Parquet files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokelake.files import StoragePath

_LAYOUT_PROPERTY = "spokelake.layout"


def create_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create or replace an external table over existing files and register all its partitions.

    No data is copied or deleted, and queries do not need a partition filter. If the table already
    has the same definition and partitions, only its cached file listings are invalidated.
    """
    root = StoragePath(spark, location)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    ddl = (
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"{_location_clause(spark, location)}"
    )
    partition_glob = "/".join(f"{column}=*" for column in partition_by)
    partitions_hash = root.digest_of_names(partition_glob) if partition_glob else ""
    layout_hash = hashlib.sha256(f"{ddl} {partitions_hash}".encode()).hexdigest()
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it could delete data"
            )
        if (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                _LAYOUT_PROPERTY
            )
            == layout_hash
        ):
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(ddl)
    if partition_by and root.exists():
        spark.catalog.recoverPartitions(name)
        # Set the hash last, so a table with partially recovered partitions is never reused.
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{layout_hash}')"
        )


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog schema at `location` if it does not already exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} {_location_clause(spark, location)}")


def _location_clause(spark: SparkSession, location: str) -> str:
    # Use an absolute path, as the catalog would resolve a relative one against its own directories.
    escaped_path = (
        StoragePath(spark, location)
        .absolute()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
