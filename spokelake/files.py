"""Path operations for any file system Spark can write to: local disk, HDFS or object storage."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A file or directory accessed through the session's Hadoop FileSystem connectors."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, resolving relative paths the same way Spark does."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def digest_of_names(self, pattern: str) -> str:
        """Return a SHA-256 digest of the paths under this directory that match a glob pattern."""
        file_system, path = self._resolve()
        jvm = self.spark._jvm
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path.toString())
        matched_paths = hadoop_fs.FileUtil.stat2Paths(
            file_system.globStatus(hadoop_fs.Path(escaped_path, pattern))
        )
        listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(matched_paths)
        return hashlib.sha256(listing.encode()).hexdigest()

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def touch(self) -> None:
        file_system, path = self._resolve()
        file_system.create(path).close()

    def remove(self) -> None:
        """Delete this path recursively. Use only on uniquely named paths created by this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def skip_local_checksum_files(spark: SparkSession) -> None:
    """Disable writing `.crc` checksum files on the local file system for this process."""
    file_system_class = spark._jvm.org.apache.hadoop.fs.FileSystem
    file_system_class.getLocal(spark._jsc.hadoopConfiguration()).setWriteChecksum(False)
