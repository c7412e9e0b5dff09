"""File utilities for any file system that Spark is configured for."""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether the path is on the local file system: a disk or a network mount."""
        return self._fs.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise (
                FileExistsError(target.path)
                if target.exists()
                else OSError(f"Could not rename {self.path}")
            )

    def remove(self) -> None:
        """Recursively delete a scratch path. Only the code that created it, in the same run, may call this."""
        self._fs.delete(self._hadoop_path, True)

    def read_json(self) -> dict:
        """Read and parse a file written by `publish_json`."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, content: dict) -> None:
        """Atomically create this JSON file. Raises `FileExistsError` if it exists.

        Only one concurrent writer can succeed on a disk or network mount, where the file is hard-linked into place,
        and on HDFS, whose rename never overwrites. Object stores rename by copying, and require a single writer.
        """
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self.is_mounted():
            temp_file.move_to(self)
            return
        try:
            os.link(temp_file._mounted_path(), self._mounted_path())
        finally:
            temp_file.remove()

    def settle(self, compute_fn: Callable[[], dict]) -> dict:
        """Return the value stored in this file, computing and persisting it on the first run."""
        if self.exists():
            return self.read_json()
        content = compute_fn()
        self.publish_json(content)
        return content

    def _mounted_path(self) -> str:
        return self._fs.makeQualified(self._hadoop_path).toUri().getPath()


class Manifests:
    """Versioned JSON manifests under ``<path>/_versions``. The highest version describes the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, f"{path}/_versions")

    def latest(self) -> tuple[int, dict]:
        """Return the current version and its manifest; version 0 is empty.

        Versions are contiguous, so the latest is found by binary search: a running stream creates too many to list.
        """
        upper = 1
        while self._file(upper).exists():
            upper *= 2
        lower = upper // 2
        version = lower + bisect_left(
            range(lower + 1, upper), True, key=lambda n: not self._file(n).exists()
        )
        return version, self._file(version).read_json() if version else {}

    def publish(self, version: int, manifest: dict) -> None:
        """Commit ``manifest`` as ``version``. Raises `FileExistsError` if another writer has committed that version."""
        self._file(version).publish_json(manifest)

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"


def read_files(spark: SparkSession, schema: str, paths: Collection[str]) -> DataFrame:
    """Read Parquet files or directories. With no paths, return an empty DataFrame that the optimizer prunes."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def read_folder(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a Parquet directory that is appended to, or return an empty DataFrame if it does not exist yet."""
    return read_files(spark, schema, [path] if Location(spark, path).exists() else [])
