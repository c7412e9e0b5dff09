"""Manually driven streaming sources for tests."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hubbub.sources.tables import MESSAGE_SCHEMA
from hubbub.sources.topic import FolderTopic
from hubbub.streaming.runner import RunOptions
from tests.helpers import arrow_table, make_payload


class Feed:
    """A file-based topic and Parquet sources. Each write adds one file with a strictly increasing mtime."""

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self._folder = folder
        self._clock = int(time.time())
        (folder / "topic").mkdir()
        self.topic = FolderTopic(str(folder / "topic"))
        self.options = RunOptions(str(folder / "checkpoints"), state_partitions=2)

    def publish(self, messages: list[tuple]) -> None:
        (self._folder / "draft").write_bytes(
            b"".join(make_payload(*message) + b"\n" for message in messages)
        )
        self._deliver("topic")

    def add(
        self, rows: list[tuple], table: str = "messages", schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Append rows to a Parquet table and return the table as a streaming DataFrame."""
        pq.write_table(arrow_table(rows, schema), self._folder / "draft")
        self._deliver(table)
        return self._spark.readStream.schema(schema).parquet(str(self._folder / table))

    def crash_before_last_commit(self) -> None:
        """Simulate each stream crashing after writing its last batch but before committing it."""
        for commits_dir in self._folder.glob("checkpoints/*/commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def _deliver(self, target: str) -> None:
        self._clock += 1
        os.utime(self._folder / "draft", (self._clock, self._clock))
        (self._folder / target).mkdir(exist_ok=True)
        (self._folder / "draft").rename(self._folder / target / str(self._clock))
