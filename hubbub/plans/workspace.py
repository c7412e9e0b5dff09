"""Readers for plan inputs, and a scratch workspace for plan outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubbub.operators.messages import preprocess, words
from hubbub.scratch import new_folder
from hubbub.sources.archive import Archive, ArchiveLayout, open_archives
from hubbub.sources.files import Location
from hubbub.sources.store import FolderStore
from hubbub.sources.tables import read_table, table_path, table_pattern
from hubbub.sources.topic import FolderTopic
from hubbub.streaming.runner import RunOptions
from hubbub.streaming.speed_layer import SpeedLayer

# Each state partition costs a state store instance and a few files per micro-batch. The minimum is the input
# size that justifies a partition while there are idle cores; the target applies once all cores are busy.
_MIN_BYTES_PER_PARTITION = 2**20
_TARGET_BYTES_PER_PARTITION = 16 * 2**20


def read_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and tokenize the stored messages, excluding stop words."""
    return words(
        preprocess(read_table(spark, data_dir, "chat_messages")),
        read_table(spark, data_dir, "stop_words"),
    )


def read_messages_and_polls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored messages and the live broadcast polls."""
    return read_table(spark, data_dir, "chat_messages"), read_table(
        spark, data_dir, "broadcast_polls"
    )


class Workspace:
    """A new scratch directory for a serving store, archives and checkpoints."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_folder(spark, "plan")

    def path(self, name: str) -> str:
        """Return the path of a workspace subdirectory."""
        return f"{self.root}/{name}"

    def store(self) -> FolderStore:
        """Return the workspace's serving store, without creating its tables."""
        return FolderStore(self.spark, self.path("store"))

    def archive(self, layout: ArchiveLayout) -> Archive:
        """Return the workspace's archive for ``layout``."""
        return Archive(self.spark, self.path(layout.name), layout)

    def speed_layer(self) -> SpeedLayer:
        """Build a speed layer that reads the exported topic."""
        return SpeedLayer(
            topic=FolderTopic(table_pattern(self.data_dir, "chat_wire"), "parquet"),
            store=self.store(),
            archives=open_archives(self.spark, self.root),
            stop_words=read_table(self.spark, self.data_dir, "stop_words"),
        )

    def backlog(self, table: str) -> RunOptions:
        """Return options to stream a table once, with the state partition count based on its size and the cores."""
        size_bytes = Location(self.spark, table_path(self.data_dir, table)).size()
        num_partitions = max(
            min(
                size_bytes // _MIN_BYTES_PER_PARTITION + 2,
                self.spark.sparkContext.defaultParallelism,
            ),
            min(
                size_bytes // _TARGET_BYTES_PER_PARTITION,
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            ),
        )
        return RunOptions(self.path("checkpoints"), state_partitions=num_partitions)
