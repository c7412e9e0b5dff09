"""The message topic, backed by Kafka or a file-based substitute.

Reads return ``record_id``, ``arrived_at`` and ``payload``. Publishing uses only ``payload``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol, get_args

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, shiftleft, unix_micros
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from hubbub.sources.files import Location
from hubbub.sources.tables import RECORD_SCHEMA

StartingOffsets = Literal["earliest", "latest"]

# A Kafka record ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 47


class Topic(Protocol):
    """A topic that producers publish to and streaming applications consume from."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available records as a batch."""

    def stream(
        self, spark: SparkSession, start: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        """Read records as a stream. ``start`` applies only the first time ``checkpoint_dir`` is used."""

    def publish(self, records_df: DataFrame) -> None:
        """Publish each row's ``payload`` as a record."""

    def stream_writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes each row's ``payload`` as a record."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package on the classpath.

    ``options`` are passed through to the connector: ``minPartitions`` increases read parallelism for topics
    with few partitions, and ``maxOffsetsPerTrigger`` limits the micro-batch size.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, "earliest")

    def stream(
        self, spark: SparkSession, start: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        return self._load(spark.readStream, start)

    def publish(self, records_df: DataFrame) -> None:
        """Publish records without a key, so that a high-volume channel is spread across all partitions."""
        self._values(records_df).write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def stream_writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return an at-least-once writer. The last batch may be resent after a crash, but not after a graceful stop."""
        return (
            self._values(records_df)
            .writeStream.format("kafka")
            .options(topic=self.name, **self._connection())
        )

    @staticmethod
    def _values(records_df: DataFrame) -> DataFrame:
        return records_df.select(col("payload").cast("binary").alias("value"))

    def _load(
        self, reader: DataFrameReader | DataStreamReader, start: StartingOffsets
    ) -> DataFrame:
        reader = reader.format("kafka").options(
            subscribe=self.name, startingOffsets=start, **self._connection()
        )
        record_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
            "offset"
        )
        return reader.load().select(
            record_id.alias("record_id"),
            col("timestamp").alias("arrived_at"),
            col("value").alias("payload"),
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic: text files with one payload per line, or Parquet exports of a topic.

    Text records have a null ID and use the file modification time as their arrival time.
    """

    path: str
    format: Literal["text", "parquet"] = "text"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def stream(
        self, spark: SparkSession, start: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        if start not in get_args(StartingOffsets):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        records_df = self._load(spark.readStream)
        start_position = Location(spark, f"{checkpoint_dir}/start.json").settle(
            lambda: {
                "skipped_until": (
                    self._last_written(spark) if start == "latest" else None
                )
            }
        )
        if start_position["skipped_until"] is None:
            return records_df
        return records_df.filter(
            unix_micros("_metadata.file_modification_time")
            > start_position["skipped_until"]
        )

    def publish(self, records_df: DataFrame) -> None:
        if Location(records_df.sparkSession, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"{self.path} belongs to a stream writer, whose log would hide other files."
            )
        self._rows(records_df).write.mode("append").format(self.format).save(self.path)

    def stream_writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a writer with exactly-once semantics, even after a crash. It must be the folder's only writer."""
        return (
            self._rows(records_df)
            .writeStream.format(self.format)
            .option("path", self.path)
        )

    def _rows(self, records_df: DataFrame) -> DataFrame:
        if self.format == "parquet":
            return records_df.select(
                current_timestamp().alias("arrived_at"), col("payload").cast("binary")
            )
        return records_df.select(col("payload").cast("string"))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.options(recursiveFileLookup="true", **self.options)
        if self.format == "parquet":
            return reader.schema(RECORD_SCHEMA).parquet(self.path)
        return reader.text(self.path).select(
            lit(None).cast("bigint").alias("record_id"),
            col("_metadata.file_modification_time").alias("arrived_at"),
            col("value").cast("binary").alias("payload"),
        )

    def _last_written(self, spark: SparkSession) -> int | None:
        """Return the latest file modification time in epoch microseconds."""
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path)
        )
        return files_df.agg(F.max(unix_micros("modificationTime"))).first()[0]
