"""Alerts on authors who flood a channel and distort its ranking of most active users."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros

from hubbub.functions.clock import MINUTE, to_micros
from hubbub.operators.joins import skew_join
from hubbub.operators.messages import filter_not_null
from hubbub.operators.timeline import with_rolling_measures
from hubbub.scratch import staging
from hubbub.sources.archive import Archive, ArchiveLayout
from hubbub.sources.files import Location, read_folder
from hubbub.streaming.runner import LostCheckpointError, RunOptions, StreamGroup

_SPANS_PER_BLOCK = 20
_COUNTS = ArchiveLayout(
    "counts",
    "channel string, author string, ts timestamp, n bigint, batch bigint",
    "ts",
)
_ALERT_SCHEMA = (
    "channel string, author string, first_ts timestamp, last_ts timestamp, peak bigint"
)


@dataclass(frozen=True)
class FloodAlerts:
    """A persisted table of authors with ``threshold`` or more messages in one channel within ``span``.

    Each batch archives its counts by event time and reads earlier batches' counts within ``span`` of its own, so
    late or out-of-order data does not affect the result. Unlike per-key state, this also allows partial aggregation
    before the shuffle and spreads a hot key across tasks. Each batch writes only the alerts it creates or extends.
    """

    spark: SparkSession
    path: str
    threshold: int = 10
    span: timedelta = timedelta(seconds=30)

    def run(self, messages_df: DataFrame, options: RunOptions) -> None:
        """Consume a stream of messages and update the alerts after every micro-batch."""
        valid_df = filter_not_null(messages_df, "ts", "channel", "author").select(
            "channel", "author", "ts"
        )
        with StreamGroup(self.spark, options) as streams:
            checkpoint_marker = {"feeder": streams.identity("flood_alerts")}
            if (
                Location(self.spark, f"{self.path}/feeder.json").settle(
                    lambda: checkpoint_marker
                )
                != checkpoint_marker
            ):
                raise LostCheckpointError(self.path)
            streams.start(
                "flood_alerts", valid_df.writeStream.foreachBatch(self._take_in), MINUTE
            )

    def read(self) -> DataFrame:
        """Return the first and last time the threshold was reached, and the peak count, per channel and author."""
        return self._merged(
            read_folder(self.spark, _ALERT_SCHEMA, f"{self.path}/alerts")
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A retry after a crash writes duplicate rows, which are deduplicated on read."""
        counts_archive = Archive(batch_df.sparkSession, f"{self.path}/counts", _COUNTS)
        with staging(batch_df.sparkSession, "floods") as stage:
            counts_df = batch_df.groupBy("channel", "author", "ts").agg(
                count("*").alias("n")
            )
            counts_df = stage(
                counts_df.withColumn("batch", lit(batch_id).cast("bigint"))
            )
            history_df = counts_archive.around(counts_df, self.span).filter(
                col("batch") < batch_id
            )
            authors_df = counts_df.select("channel", "author").distinct()
            combined_df = (
                skew_join(history_df, authors_df, authors_df.columns, "left_semi")
                .distinct()
                .unionByName(counts_df)
            )
            self._merged(self._bursts(combined_df)).write.mode("append").parquet(
                f"{self.path}/alerts"
            )
            counts_archive.append(counts_df)

    @staticmethod
    def _merged(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy("channel", "author").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("peak").alias("peak"),
        )

    def _bursts(self, counts_df: DataFrame) -> DataFrame:
        span_micros = to_micros(self.span)

        def compute_rolling_count(window: WindowSpec) -> dict[str, Column]:
            # Subtracting two cumulative sums is O(1) per row; a sliding sum would recompute the whole frame each time.
            cumulative_count = F.sum("n").over(
                window.rangeBetween(Window.unboundedPreceding, 0)
            )
            expired_count = F.sum("n").over(
                window.rangeBetween(Window.unboundedPreceding, -span_micros)
            )
            return {"peak": cumulative_count - coalesce(expired_count, lit(0))}

        timeline_df = counts_df.withColumn("at", unix_micros("ts"))
        rolling_df = with_rolling_measures(
            timeline_df,
            ["channel", "author"],
            "at",
            span_micros,
            span_micros * _SPANS_PER_BLOCK,
            compute_rolling_count,
        )
        floods_df = rolling_df.filter(col("peak") >= self.threshold)
        return floods_df.select(
            "channel",
            "author",
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            "peak",
        )
