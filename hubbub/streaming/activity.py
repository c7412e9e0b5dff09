"""Streaming sliding-window counts of messages and distinct chatters per channel."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, least, lit, sequence, when

from hubbub.functions.clock import (
    FIVE_MINUTES,
    shift_timestamp,
    window_index,
    window_start_from_index,
)
from hubbub.operators.counts import WINDOW_LATENESS, user_windows
from hubbub.operators.messages import filter_not_null
from hubbub.sources.files import read_folder
from hubbub.sources.versioned import VersionedTable
from hubbub.streaming.runner import RunOptions, StreamGroup

_WINDOW_SCHEMA = (
    "channel string, window_start timestamp, msgcount bigint, chatters bigint"
)
_PANE_SCHEMA = "channel string, author string, window_start timestamp, msgcount bigint, changed boolean"


@dataclass(frozen=True)
class SlidingActivity:
    """Channel activity in windows of ``length`` that slide by ``step``, including open windows.

    Streaming aggregations do not support exact distinct counts, and collecting a set of authors per window would
    put a large channel's entire audience in one row. Instead, the stream counts messages per author in panes
    (tumbling windows of ``step``), and each micro-batch uses the recent panes to recompute only the affected
    windows. A pane accepts messages until the maximum event time is ``lateness`` past its end; later ones are
    dropped and logged as late data.
    """

    spark: SparkSession
    path: str
    length: timedelta = timedelta(minutes=30)
    step: timedelta = FIVE_MINUTES
    lateness: timedelta = WINDOW_LATENESS

    def run(self, messages_df: DataFrame, options: RunOptions) -> None:
        """Consume a stream of messages and update the window counts."""
        if self.length % self.step:
            raise ValueError("The length of a window must be a whole number of steps.")
        panes_df = user_windows(
            filter_not_null(messages_df, "channel"), self.step, self.lateness
        ).drop("window_end")
        panes_table = VersionedTable(self.spark, f"{self.path}/panes", _PANE_SCHEMA)
        with StreamGroup(self.spark, options) as streams:
            streams.to_table(
                "sliding_activity",
                panes_df,
                panes_table,
                self._recent_panes,
                self.step,
                then=self._recount,
            )

    def read(self) -> DataFrame:
        """Return the current counts for all windows. Counts only increase, so the maximum is the latest value."""
        return (
            read_folder(self.spark, _WINDOW_SCHEMA, f"{self.path}/windows")
            .groupBy(
                "channel",
                "window_start",
                shift_timestamp("window_start", self.length).alias("window_end"),
            )
            .agg(
                F.max("msgcount").alias("msgcount"), F.max("chatters").alias("chatters")
            )
        )

    def _recent_panes(self, stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge updated panes with the stored panes that share a window with a pane that is still open."""
        retention_cutoff = stored_df.select(
            shift_timestamp(F.max("window_start"), -(self.length + self.lateness))
        ).scalar()
        retained_df = stored_df.filter(
            col("window_start") > retention_cutoff
        ).withColumn("changed", lit(False))
        return (
            retained_df.unionByName(updates_df.withColumn("changed", lit(True)))
            .groupBy("channel", "author", "window_start")
            .agg(F.max("msgcount").alias("msgcount"), F.max("changed").alias("changed"))
        )

    def _recount(self, panes_df: DataFrame) -> None:
        """Recompute and append windows with a changed pane, counting each author in their first pane of the window.

        Tracking the number of panes since each author was last seen allows panes to be pre-aggregated before
        they are exploded into their overlapping windows.
        """
        panes_per_window = self.length // self.step
        pane_gap = col("pane") - lag("pane").over(
            Window.partitionBy("channel", "author").orderBy("pane")
        )
        agg_exprs = [
            F.sum("msgcount").alias("msgcount"),
            F.max("changed").alias("changed"),
        ]
        new_author_count = when(
            col("panes_before") < col("since_seen"), col("authors")
        ).otherwise(0)
        windows_df = (
            panes_df.withColumn("pane", window_index("window_start", self.step))
            .withColumn("since_seen", least(pane_gap, lit(panes_per_window)))
            .groupBy("channel", "pane", "since_seen")
            .agg(*agg_exprs, count("author").alias("authors"))
            .withColumn(
                "panes_before", explode(sequence(lit(0), lit(panes_per_window - 1)))
            )
            .groupBy(
                "channel",
                window_start_from_index(
                    col("pane") - col("panes_before"), self.step
                ).alias("window_start"),
            )
            .agg(*agg_exprs, F.sum(new_author_count).alias("chatters"))
        )
        windows_df.filter("changed").drop("changed").write.mode("append").parquet(
            f"{self.path}/windows"
        )
