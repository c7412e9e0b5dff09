"""Streaming top words per channel, computed exactly or approximated in bounded memory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, floor, lit, when

from hubbub.operators.counts import word_counts
from hubbub.operators.messages import filter_not_null
from hubbub.operators.ranking import most_frequent, top_k
from hubbub.sources.versioned import VersionedTable
from hubbub.streaming.runner import RunOptions, StreamGroup


@dataclass(frozen=True)
class Leaderboard:
    """A materialized table of each channel's ``size`` most frequent words, refreshed after every batch."""

    spark: SparkSession
    path: str
    size: int = 5

    def run(self, words: DataFrame, options: RunOptions) -> None:
        """Update the leaderboard from a stream of word occurrences."""
        with StreamGroup(self.spark, options) as streams:
            streams.to_table(
                "leaderboard",
                word_counts(filter_not_null(words, "channel")),
                self._table(),
                self._refreshed,
            )

    def read(self) -> DataFrame:
        """Return the top words as of the last batch, with their rank in ``place``."""
        return self._table().read()

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, "channel string, place int, word string, freq bigint"
        )

    def _refreshed(self, leaderboard: DataFrame, updates: DataFrame) -> DataFrame:
        """Re-rank the words. Counts never decrease, so only the previous top words and top updates can qualify."""
        candidates = leaderboard.unionByName(
            most_frequent(updates, "word", "freq", self.size)
        )
        latest_counts = (
            candidates.repartition("channel")
            .groupBy("channel", "word")
            .agg(F.max("freq").alias("freq"))
        )
        return most_frequent(latest_counts, "word", "freq", self.size)


@dataclass(frozen=True)
class HeavyHitters:
    """Approximate frequent words using at most ``capacity`` counters per channel, regardless of vocabulary size.

    This is the mergeable Misra-Gries summary (Agarwal et al., 2012). A counter underestimates the true
    count by at most 1 / (capacity + 1) of the channel's total word count, regardless of batching or order.
    Each channel has a row with a null word that stores its exact total.
    """

    spark: SparkSession
    path: str
    capacity: int = 256

    def run(self, words: DataFrame, options: RunOptions) -> None:
        """Update the summaries from a stream of word occurrences."""
        with StreamGroup(self.spark, options) as streams:
            occurrences = filter_not_null(words, "channel").select("channel", "word")
            streams.to_table("heavy_words", occurrences, self.summaries(), self._merged)

    def read(self, min_share: float = 0.01) -> DataFrame:
        """Return every word that may account for more than ``min_share`` of its channel's words."""
        if min_share * (self.capacity + 1) < 1:
            raise ValueError(
                f"{self.capacity} counters cannot find every word with a share of {min_share}"
            )
        by_channel = Window.partitionBy("channel")
        is_total = col("word").isNull()
        total = F.max(when(is_total, col("freq"))).over(by_channel)
        max_error = floor(
            (total - F.sum(when(~is_total, col("freq"))).over(by_channel))
            / (self.capacity + 1)
        )
        return (
            self.summaries()
            .read()
            .withColumns({"channel_words": total, "at_most": col("freq") + max_error})
            .filter(~is_total & (col("at_most") >= col("channel_words") * min_share))
            .drop("at_most")
        )

    def summaries(self) -> VersionedTable:
        """Return the table of counters, which is the only state kept between batches."""
        return VersionedTable(
            self.spark, self.path, "channel string, word string, freq bigint"
        )

    def _merged(self, summary: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Add the batch's counts, then decrement each channel's counters by its (capacity + 1)-th largest count."""
        with_totals = word_counts(occurrences).withColumn(
            "word", explode(array("word", lit(None)))
        )
        merged = (
            summary.unionByName(with_totals)
            .groupBy("channel", "word")
            .agg(F.sum("freq").alias("freq"))
        )
        is_counter = col("word").isNotNull()
        overflow_rank = self.capacity + 2
        ranked = top_k(
            merged, ["channel"], [is_counter, desc("freq"), "word"], overflow_rank
        )
        overflow_freq = when(col("place") == overflow_rank, col("freq")).otherwise(0)
        decrement = F.max(overflow_freq).over(Window.partitionBy("channel"))
        decremented = ranked.withColumn(
            "freq", col("freq") - when(is_counter, decrement).otherwise(0)
        )
        return decremented.filter(col("freq") > 0).drop("place")
