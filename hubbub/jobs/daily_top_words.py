"""The batch layer's top words, updated incrementally by day instead of recomputed from the full archive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
)

from hubbub.jobs.batch_layer import TOP_WORDS, get_peak_words
from hubbub.operators.ranking import top_k
from hubbub.sources.archive import Archive
from hubbub.sources.versioned import Partitioning, Snapshot, VersionedTable

_SOURCE = "word_windows"
_RANKINGS = "standings"


@dataclass(frozen=True)
class DailyTopWords:
    """Each channel's top words by peak frequency to date, as of every day on which the channel had data.

    Peaks never decrease, so a word can only enter the top ranks by reaching a new peak. The current
    rankings (``size`` rows per channel) are therefore the only state carried between days. They are
    committed atomically with each day's result and its completion marker.
    """

    spark: SparkSession
    path: str
    size: int = TOP_WORDS

    def run(self, word_windows: Archive, through: date = date.max) -> list[date]:
        """Process and return the pending days up to and including ``through``. Their data must be complete."""
        last_processed = self._table().snapshot().last_delivery(_SOURCE) or 0
        pending_days = [
            day
            for day in word_windows.days()
            if last_processed < day.toordinal() and day <= through
        ]
        for day in pending_days:
            self._take_day(self._table().snapshot(), word_windows.read([day]), day)
        return pending_days

    def read(self) -> DataFrame:
        """Return the results for all processed days."""
        snapshot = self._table().snapshot()
        return snapshot.read(snapshot.manifest.folders.keys() - {_RANKINGS})

    def _table(self) -> VersionedTable:
        partitioning = Partitioning(
            "part", coalesce(col("day").cast("string"), lit(_RANKINGS)), gather=False
        )
        schema = "day date, channel string, place int, word string, freq bigint"
        return VersionedTable(self.spark, self.path, schema, partitioning)

    def _take_day(self, snapshot: Snapshot, windows: DataFrame, day: date) -> None:
        daily_peaks = get_peak_words(windows, self.size).withColumn("day", lit(day))
        candidates = (
            snapshot.read([_RANKINGS])
            .unionByName(daily_peaks)
            .withColumn("day", F.max("day").over(Window.partitionBy("channel")))
            .groupBy("channel", "day", "word")
            .agg(F.max("freq").alias("freq"))
        )
        top_words = top_k(candidates, ["channel"], [desc("freq"), "word"], self.size)
        # Write each row to the rankings partition (null day), and to the day's partition if its channel had data.
        partition_day = explode(array_distinct(array("day", lit(None)))).alias("day")
        snapshot.replace(
            top_words.select(partition_day, "channel", "place", "word", "freq"),
            partitions=[_RANKINGS, day.isoformat()],
            delivery=(_SOURCE, day.toordinal()),
        )
