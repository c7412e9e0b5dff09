"""Expire old messages from an archive while retaining their counts as daily summaries."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from hubbub.functions.clock import utc_day
from hubbub.operators.messages import preprocess, words
from hubbub.session import run_concurrently
from hubbub.sources.archive import Archive, RowCountMismatch
from hubbub.sources.files import read_files

# Each summary's grouping columns (in addition to channel and day) and its measure column.
SUMMARIES = {
    "day_counts": ((), "wordcount"),
    "day_words": (("word",), "freq"),
    "day_users": (("author",), "msgcount"),
}


@dataclass(frozen=True)
class RetentionManager:
    """Expires messages from an archive and stores their daily summaries under ``path``.

    Each run writes its summaries to its own directory. They become visible when the archive atomically drops the
    messages and records that directory's name. A message is therefore always retained or summarised, never both.
    """

    archive: Archive
    path: str
    stop_words: DataFrame

    def expire(self, cutoff: date) -> None:
        """Summarise and drop messages from before the UTC day ``cutoff``. Those with a null timestamp are retained."""
        if expired_days := [day for day in self.archive.days() if day < cutoff]:
            run_id = f"before-{cutoff}-{uuid.uuid4().hex}"
            self.archive.hand_over(
                expired_days,
                run_id,
                lambda messages: self._summarise(preprocess(messages), run_id),
            )

    def read(self, summary: str) -> DataFrame:
        """Read one of the `SUMMARIES`, summing across runs to include messages that arrived after their day expired."""
        dimensions, measure = SUMMARIES[summary]
        df = self._of_runs(summary, self.archive.receipts())
        return df.groupBy("channel", "day", *dimensions).agg(
            F.sum(measure).alias(measure)
        )

    def _summarise(self, messages: DataFrame, run_id: str) -> None:
        summary_inputs = {
            "day_counts": messages.withColumn("amount", zeroifnull("word_count")),
            "day_words": words(messages, self.stop_words).withColumn("amount", lit(1)),
            "day_users": messages.withColumn("amount", lit(1)),
        }

        def write_and_reconcile(summary: str) -> None:
            (dimensions, measure), df = SUMMARIES[summary], summary_inputs[summary]
            totals = df.groupBy("channel", utc_day("ts").alias("day"), *dimensions).agg(
                F.sum("amount").alias(measure)
            )
            totals.write.parquet(f"{self.path}/{summary}/{run_id}")
            [expected] = df.agg(F.sum("amount")).first()
            [actual] = self._of_runs(summary, [run_id]).agg(F.sum(measure)).first()
            if actual != expected:
                raise RowCountMismatch(
                    f"{summary} adds up to {actual}, but its messages to {expected}"
                )

        run_concurrently(self.archive.spark, write_and_reconcile, SUMMARIES)

    def _of_runs(self, summary: str, run_ids: list[str]) -> DataFrame:
        dimensions, measure = SUMMARIES[summary]
        schema = ", ".join(
            [
                "channel string",
                "day date",
                *(f"{column} string" for column in dimensions),
                f"{measure} bigint",
            ]
        )
        return read_files(
            self.archive.spark,
            schema,
            [f"{self.path}/{summary}/{run_id}" for run_id in run_ids],
        )
