"""The speed layer: stream the message topic into three serving tables and four archives.

Serving tables are updated whenever a counter changes, so dashboards also see minutes still in progress.
Archives receive each window once, after it has closed, and are the input to the batch layer.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hubbub.functions.clock import FIVE_MINUTES, MINUTE
from hubbub.functions.stop_words import english_stop_words
from hubbub.operators import counts
from hubbub.operators.messages import decode, preprocess, words
from hubbub.sources.archive import Archive
from hubbub.sources.files import Location
from hubbub.sources.store import TABLES, ServingStore
from hubbub.sources.topic import StartingOffsets, Topic
from hubbub.streaming.runner import RunOptions, StreamGroup

SERVING_OUTPUTS = ("wordcount", "wordfreq", "msgperuser")
WINDOW_ARCHIVES = ("minute_counts", "word_windows", "user_windows")
OUTPUTS = (*SERVING_OUTPUTS, *WINDOW_ARCHIVES, "messages")
_PER_MINUTE_OUTPUTS = ("wordcount", "minute_counts")


@dataclass(frozen=True)
class SpeedLayer:
    """The speed layer's source, sinks, watermark delays and trigger intervals.

    By default every output reads the topic directly, which minimizes dashboard latency. With ``read_once`` only
    the message archive does, and the other outputs stream from that archive: each record is fetched and parsed
    once instead of seven times, with up to ``minute_refresh`` of extra latency. This is fixed by the first run.

    Serving tables with rows from another writer are rejected, unless ``take_over`` is set to resume their counters.
    """

    topic: Topic
    store: ServingStore
    archives: Mapping[str, Archive]
    stop_words: DataFrame | None = None
    start: StartingOffsets = "earliest"
    read_once: bool = False
    take_over: bool = False
    minute_lateness: timedelta = counts.MINUTE_LATENESS
    window_lateness: timedelta = counts.WINDOW_LATENESS
    minute_refresh: timedelta = MINUTE
    refresh: timedelta = FIVE_MINUTES

    def run(
        self,
        spark: SparkSession,
        options: RunOptions,
        outputs: Collection[str] = OUTPUTS,
    ) -> None:
        """Run the selected outputs concurrently. Raises as soon as any of them fails."""
        with self.running(spark, options, outputs):
            pass

    @contextmanager
    def running(
        self, spark: SparkSession, options: RunOptions, outputs: Collection[str]
    ) -> Iterator[StreamGroup]:
        """Validate all outputs, then start their queries. Exiting the context awaits their termination."""
        self._check(spark, options, outputs)
        with StreamGroup(spark, options) as streams:
            for name in set(outputs) - set(SERVING_OUTPUTS):
                streams.check_archive(self.archives[name])
            if serving_tables := [
                TABLES[name] for name in outputs if name in SERVING_OUTPUTS
            ]:
                self.store.create()
                streams.claim(self.store, serving_tables, self.take_over)

            messages = preprocess(
                decode(self.topic.stream(spark, self.start, options.checkpoints))
            )
            if self.read_once:
                messages = streams.relay(
                    messages, self.archives["messages"], self.minute_refresh
                )
                outputs = [name for name in outputs if name != "messages"]
            output_dfs = {name: self._rows(name, messages) for name in outputs}
            for name, df in output_dfs.items():
                interval = (
                    self.minute_refresh if name in _PER_MINUTE_OUTPUTS else self.refresh
                )
                if name in SERVING_OUTPUTS:
                    streams.to_store(df, self.store, TABLES[name], interval)
                else:
                    streams.to_archive(
                        df, self.archives[name], interval, stateless=name == "messages"
                    )
            yield streams

    def read(self, output: str) -> DataFrame:
        """Return an output's current contents: an archive's rows, or the current value of each counter."""
        return (
            self.store.current(TABLES[output])
            if output in SERVING_OUTPUTS
            else self.archives[output].read()
        )

    def control_totals(self, outputs: Collection[str] = OUTPUTS) -> DataFrame:
        """Return the current row count and measure total for each output and channel."""
        layouts = {
            name: (
                TABLES[name] if name in SERVING_OUTPUTS else self.archives[name].layout
            )
            for name in outputs
        }
        measures = {
            name: self.read(name).select("channel", layout.measure)
            for name, layout in layouts.items()
        }
        return counts.control_totals(measures)

    def _check(
        self, spark: SparkSession, options: RunOptions, outputs: Collection[str]
    ) -> None:
        if unknown := sorted(set(outputs) - set(OUTPUTS)):
            raise ValueError(f"Unknown outputs {unknown}; choose from {list(OUTPUTS)}")
        config = {"read_once": self.read_once}
        saved_config = Location(spark, f"{options.checkpoints}/wiring.json").settle(
            lambda: config
        )
        if saved_config != config:
            raise ValueError(
                f"{options.checkpoints} was started with {saved_config}; a change would count messages twice."
            )

    def _rows(self, output: str, messages: DataFrame) -> DataFrame:
        match output:
            case "wordcount" | "minute_counts":
                return counts.words_per_minute(messages, self.minute_lateness)
            case "wordfreq":
                return counts.word_counts(self._words(messages))
            case "word_windows":
                return counts.word_windows(
                    self._words(messages), lateness=self.window_lateness
                )
            case "msgperuser":
                return counts.user_counts(messages)
            case "user_windows":
                return counts.user_windows(messages, lateness=self.window_lateness)
        return messages

    def _words(self, messages: DataFrame) -> DataFrame:
        stop_words = (
            english_stop_words(messages.sparkSession)
            if self.stop_words is None
            else self.stop_words
        )
        return words(messages, stop_words)
