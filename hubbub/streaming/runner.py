"""Start an application's streaming queries and await them as a group."""

from __future__ import annotations

import logging
import uuid
import zlib
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hubbub.functions.clock import FIVE_MINUTES, to_interval
from hubbub.session import configured, run_concurrently
from hubbub.sources.archive import Archive
from hubbub.sources.files import Location
from hubbub.sources.store import ServingStore, ServingTable
from hubbub.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_STREAMING = "org.apache.spark.sql.execution.streaming"
_ADAPTIVE_SWITCHES = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.streaming.stateless.enabled",
)

# Defaults that the session config can override.
_PREFERRED_SETTINGS = {
    # Running counts keep a state row for every word ever seen, which does not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume author's messages into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Extra defaults for checkpoints on a local disk or network mount. The file system's rename is atomic, whereas
# the default manager spawns several processes per file. Hadoop also already writes a checksum for each file.
_MOUNTED_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# These affect results, so they are always enforced.
_REQUIRED_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Use the same watermark to close windows and drop late rows. By default the late-row watermark lags by
    # one batch, so the dropped rows would depend on whether the stream idled or stopped between batches.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


class LostCheckpointError(RuntimeError):
    """An output is ahead of its stream's checkpoint. Continuing would skip new batches as already written."""

    def __init__(self, output: str):
        super().__init__(
            f"{output} holds batches that its stream does not know: the checkpoint was lost or changed."
        )


@dataclass(frozen=True)
class RunOptions:
    """Options for running an application's streaming queries.

    ``checkpoints`` is the shared directory for progress and state; reusing it resumes the previous run.
    ``live`` runs until stopped; otherwise the queries process the available data and terminate.
    ``state_partitions`` is fixed by the first run, and defaults to the session's shuffle partitions.
    ``flush`` emits windows closed by the last batch immediately, rather than with the next batch.
    ``keep_versions`` is how many of its own versions a run retains when rewriting a table; older ones are deleted.
    """

    checkpoints: str
    live: bool = False
    state_partitions: int | None = None
    flush: bool = True
    keep_versions: int | None = None


class StreamGroup:
    """Context manager that awaits its streaming queries on exit. If one fails, it stops the rest and raises."""

    def __init__(self, spark: SparkSession, options: RunOptions):
        self._spark = spark
        self._options = options
        self._queries: list[StreamingQuery] = []
        self._last_logged: dict[str, str] = {}

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            active_queries = self._queries if exc_value is None else []
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
                for query in self._queries:
                    self._log_new_batches(query)
        finally:
            self.stop()

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        interval: timedelta = FIVE_MINUTES,
        *,
        flush: bool = False,
    ) -> StreamingQuery:
        """Start a streaming query with its own checkpoint. In live mode, it triggers every ``interval``.

        ``flush`` runs a no-data micro-batch after a batch that advances the watermark. This is only useful
        for queries that wait for windows to close.
        """
        options = self._options
        trigger = (
            {"processingTime": to_interval(interval)}
            if options.live
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{options.checkpoints}/{name}"
        )
        writer = writer.queryName(
            f"{name}-{zlib.crc32(options.checkpoints.encode()):08x}"
        )
        # A query copies the session config when it starts.
        with configured(self._spark, self._settings(flush)):
            self._queries.append(writer.start())
        return self._queries[-1]

    def catch_up(self) -> None:
        """Block until every live query has processed all available data."""
        for query in self._queries:
            query.processAllAvailable()
            self._log_new_batches(query)

    def stop(self) -> None:
        """Stop all queries."""
        for query in self._queries:
            query.stop()

    def identity(self, name: str) -> str:
        """Return a stream's checkpoint ID, which lets an output verify that the same stream is writing to it."""
        return self._note(name, "identity").settle(lambda: {"id": uuid.uuid4().hex})[
            "id"
        ]

    def check_archive(self, archive: Archive) -> None:
        """Raise `LostCheckpointError` if the archive was written under a different checkpoint."""
        if self._is_new(archive.layout.name) and archive.has_streamed_batches():
            raise LostCheckpointError(archive.path)

    def claim(
        self,
        store: ServingStore,
        tables: Collection[ServingTable],
        take_over: bool = False,
    ) -> None:
        """Validate all ``tables``, then register these checkpoints in the store as their owners.

        A new checkpoint counts from zero, so larger stored values would mask its counts. A table with rows from
        another writer therefore raises `LostCheckpointError`, unless ``take_over`` is set to resume from its values.
        """
        owner_ids = store.feeders(tables)
        unclaimed = [
            table for table in tables if owner_ids[table] != self.identity(table.name)
        ]
        inherited = []
        for table in unclaimed:
            is_new = self._is_new(table.name)
            if is_new and not store.is_empty(table):
                inherited.append(table)
            if (owner_ids[table] and not is_new) or (
                table in inherited and not take_over
            ):
                raise LostCheckpointError(f"The serving table {table.name}")

        def save_baseline(table: ServingTable) -> dict:
            folder = f"stored-{uuid.uuid4().hex}"
            store.current(table).write.parquet(
                f"{self._options.checkpoints}/{table.name}/{folder}"
            )
            return {"folder": folder}

        run_concurrently(
            self._spark,
            lambda t: self._note(t.name, "stored").settle(lambda: save_baseline(t)),
            inherited,
        )
        if unclaimed:
            store.set_feeders({table: self.identity(table.name) for table in unclaimed})

    def to_archive(
        self,
        df: DataFrame,
        archive: Archive,
        interval: timedelta = FIVE_MINUTES,
        *,
        stateless: bool = False,
    ) -> StreamingQuery:
        """Append finalized rows to an archive, exactly once.

        Spark can use adaptive query execution for a ``stateless`` stream. Its few late rows then produce one
        file per day and batch, rather than one per task.
        """
        self.check_archive(archive)
        log.info("Archiving %s as %s", archive.layout.name, df.schema.simpleString())
        use_aqe = stateless and all(
            self._spark.conf.get(key).lower() == "true" for key in _ADAPTIVE_SWITCHES
        )
        writer = archive.stream_writer(df, rebalance=use_aqe)
        return self.start(
            archive.layout.name, writer, interval, flush=self._options.flush
        )

    def relay(self, df: DataFrame, archive: Archive, interval: timedelta) -> DataFrame:
        """Archive a stateless stream and return the archive as a stream, so downstream queries reuse the result."""
        query = self.to_archive(df, archive, interval, stateless=True)
        if not self._options.live:
            query.awaitTermination()
        return archive.stream()

    def to_store(
        self,
        counters: DataFrame,
        store: ServingStore,
        table: ServingTable,
        interval: timedelta = FIVE_MINUTES,
    ) -> None:
        """Write each batch's updated counters to a table registered with `claim`. Writes are idempotent."""
        log.info("Serving %s as %s", table.name, counters.schema.simpleString())
        metadata = self._note(table.name, "stored")
        baseline_path = (
            metadata.exists()
            and f"{self._options.checkpoints}/{table.name}/{metadata.read_json()['folder']}"
        )

        def write_batch(updates: DataFrame, _: int) -> None:
            if baseline_path:
                updates = table.continued(
                    updates,
                    updates.sparkSession.read.schema(table.schema).parquet(
                        baseline_path
                    ),
                )
            store.record_changes(table, updates)

        self.start(
            table.name,
            counters.writeStream.outputMode("update").foreachBatch(write_batch),
            interval,
        )

    def to_table(
        self,
        name: str,
        updates: DataFrame,
        table: VersionedTable,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        interval: timedelta = FIVE_MINUTES,
        then: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite ``table`` with ``merge_fn(current_rows, batch)`` for each batch, exactly once.

        The ``then`` callback receives the updated table. After a crash it may be called again with the same rows.
        """
        if self._is_new(name) and table.snapshot().last_delivery(name) is not None:
            raise LostCheckpointError(table.path)
        table = replace(table, keep_versions=self._options.keep_versions)

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            snapshot = table.snapshot()
            last_batch_id = snapshot.last_delivery(name)
            if last_batch_id is None or batch_id > last_batch_id:
                snapshot.replace(
                    merge_fn(snapshot.read(), batch), delivery=(name, batch_id)
                )
            elif batch_id == last_batch_id:
                # The table was committed just before a crash. Evaluate the batch anyway so streaming state advances.
                batch.write.format("noop").mode("append").save()
            else:
                raise LostCheckpointError(table.path)
            if then:
                then(table.read())

        self.start(
            name,
            updates.writeStream.outputMode("update").foreachBatch(merge_batch),
            interval,
        )

    def _is_new(self, name: str) -> bool:
        return not Location(
            self._spark, f"{self._options.checkpoints}/{name}/offsets"
        ).names()

    def _note(self, name: str, file_stem: str) -> Location:
        return Location(
            self._spark, f"{self._options.checkpoints}/{name}/{file_stem}.json"
        )

    def _log_new_batches(self, query: StreamingQuery) -> None:
        """Log batch progress, including the late rows that Spark drops silently (counted after aggregation)."""
        if not log.isEnabledFor(logging.INFO):
            return
        last_progress = query.lastProgress
        last_logged_ts = self._last_logged.get(query.name, "")
        if last_progress is None or last_progress.timestamp == last_logged_ts:
            return
        for batch in query.recentProgress:
            if batch.timestamp > last_logged_ts and batch.numInputRows:
                late_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in batch.stateOperators
                )
                log_format = "%s batch %d: %d rows in %d ms, %d dropped as late"
                log.info(
                    log_format,
                    query.name,
                    batch.batchId,
                    batch.numInputRows,
                    batch.batchDuration,
                    late_count,
                )
            self._last_logged[query.name] = batch.timestamp

    def _settings(self, flush: bool) -> dict[str, str]:
        is_mounted = Location(self._spark, self._options.checkpoints).is_mounted()
        defaults = _PREFERRED_SETTINGS | (_MOUNTED_SETTINGS if is_mounted else {})
        settings = {
            key: self._spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(flush).lower()
        if self._options.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(
                self._options.state_partitions
            )
        return settings | _REQUIRED_SETTINGS
