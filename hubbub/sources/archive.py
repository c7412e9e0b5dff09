"""Parquet archives, partitioned by UTC day: streams append to them, and batch jobs read or rewrite whole days."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hubbub.functions.clock import DAY, to_micros, is_on_days
from hubbub.session import run_concurrently
from hubbub.sources import tables
from hubbub.sources.files import Location, read_files, read_folder
from hubbub.sources.versioned import (
    NULL_PARTITION,
    Snapshot,
    VersionedTable,
    partition_by_day,
)

# Sentinel for the root directory of an archive whose files are not partitioned by day.
_UNPARTITIONED = ""
_DAYS_PER_COMPACTION = 16
# High enough that a late day rarely hashes to the current day's shuffle partition and gets split along with it.
_DAY_PARTITIONS = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """An archive's schema, the time column that determines a row's day partition, and its measure column."""

    name: str
    schema: str
    time_column: str
    measure: str | None = None


MINUTE_COUNTS = ArchiveLayout(
    "minute_counts", tables.MINUTE_COUNT_SCHEMA, "ts", "wordcount"
)
WORD_WINDOWS = ArchiveLayout(
    "word_windows", tables.WORD_WINDOW_SCHEMA, "window_start", "freq"
)
USER_WINDOWS = ArchiveLayout(
    "user_windows", tables.USER_WINDOW_SCHEMA, "window_start", "msgcount"
)
MESSAGES = ArchiveLayout(
    "messages", f"{tables.MESSAGE_SCHEMA}, word_count int", "ts", "word_count"
)
RAW_MESSAGES = ArchiveLayout("raw_messages", tables.MESSAGE_SCHEMA, "ts")

WINDOW_LAYOUTS = (MINUTE_COUNTS, WORD_WINDOWS, USER_WINDOWS)
LAYOUTS = (*WINDOW_LAYOUTS, MESSAGES, RAW_MESSAGES)


class RowCountMismatch(RuntimeError):
    """Raised when the row counts of a rewritten archive differ from those of the original."""


class Archive:
    """A table made up of appended files and rewritten day partitions.

    Any Parquet file or directory with the layout's columns is an archive. A rewrite supersedes only the appended
    files that it has read, so a stream can keep appending concurrently. Superseded file names are tracked per day,
    and are loaded only for the days being processed. ``keep_versions`` has the same meaning as in
    `VersionedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: ArchiveLayout,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._by_day = partition_by_day(layout.time_column)
        self._rewritten = VersionedTable(
            spark, self.path, layout.schema, self._by_day, keep_versions
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those of ``days``. Files that a stream has not committed are excluded."""
        snapshot = self._rewritten.snapshot()
        partitions = _day_partition_names(days)
        df = (
            self._appended(partitions)
            if not snapshot.version
            else self._current(snapshot, partitions)
        )
        return (
            df if days is None else df.filter(is_on_days(self.layout.time_column, days))
        )

    def around(self, df: DataFrame, margin: timedelta = timedelta()) -> DataFrame:
        """Read a superset of the archived rows within ``margin`` of any timestamp in ``df``, pruning by time range."""
        ts = col(self.layout.time_column)
        margin_us = to_micros(margin)
        by_day = df.filter(ts.isNotNull()).groupBy(self._by_day.value)
        bounds = by_day.agg(
            unix_micros(F.min(ts)) - margin_us, unix_micros(F.max(ts)) + margin_us
        ).collect()
        days = {
            day
            for _, start, end in bounds
            for day in range(start // to_micros(DAY), end // to_micros(DAY) + 1)
        }
        filters = [
            ts.between(*(timestamp_micros(lit(us)) for us in span))
            for _, *span in bounds
        ] or [lit(False)]
        while len(filters) > 1:
            filters = [reduce(or_, pair) for pair in batched(filters, 2)]
        ordinals = {
            min(max(date(1970, 1, 1).toordinal() + day, 1), date.max.toordinal())
            for day in days
        }
        return self.read([date.fromordinal(ordinal) for ordinal in ordinals]).filter(
            filters[0]
        )

    def days(self) -> list[date]:
        """List the days that have files, in ascending order. Only unpartitioned files are scanned."""
        snapshot = self._rewritten.snapshot()
        days = {*snapshot.manifest.folders}
        for folder in self._folders(None):
            if folder == _UNPARTITIONED:
                days.update(
                    self._by_day.values_in(self._unabsorbed(snapshot, [folder]))
                )
            elif folder not in days and self._visible(folder) - snapshot.absorbed(
                folder
            ):
                days.add(folder)
        return sorted(date.fromisoformat(day) for day in days - {NULL_PARTITION})

    def has_streamed_batches(self) -> bool:
        """Return whether a stream has committed any micro-batches to this archive."""
        return bool(Location(self.spark, f"{self.path}/_spark_metadata").names())

    def stream(self) -> DataFrame:
        """Stream the rows that another stream appends, as they are committed. Rewrites are not included."""
        return (
            self.spark.readStream.schema(f"{self.layout.schema}, day date")
            .parquet(self.path)
            .drop("day")
        )

    def stream_writer(self, df: DataFrame, rebalance: bool = False) -> DataStreamWriter:
        """Return a writer that appends each row of a stream exactly once.

        Every task writes one file per day in its input. ``rebalance`` first shuffles the rows by day, and needs
        adaptive query execution to split the current day's skewed partition across tasks again.
        """
        dated_df = df.withColumn("day", self._by_day.value)
        writer = (
            dated_df.hint("rebalance", _DAY_PARTITIONS, "day")
            if rebalance
            else dated_df
        ).writeStream
        return (
            writer.format("parquet")
            .outputMode("append")
            .partitionBy("day")
            .option("path", self.path)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, sorted by time. Fails on a `stream_writer` archive, whose log would hide them.

        The files are staged and then moved into place, since Spark would also commit leftovers from a crashed append.
        """
        if self._has_log():
            raise ValueError(f"{self.path} belongs to a stream writer.")
        dated_df = df.withColumn("day", self._by_day.value).hint("rebalance", "day")
        archive = Location(self.spark, self.path)
        staging = archive / f"_incoming/{uuid.uuid4().hex}"
        dated_df.sortWithinPartitions("day", self.layout.time_column).write.partitionBy(
            "day"
        ).parquet(staging.path)
        for day in (name for name in staging.names() if name.startswith("day=")):
            (archive / day).make_folder()
            for name in (staging / day).names():
                (staging / f"{day}/{name}").move_to(archive / f"{day}/{name}")
        staging.remove()

    def replace_days(
        self, df: DataFrame, days: Collection[date], gathered: bool = False
    ) -> None:
        """Atomically overwrite the partitions for ``days`` with ``df``. Other partitions are unchanged.

        Set ``gathered`` if each task already holds a time range, which yields few files without another shuffle.
        """
        self._rewrite(_day_partition_names(days), lambda _: df, gathered=gathered)

    def take_over(self, df: DataFrame) -> None:
        """Import an externally written table, overwriting the day partitions for which it has rows."""
        schema = StructType.fromDDL(self.layout.schema)
        if missing := [field.name for field in schema if field.name not in df.columns]:
            raise ValueError(
                f"{self.layout.name} needs the columns {missing}, but the table has {df.columns}"
            )
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in schema]
        )
        self._rewrite(self._by_day.values_in(typed_df), lambda _: typed_df)

    def compact(self, days: Collection[date] | None = None) -> None:
        """Compact the day partitions that have appended files, optionally restricted to ``days``.

        The new files are committed only after their per-day row counts have been validated, so an
        interrupted or failed run leaves its partitions unchanged. The target file size is set by
        ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
        """
        for folders in batched(
            self._folders(_day_partition_names(days)), _DAYS_PER_COMPACTION
        ):
            snapshot = self._rewritten.snapshot()
            if files := self._live_files(snapshot, folders):
                new_df = self._read_files(files)
                affected = (
                    self._by_day.values_in(new_df)
                    if _UNPARTITIONED in files and snapshot.version
                    else list(files)
                )
                df = snapshot.read(affected).unionByName(new_df)
                snapshot.replace(
                    df,
                    partitions=affected,
                    absorbs=files,
                    check=partial(self._check_counts, df),
                )

    def remove_rows(
        self,
        match_fn: Callable[[DataFrame], DataFrame],
        keep_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite each day partition in which ``match_fn`` finds rows, keeping only the rows ``keep_fn`` returns."""
        if _UNPARTITIONED in self._folders(None):
            self.compact()
        if days := self._by_day.values_in(match_fn(self.read())):
            self._rewrite(days, keep_fn)

    def hand_over(
        self,
        days: Collection[date],
        export_id: str,
        export_fn: Callable[[DataFrame], None],
    ) -> None:
        """Pass the rows of ``days`` to ``export_fn``. On success, atomically delete them and record ``export_id``."""

        def export_and_clear(df: DataFrame) -> DataFrame:
            export_fn(df)
            return df.limit(0)

        if _UNPARTITIONED in self._folders(None):
            self.compact()
        self._rewrite(_day_partition_names(days), export_and_clear, export_id)

    def receipts(self) -> list[str]:
        """Return the export IDs of all completed `hand_over` calls."""
        return list(self._rewritten.snapshot().manifest.progress)

    def stale_paths(self) -> Iterator[str]:
        """Yield files and directories superseded by rewrites. They may be deleted while no job uses the archive."""
        snapshot = self._rewritten.snapshot()
        for folder in snapshot.manifest.absorbed:
            dir_path = self._location(folder).path
            yield from (
                f"{dir_path}/{name}"
                for name in sorted(snapshot.absorbed(folder) & self._visible(folder))
            )
        yield from self._rewritten.stale_folders()

    def _rewrite(
        self,
        days: Collection[str],
        func: Callable[[DataFrame], DataFrame],
        export_id: str = "",
        gathered: bool = False,
    ) -> None:
        snapshot = self._rewritten.snapshot()
        files = self._live_files(snapshot, self._folders(days))
        if _UNPARTITIONED in files:
            raise ValueError(
                f"{self.path} has files that are not filed by day; compact it first."
            )
        df = func(snapshot.read(days).unionByName(self._read_files(files)))
        transaction_id = (export_id, 0) if export_id else None
        snapshot.replace(
            df,
            partitions=days,
            absorbs=files,
            delivery=transaction_id,
            gathered=gathered,
        )

    def _current(self, snapshot: Snapshot, days: Collection[str] | None) -> DataFrame:
        return snapshot.read(days).unionByName(
            self._unabsorbed(snapshot, self._folders(days))
        )

    def _unabsorbed(self, snapshot: Snapshot, folders: Collection[str]) -> DataFrame:
        """Read appended rows not superseded by a rewrite. Spark lists the files of partitions never rewritten."""
        rewritten = [
            folder for folder in folders if folder in snapshot.manifest.absorbed
        ]
        append_only = [
            folder for folder in folders if folder not in snapshot.manifest.absorbed
        ]
        df = self._read_files(self._live_files(snapshot, rewritten))
        return df.unionByName(self._appended(append_only)) if append_only else df

    def _folders(self, days: Collection[str] | None) -> list[str]:
        """List the directories that may hold appended files for ``days``: their partitions, or the archive root."""
        found = {
            name[4:] if name.startswith("day=") else _UNPARTITIONED
            for name in self._visible(_UNPARTITIONED)
        }
        return sorted(found if days is None else found & {*days, _UNPARTITIONED})

    def _location(self, folder: str) -> Location:
        return Location(
            self.spark,
            self.path if folder == _UNPARTITIONED else f"{self.path}/day={folder}",
        )

    def _visible(self, folder: str) -> set[str]:
        return {
            name
            for name in self._location(folder).names()
            if not name.startswith(("_", "."))
        }

    def _has_log(self) -> bool:
        return Location(self.spark, f"{self.path}/_spark_metadata").exists()

    def _appended(self, days: Collection[str] | None) -> DataFrame:
        """Read a superset of the appended rows for ``days``. The file sink log, if any, decides which files to read."""
        if (
            days is not None
            and not self._has_log()
            and _UNPARTITIONED not in (folders := self._folders(days))
        ):
            return read_files(
                self.spark,
                self.layout.schema,
                [self._location(day).path for day in folders],
            )
        df = read_folder(self.spark, self.layout.schema, self.path)
        if days is not None and "day" in df.columns:
            df = df.filter(
                coalesce(col("day").cast("string"), lit(NULL_PARTITION)).isin(
                    list(days)
                )
            )
        return df.drop("day")

    def _live_files(
        self, snapshot: Snapshot, folders: Collection[str]
    ) -> dict[str, set[str]]:
        """Map each directory to the names of its committed appended files that no rewrite has superseded."""
        files = {
            folder: names - snapshot.absorbed(folder)
            for folder in folders
            if (names := self._visible(folder))
        }
        if any(files.values()) and self._has_log():
            name = col("_metadata.file_name")
            names_df = (
                self._appended(files)
                .select(name)
                .filter(col("file_name").isin(*set().union(*files.values())))
            )
            committed = {name for (name,) in names_df.distinct().collect()}
            files = {folder: names & committed for folder, names in files.items()}
        return {folder: names for folder, names in files.items() if names}

    def _read_files(self, files: Mapping[str, Collection[str]]) -> DataFrame:
        dir_paths = {folder: self._location(folder).path for folder in files}
        paths = [
            f"{dir_paths[folder]}/{name}"
            for folder, names in files.items()
            for name in sorted(names)
        ]
        return read_files(self.spark, self.layout.schema, paths)

    def _check_counts(self, source_df: DataFrame, written_df: DataFrame) -> None:
        def count_by_day(df: DataFrame) -> dict[date | None, int]:
            return dict(df.groupBy(self._by_day.value).count().collect())

        expected, actual = run_concurrently(
            self.spark, count_by_day, [source_df, written_df]
        )
        if actual != expected:
            raise RowCountMismatch(
                f"{self.path}: expected {expected} rows per day, but wrote {actual}"
            )


def open_archives(
    spark: SparkSession, root: str, keep_versions: int | None = None
) -> dict[str, Archive]:
    """Open one archive per layout, each in a subdirectory of ``root`` named after the layout."""
    return {
        layout.name: Archive(spark, f"{root}/{layout.name}", layout, keep_versions)
        for layout in LAYOUTS
    }


def _day_partition_names(days: Collection[date] | None) -> list[str] | None:
    return None if days is None else [day.isoformat() for day in days]
