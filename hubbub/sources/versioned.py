"""Versioned Parquet tables with atomic, exactly-once commits.

An update writes the changed partitions to a new folder and then publishes a manifest that references
them. The manifest also tracks committed batch IDs, so data and progress always stay consistent. Files
are immutable. A writer can optionally delete superseded versions that it wrote itself;
`stale_folders` lists all other unreferenced folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from hubbub.functions.clock import utc_day
from hubbub.sources.files import Location, Manifests, read_files

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec for Hive-style ``<name>=<value>`` folders.

    With ``gather``, rows are rebalanced before writing, so a small partition produces a single file
    and a large one is split across tasks. The shuffle is not worth it if there are only a few partitions.
    """

    name: str
    value: Column
    gather: bool = True

    def values_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``. The result is bounded by the number of days or buckets."""
        values_df = df.select(
            coalesce(self.value.cast("string"), lit(NULL_PARTITION))
        ).distinct()
        return sorted(value for (value,) in values_df.collect())


def partition_by_day(time_column: str) -> Partitioning:
    """Return a spec that partitions by the UTC day of ``time_column``."""
    return Partitioning("day", utc_day(time_column))


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version.

    ``folders`` maps each partition to its data folder, ``progress`` maps each source to its last committed batch
    ID, and ``absorbed`` maps a folder of appended files to the listing of those compacted into ``folders``.
    """

    folders: dict[str, str] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    absorbed: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A table that supports one writer at a time and any number of readers.

    With ``keep_versions``, folders written by this instance are deleted once unreferenced for that many versions.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning | None = None
    keep_versions: int | None = None
    _last_used: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if self.keep_versions is not None and self.keep_versions < 1:
            raise ValueError("keep_versions must be at least 1")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current version, isolated from later updates."""
        version, manifest = Manifests(self.spark, self.path).latest()
        return Snapshot(self, version, Manifest(**manifest))

    def read(self) -> DataFrame:
        """Read the current version. A table that was never written is empty."""
        return self.snapshot().read()

    def stale_folders(self) -> list[str]:
        """List superseded or orphaned folders. They are safe to delete while no job is using the table."""
        return stale_folders(self.spark, self.path)

    def _release(self, version: int, active_folders: Collection[str]) -> None:
        """Record which of this instance's folders ``version`` references, and delete those past retention."""
        referenced_folders = {
            *active_folders,
            *(folder.rpartition("/")[0] for folder in active_folders),
        }
        self._last_used.update(
            dict.fromkeys(self._last_used.keys() & referenced_folders, version)
        )
        for folder in [
            folder
            for folder, last_used in self._last_used.items()
            if last_used <= version - self.keep_versions
        ]:
            Location(self.spark, f"{self.path}/{folder}").remove()
            del self._last_used[folder]

    def _note_own(self, folders: Collection[str]) -> None:
        if self.keep_versions:
            self._last_used.update(dict.fromkeys(folders, 0))


def stale_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data folders not referenced by the current version of the table at ``path``."""
    active_folders = set(
        Manifest(**Manifests(spark, path).latest()[1]).folders.values()
    )
    root = Location(spark, path)
    folders = []
    for version_folder in (f"_data/{name}" for name in (root / "_data").names()):
        partitions = [
            f"{version_folder}/{name}"
            for name in (root / version_folder).names()
            if "=" in name
        ]
        folders += partitions or [version_folder]
    return [
        f"{root.path}/{folder}" for folder in folders if folder not in active_folders
    ]


@dataclass(frozen=True)
class Snapshot:
    """A table as of one version, used as the base that an update reads and replaces."""

    table: VersionedTable
    version: int
    manifest: Manifest

    def last_delivery(self, source: str) -> int | None:
        """Return the ID of the last batch committed from ``source``, if any."""
        return self.manifest.progress.get(source)

    def absorbed(self, folder: str) -> set[str]:
        """Return the names of the appended files in ``folder`` that have been compacted into the table."""
        if folder not in self.manifest.absorbed:
            return set()
        listing = Location(
            self.table.spark, f"{self.table.path}/{self.manifest.absorbed[folder]}"
        )
        return set(listing.read_json()["names"])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        folders = self.manifest.folders
        return self._scan(
            [
                folders[value]
                for value in folders
                if partitions is None or value in partitions
            ]
        )

    def replace(
        self,
        df: DataFrame,
        *,
        partitions: Collection[str] | None = None,
        delivery: tuple[str, int] | None = None,
        absorbs: Mapping[str, Collection[str]] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        gathered: bool = False,
    ) -> None:
        """Commit the next version, overwriting the given partitions (or the whole table) with ``df``.

        ``delivery`` is the source and batch ID to record, and ``absorbs`` lists the compacted files by folder.
        ``check`` validates the written rows before the commit; if it raises, the table is unchanged.
        Set ``gathered`` to skip the rebalance when ``df`` is already clustered by partition.
        """
        retained_folders = {
            value: folder
            for value, folder in self.manifest.folders.items()
            if partitions is not None and value not in partitions
        }
        written_folders = self._write(self._filed(df, gathered))
        if conflicting_partitions := sorted(
            retained_folders.keys() & written_folders.keys()
        ):
            raise ValueError(
                f"Rows fall in partitions that were not to be replaced: {conflicting_partitions}"
            )
        if check:
            check(self._scan(written_folders.values()))
        listing_paths = {
            folder: self._list_absorbed(folder, file_names)
            for folder, file_names in (absorbs or {}).items()
        }
        manifest = Manifest(
            folders=retained_folders | written_folders,
            progress=self.manifest.progress | dict([delivery] if delivery else []),
            absorbed=dict(self.manifest.absorbed) | listing_paths,
        )
        Manifests(self.table.spark, self.table.path).publish(
            self.version + 1, asdict(manifest)
        )
        self.table._release(self.version + 1, manifest.folders.values())

    def _list_absorbed(self, folder: str, file_names: Collection[str]) -> str:
        listing_path = f"_absorbed/{self.version + 1:012d}-{uuid.uuid4().hex}.json"
        content = {"names": sorted({*self.absorbed(folder), *file_names})}
        Location(self.table.spark, f"{self.table.path}/{listing_path}").publish_json(
            content
        )
        return listing_path

    def _filed(self, df: DataFrame, gathered: bool) -> DataFrame:
        partitioning = self.table.partitioning
        if partitioning is None:
            return df
        output_df = df.withColumn(partitioning.name, partitioning.value)
        return (
            output_df.hint("rebalance", partitioning.name)
            if partitioning.gather and not gathered
            else output_df
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        table = self.table
        partitioning = self.table.partitioning
        version_folder = f"_data/{self.version + 1:012d}-{uuid.uuid4().hex}"
        output_path = f"{table.path}/{version_folder}"
        table._note_own([version_folder])
        if partitioning is None:
            df.write.parquet(output_path)
            return {"": version_folder}
        df.write.partitionBy(partitioning.name).parquet(output_path)
        partition_names = [
            name for name in Location(table.spark, output_path).names() if "=" in name
        ]
        written_folders = {
            name.partition("=")[2]: f"{version_folder}/{name}"
            for name in partition_names
        }
        table._note_own(written_folders.values())
        return written_folders

    def _scan(self, folders: Collection[str]) -> DataFrame:
        return read_files(
            self.table.spark,
            self.table.schema,
            [f"{self.table.path}/{name}" for name in folders],
        )
