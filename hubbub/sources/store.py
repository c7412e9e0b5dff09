"""Serving store with the six keyed tables that dashboards query.

Each table's primary key spans all three columns, including the count, so the table retains every
historical value of a counter and writes are idempotent. Counters increase monotonically, so the
current value of a counter is its maximum.
"""

from __future__ import annotations

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from hubbub.functions.clock import DAY, utc_day
from hubbub.session import run_concurrently
from hubbub.sources.files import Location, Manifests, read_files, read_folder

_CHECKPOINT_MARKER_PREFIX = "fed by checkpoint "


@dataclass(frozen=True)
class ServingTable:
    """A table of counters, each identified by channel and ``item``, with values in the ``measure`` column."""

    name: str
    item: str
    item_type: str
    measure: str

    @property
    def key(self) -> list[str]:
        """The primary key columns, in order."""
        return ["channel", self.item, self.measure]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return f"channel string, {self.item} {self.item_type}, {self.measure} bigint"

    def admissible(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and drop rows with a null in any key column."""
        return df.select(
            "channel", self.item, col(self.measure).cast("bigint")
        ).dropna()

    def current(self, history_df: DataFrame) -> DataFrame:
        """Return one row per counter with its maximum value."""
        return history_df.groupBy("channel", self.item).agg(
            F.max(self.measure).cast("bigint").alias(self.measure)
        )

    def continued(self, counters_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Add each counter's value in ``stored_df``, if any, to its value in ``counters_df``."""
        joined_df = counters_df.join(
            stored_df.withColumnRenamed(self.measure, "_stored"),
            ["channel", self.item],
            "left",
        )
        return joined_df.withColumn(
            self.measure, col(self.measure) + zeroifnull("_stored")
        )

    def head(self, history_df: DataFrame, count: int) -> DataFrame:
        """Return the first ``count`` rows in key order."""
        return history_df.orderBy(*self.key).limit(count)


WORDCOUNT = ServingTable("wordcount", "ts", "timestamp", "wordcount")
WORDFREQ = ServingTable("wordfreq", "word", "string", "freq")
MSGPERUSER = ServingTable("msgperuser", "author", "string", "msgcount")
WORDCOUNT_BATCH = ServingTable("wordcount_batch", "ts", "timestamp", "wordcount")
WORDFREQ_BATCH = ServingTable("wordfreq_batch", "word", "string", "freq")
MSGPERUSER_BATCH = ServingTable("msgperuser_batch", "author", "string", "msgcount")

SPEED_TABLES = (WORDCOUNT, WORDFREQ, MSGPERUSER)
BATCH_TABLES = (WORDCOUNT_BATCH, WORDFREQ_BATCH, MSGPERUSER_BATCH)
TABLES = {table.name: table for table in (*SPEED_TABLES, *BATCH_TABLES)}


class ServingStore(ABC):
    """A namespace of serving tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def create(self, *, reset: bool = False) -> None:
        """Create any missing tables. With ``reset``, drop the existing tables first."""

    @abstractmethod
    def table_names(self) -> list[str]:
        """List the tables in the namespace."""

    @abstractmethod
    def feeders(
        self, tables: Collection[ServingTable]
    ) -> dict[ServingTable, str | None]:
        """Return the checkpoint ID of the stream writing to each table, or None if unset since table creation."""

    @abstractmethod
    def set_feeders(self, checkpoint_ids: Mapping[ServingTable, str]) -> None:
        """Record the checkpoint ID of the stream writing to each table."""

    @abstractmethod
    def _scan(self, name: str) -> DataFrame:
        """Read a table's raw rows, which may include duplicates from retried writes."""

    @abstractmethod
    def _write(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""

    def history(self, table: ServingTable) -> DataFrame:
        """Like `read`, but without deduplication. Avoids a shuffle for callers that aggregate with max anyway."""
        return self._scan(table.name)

    def is_empty(self, table: ServingTable) -> bool:
        """Return whether a table has no rows."""
        return self.history(table).isEmpty()

    def latest_history(
        self, table: ServingTable, lookback: timedelta, now: datetime | None = None
    ) -> DataFrame:
        """Return time-series `history` covering at least ``lookback`` up to ``now`` (default: the latest timestamp)."""
        return self.history(table)

    def read(self, table: ServingTable) -> DataFrame:
        """Return all distinct rows of a table, including superseded values."""
        return self.history(table).distinct()

    def current(self, table: ServingTable) -> DataFrame:
        """Return the current value of every counter."""
        return table.current(self.history(table))

    def append(self, table: ServingTable, df: DataFrame) -> None:
        """Append rows that are not already in the table. Rows with a null key are dropped."""
        new_rows_df = (
            table.admissible(df)
            .distinct()
            .join(self.history(table), table.key, "left_anti")
        )
        self._write(table.name, new_rows_df)

    def record_changes(self, table: ServingTable, counters_df: DataFrame) -> None:
        """Append updated counters without reading the table. Rows with a null key are dropped."""
        self._write(table.name, table.admissible(counters_df))


class FolderStore(ServingStore):
    """Serving tables stored as Parquet folders, with a manifest that declares their schemas and keys.

    Dropping or rewriting a table points the manifest at a new folder and leaves the old one in place;
    see `stale_folders`. With ``purge``, a rewrite deletes the old folder if this instance created it. Time-series
    tables are partitioned by UTC day. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, purge: bool = False):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self._manifests = Manifests(spark, self.root)
        self._purge = purge
        self._own_folders: set[str] = set()

    def create(self, *, reset: bool = False) -> None:
        version, manifest = self._manifests.latest()
        retained_entries = {} if reset else manifest
        new_entries = {
            name: self._declaration(table)
            for name, table in TABLES.items()
            if name not in retained_entries
        }
        if new_entries:
            self._manifests.publish(version + 1, retained_entries | new_entries)

    def table_names(self) -> list[str]:
        return sorted(self._manifests.latest()[1])

    def feeders(
        self, tables: Collection[ServingTable]
    ) -> dict[ServingTable, str | None]:
        manifest = self._manifests.latest()[1]
        return {table: manifest[table.name].get("feeder") for table in tables}

    def set_feeders(self, checkpoint_ids: Mapping[ServingTable, str]) -> None:
        version, manifest = self._manifests.latest()
        updates = {
            table.name: manifest[table.name] | {"feeder": checkpoint_id}
            for table, checkpoint_id in checkpoint_ids.items()
        }
        self._manifests.publish(version + 1, manifest | updates)

    def is_empty(self, table: ServingTable) -> bool:
        return not self._folder(
            self._declared(table.name)
        ).exists() or super().is_empty(table)

    def latest_history(
        self, table: ServingTable, lookback: timedelta, now: datetime | None = None
    ) -> DataFrame:
        entry = self._declared(table.name)
        if not entry.get("filed_by"):
            return self.history(table)
        folder = self._folder(entry)
        partitions = [name for name in folder.names() if name.startswith("day=")]
        if partitions:
            end_date = (
                now.astimezone(UTC).date()
                if now
                else date.fromisoformat(partitions[-1].removeprefix("day="))
            )
            start_date = date.fromordinal(
                max(end_date.toordinal() - math.ceil(lookback / DAY), 1)
            )
            partitions = [
                partition
                for partition in partitions
                if f"day={start_date}" <= partition <= f"day={end_date}"
            ]
        return read_files(
            self.spark,
            entry["columns"],
            [f"{folder.path}/{partition}" for partition in partitions],
        )

    def rewrite(self, table_dfs: Mapping[ServingTable, DataFrame]) -> None:
        """Overwrite several tables atomically. There must be no concurrent writes to them."""
        version, manifest = self._manifests.latest()
        new_entries = {
            table.name: manifest.get(table.name, {}) | self._declaration(table)
            for table in table_dfs
        }
        valid_dfs = {
            table.name: table.admissible(df) for table, df in table_dfs.items()
        }
        run_concurrently(
            self.spark,
            lambda name: self._add(new_entries[name], valid_dfs[name]),
            new_entries,
        )
        self._manifests.publish(version + 1, manifest | new_entries)
        for name in manifest.keys() & new_entries:
            if self._purge and manifest[name]["folder"] in self._own_folders:
                self._folder(manifest[name]).remove()

    def stale_folders(self) -> list[str]:
        """List folders of dropped or rewritten tables. They are safe to delete while no job is using the store."""
        active_folders = {
            entry["folder"] for entry in self._manifests.latest()[1].values()
        }
        folders = [
            f"tables/{name}"
            for name in Location(self.spark, f"{self.root}/tables").names()
        ]
        return [
            f"{self.root}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _declaration(self, table: ServingTable) -> dict:
        folder = f"tables/{table.name}-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        time_column = table.item if table.item_type == "timestamp" else None
        return {
            "columns": table.schema,
            "key": table.key,
            "folder": folder,
            "filed_by": time_column,
        }

    def _declared(self, name: str) -> dict:
        manifest = self._manifests.latest()[1]
        if name not in manifest:
            raise LookupError(
                f"The store at {self.root} has no table {name}; create its tables first."
            )
        return manifest[name]

    def _folder(self, entry: dict) -> Location:
        return Location(self.spark, f"{self.root}/{entry['folder']}")

    def _scan(self, name: str) -> DataFrame:
        entry = self._declared(name)
        return read_folder(self.spark, entry["columns"], self._folder(entry).path).drop(
            "day"
        )

    def _write(self, name: str, df: DataFrame) -> None:
        self._add(self._declared(name), df)

    def _add(self, entry: dict, df: DataFrame) -> None:
        time_column = entry.get("filed_by")
        writer = (
            df.withColumn("day", utc_day(time_column)).write.partitionBy("day")
            if time_column
            else df.write
        )
        writer.mode("append").parquet(self._folder(entry).path)


class CatalogStore(ServingStore):
    """Serving tables in a namespace of any Spark catalog, where SQL clients can query them.

    For Cassandra, configure its connector as a catalog, specify the keyspace as ``<catalog>.<keyspace>``, pass
    ``provider="cassandra"``, and put the replication settings in ``properties``. File-based tables are
    external, each in a new folder under the namespace, so a reset drops their definitions without deleting data.
    ``column_names`` maps logical column names to stored ones, such as ``{"author": "user"}``, for
    compatibility with existing tables and dashboards.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        provider: str = "parquet",
        properties: Mapping[str, str] | None = None,
        column_names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        if not all(
            part.isidentifier() for part in f"{namespace}.{provider}".split(".")
        ):
            raise ValueError(
                f"Not a plain namespace and provider: {namespace!r}, {provider!r}"
            )
        self.column_names = dict(column_names or {})
        if not all(name.isidentifier() for name in self.column_names.values()):
            raise ValueError(f"Not plain column names: {self.column_names}")
        self.namespace = namespace
        self.provider = provider
        self.properties = dict(properties or {})

    def statements(self, *, reset: bool = False) -> list[str]:
        """Return the DDL statements that `create` runs."""
        properties_sql = ", ".join(
            f"{key!r} = {value!r}" for key, value in self.properties.items()
        )
        statements = [
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}"
            + (properties_sql and f" WITH PROPERTIES ({properties_sql})")
        ]
        for table in TABLES.values():
            qualified_name = f"{self.namespace}.{table.name}"
            if reset:
                statements.append(f"DROP TABLE IF EXISTS {qualified_name}")
            statements.append(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} {self._definition(table)}"
            )
        return statements

    def panel_statement(self, table: ServingTable) -> str:
        """Return the SQL query a dashboard uses to read a table's current values."""
        channel, item, measure = self._stored_key(table)
        qualified_name = f"{self.namespace}.{table.name}"
        return f"SELECT {channel}, {item}, max({measure}) AS {measure} FROM {qualified_name} GROUP BY {channel}, {item}"

    def create(self, *, reset: bool = False) -> None:
        for statement in self.statements(reset=reset):
            self.spark.sql(statement)

    def table_names(self) -> list[str]:
        return sorted(
            table.name
            for table in self.spark.catalog.listTables(self.namespace)
            if not table.isTemporary
        )

    def feeders(
        self, tables: Collection[ServingTable]
    ) -> dict[ServingTable, str | None]:
        metadata = {
            table: self.spark.catalog.getTable(f"{self.namespace}.{table.name}")
            for table in tables
        }
        return {
            table: (metadata[table].description or "").partition(
                _CHECKPOINT_MARKER_PREFIX
            )[2]
            or None
            for table in tables
        }

    def set_feeders(self, checkpoint_ids: Mapping[ServingTable, str]) -> None:
        """Store each checkpoint ID in the table comment, the only property that every catalog persists."""
        for table, checkpoint_id in checkpoint_ids.items():
            self.spark.sql(
                f"COMMENT ON TABLE {self.namespace}.{table.name} IS {_CHECKPOINT_MARKER_PREFIX + checkpoint_id!r}"
            )

    def _stored_key(self, table: ServingTable) -> list[str]:
        return [self.column_names.get(column, column) for column in table.key]

    def _definition(self, table: ServingTable) -> str:
        channel, item, measure = key_columns = self._stored_key(table)
        ddl = f"(`{channel}` string, `{item}` {table.item_type}, `{measure}` bigint) USING {self.provider}"
        if self.provider == "cassandra":
            return f"{ddl} PARTITIONED BY ({channel}) TBLPROPERTIES (clustering_key = '{item}.asc, {measure}.asc')"
        return f"{ddl} LOCATION '{table.name}-{uuid.uuid4().hex}' TBLPROPERTIES (key_columns = '{','.join(key_columns)}')"

    def _scan(self, name: str) -> DataFrame:
        # Streaming queries write through their own sessions, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(f"{self.namespace}.{name}")
        table = TABLES[name]
        return (
            self.spark.table(f"{self.namespace}.{name}")
            .select(*self._stored_key(table))
            .toDF(*table.key)
        )

    def _write(self, name: str, df: DataFrame) -> None:
        df.write.insertInto(f"{self.namespace}.{name}")
