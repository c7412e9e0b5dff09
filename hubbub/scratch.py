"""Materialize intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hubbub.session import configured
from hubbub.sources.files import Location

Stage = Callable[[DataFrame], DataFrame]

_STORED_BYTES_PER_PARTITION = 4 * 2**20
_STORED_BYTES_TO_BROADCAST = 6 * 2**20
_FOR_BULKY_STEPS = {
    # Once a table is written, its upstream shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # By default an Arrow batch of long strings takes up to 64 MB, both in the JVM and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8_000_000),
}


def shared_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hubbub-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{shared_root(spark).rstrip('/')}/hubbub/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, to avoid recomputation in a plan that reads them several times."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


def written(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so that later joins are planned from their actual size.

    `checkpoint` keeps the optimizer's size estimate instead, which every join in a loop would inflate further.
    """
    folder = folder or new_folder(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def staged(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a large result like `written`, with stronger compression and immediate shuffle file cleanup."""
    with configured(rows.sparkSession, _FOR_BULKY_STEPS):
        return written(rows, folder)


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function like `staged` whose tables are deleted on exit."""
    folder = Location(spark, new_folder(spark, label))
    table_ids = count()
    try:
        yield lambda rows: staged(rows, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.remove()


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a `new_folder` path that is deleted on exit."""
    folder = Location(spark, new_folder(spark, label))
    try:
        yield folder.path
    finally:
        folder.remove()


def stage_bucketed(
    rows: DataFrame, column: str, n_buckets: int, parent: str
) -> DataFrame:
    """Stage ``rows`` in a new directory under ``parent``, bucketed so that grouping by ``column`` needs no shuffle.

    Spark only supports bucketing for catalog tables. The catalog entry is dropped immediately, but the files remain.
    """
    spark = rows.sparkSession
    name = f"hubbub_{uuid.uuid4().hex}"
    layout = f"USING parquet CLUSTERED BY ({column}) INTO {n_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {name} ({rows.schema.toDDL()}) {layout} LOCATION :path",
        {"path": f"{parent}/{name}"},
    )
    try:
        with configured(spark, _FOR_BULKY_STEPS):
            rows.write.insertInto(name)
        # A union would lose the bucketing information if the columns stayed qualified by the table name.
        return spark.table(name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE {name}")


def stored_size(table: DataFrame) -> int:
    """Return the storage size in bytes of a table materialized by `written`."""
    folders = {unquote(file.rpartition("/")[0]) for file in table.inputFiles()}
    return sum(Location(table.sparkSession, folder).size() for folder in folders)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a `written` table if its measured size allows. Larger tables use a shuffle join."""
    return (
        table.hint("broadcast")
        if stored_size(table) <= _STORED_BYTES_TO_BROADCAST
        else table
    )


@contextmanager
def shuffles_sized_for(table: DataFrame) -> Iterator[None]:
    """Temporarily cap the shuffle partition count based on the size of a `written` table and the available cores.

    A loop shuffles hundreds of times, and every partition costs a file each time even if it is coalesced later.
    """
    spark = table.sparkSession
    max_partitions = max(
        stored_size(table) // _STORED_BYTES_PER_PARTITION,
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = min(
        max_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        yield


class LoopState:
    """The materialized state of an iterative algorithm. Each iteration replaces the previous one on storage."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._written: str | None = None

    def save(self, rows: DataFrame, progress: Column) -> tuple[DataFrame, float | None]:
        """Materialize ``rows``, and return them with the ``progress`` metric observed during the write."""
        folder = new_folder(self._spark, self._label)
        observation = Observation()
        saved_df = written(
            rows.observe(observation, progress.alias("progress")), folder
        )
        if self._written:
            Location(self._spark, self._written).remove()
        self._written = folder
        return saved_df, observation.get["progress"]
