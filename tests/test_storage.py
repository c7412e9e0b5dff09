"""Tests for versioned tables, archives and serving stores: read consistency after writes, retries and failures.

All names and messages in this module are synthetic test data.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from hubbub import scratch
from hubbub.analytics.dashboard import RECENT_SPAN, get_recent_word_counts
from hubbub.jobs import store_upkeep
from hubbub.session import configured
from hubbub.sources.archive import RAW_MESSAGES, Archive, RowCountMismatch
from hubbub.sources.files import Location, Manifests
from hubbub.sources.store import (
    MSGPERUSER,
    TABLES,
    WORDCOUNT,
    WORDFREQ,
    CatalogStore,
    FolderStore,
)
from hubbub.sources.tables import MESSAGE_SCHEMA
from hubbub.sources.versioned import Snapshot, VersionedTable, partition_by_day
from tests.helpers import at, final_plan, make_df, sort_rows, collect_rows

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


def make_message(content: str, day: int | None = 0) -> tuple:
    return (None if day is None else at(days=day), "room", "ann", content)


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), MESSAGE_SCHEMA, partition_by_day("ts"))
    table.snapshot().replace(
        make_df(spark, [make_message("a"), make_message("b", 1)]), delivery=("feed", 4)
    )
    return table


def test_replace_overwrites_only_specified_partitions(spark, table, tmp_path):
    old_snapshot = table.snapshot()
    old_files = list_parquet_files(tmp_path)
    old_snapshot.replace(
        make_df(spark, [make_message("c", 1)]), partitions=[str(SECOND)]
    )
    assert collect_rows(table.read()) == [make_message("a"), make_message("c", 1)]
    assert collect_rows(old_snapshot.read()) == [
        make_message("a"),
        make_message("b", 1),
    ]
    assert table.snapshot().last_delivery("feed") == 4
    assert old_files < list_parquet_files(tmp_path)
    assert table.stale_folders() == [
        f"{tmp_path}/{old_snapshot.manifest.folders[str(SECOND)]}"
    ]


def test_failed_replace_preserves_rows_and_last_batch_id(spark, table):
    failing_df = (
        make_df(spark, [make_message("c")])
        .repartition(1)
        .withColumn("content", raise_error("content").cast("string"))
    )
    with pytest.raises(PySparkException):
        table.snapshot().replace(failing_df, delivery=("feed", 5))
    assert collect_rows(table.read()) == [make_message("a"), make_message("b", 1)]
    assert table.snapshot().last_delivery("feed") == 4


def test_write_from_stale_snapshot_is_rejected(spark, table):
    stale_snapshot = table.snapshot()
    table.snapshot().replace(make_df(spark, [make_message("first")]))
    with pytest.raises(FileExistsError):
        stale_snapshot.replace(make_df(spark, [make_message("second")]))
    assert collect_rows(table.read()) == [make_message("first")]


def test_only_one_concurrent_writer_publishes_a_version(spark, tmp_path):
    manifests = Manifests(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(manifests.publish, 1, {"writer": writer_id})
            for writer_id in range(8)
        ]
    [winner_id] = [
        writer_id
        for writer_id, future in enumerate(futures)
        if future.exception() is None
    ]
    assert manifests.latest() == (1, {"writer": winner_id})


def test_retention_is_opt_in_and_deletes_only_versions_from_same_writer(
    spark, table, tmp_path
):
    other_writer_files = list_parquet_files(tmp_path)
    retention_table = replace(table, keep_versions=2)
    for content in "cdef":
        old_snapshot = retention_table.snapshot()
        old_snapshot.replace(make_df(spark, [make_message(content)]))
    assert (
        collect_rows(old_snapshot.read()),
        collect_rows(retention_table.read()),
    ) == ([make_message("e")], [make_message("f")])
    assert (
        other_writer_files < list_parquet_files(tmp_path)
        and len(list_parquet_files(tmp_path) - other_writer_files) == 2
    )


def test_latest_manifest_is_found_for_any_version_count(spark, tmp_path):
    manifests = Manifests(spark, str(tmp_path))
    assert manifests.latest() == (0, {})
    for version in range(1, 19):
        manifests.publish(version, {"written_as": version})
        assert manifests.latest() == (version, {"written_as": version})


def test_replace_rejects_rows_outside_specified_partitions(spark, table):
    with pytest.raises(ValueError, match="2025-03-01"):
        table.snapshot().replace(
            make_df(spark, [make_message("c")]), partitions=[str(SECOND)]
        )


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "an archive"), RAW_MESSAGES)


def append(archive: Archive, rows: list[tuple], by_days: bool = False) -> None:
    messages_df = make_df(archive.spark, rows).repartition(3)
    writer = (
        messages_df.withColumn("day", partition_by_day("ts").value).write.partitionBy(
            "day"
        )
        if by_days
        else messages_df.write
    )
    writer.mode("append").parquet(archive.path)


@pytest.mark.parametrize("by_days", [False, True])
def test_compaction_preserves_rows_and_merges_later_appends(archive, by_days):
    initial_rows = [
        make_message("a"),
        make_message("a"),
        make_message("b"),
        make_message("c", 1),
        make_message("d", None),
        (None,) * 4,
    ]
    append(archive, initial_rows, by_days)
    small_file_count = len(archive.read().inputFiles())
    archive.compact()
    compacted_files = set(archive.read().inputFiles())
    assert collect_rows(archive.read()) == sort_rows(initial_rows)
    assert (len(compacted_files), len([*archive.stale_paths()])) == (
        3,
        small_file_count,
    )

    archive.compact()
    assert set(archive.read().inputFiles()) == compacted_files

    late_rows = [make_message("a"), make_message("e", None)]
    append(archive, late_rows, by_days)
    assert collect_rows(archive.read()) == sort_rows(initial_rows + late_rows)
    assert collect_rows(archive.read([FIRST])) == [
        make_message("a"),
        make_message("a"),
        make_message("a"),
        make_message("b"),
    ]
    archive.compact()
    assert collect_rows(archive.read()) == sort_rows(initial_rows + late_rows)
    assert [
        file.split("/")[-2]
        for file in compacted_files & set(archive.read().inputFiles())
    ] == [f"day={SECOND}"]
    assert archive.days() == [FIRST, SECOND]


def test_single_day_read_and_compaction_do_not_list_other_partitions(
    archive, monkeypatch
):
    for content in "ab":
        archive.compact()
        append(archive, [make_message(content), make_message(content, 1)], by_days=True)
    listed_paths, original_names, original_absorbed = (
        [],
        Location.names,
        Snapshot.absorbed,
    )
    monkeypatch.setattr(
        Location,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    monkeypatch.setattr(
        Snapshot,
        "absorbed",
        lambda snapshot, day: listed_paths.append(day)
        or original_absorbed(snapshot, day),
    )
    for _ in range(2):
        assert collect_rows(archive.read([FIRST])) == [
            make_message("a"),
            make_message("b"),
        ]
        listed_paths += archive.read([FIRST]).inputFiles()
        archive.compact([FIRST])
    assert not any(str(SECOND) in path for path in listed_paths)
    assert archive.read().count() == 4


def test_compaction_with_row_count_mismatch_is_not_published(archive, monkeypatch):
    rows = [make_message("a"), make_message("b"), make_message("c", 1)]
    append(archive, rows)
    original_write = Snapshot._write
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot,
            "_write",
            lambda snapshot, df: original_write(snapshot, df.filter("content <> 'b'")),
        )
        with pytest.raises(RowCountMismatch):
            archive.compact()
    assert collect_rows(archive.read()) == rows
    archive.compact()
    assert collect_rows(archive.read()) == rows


def test_replace_days_supersedes_appended_files(spark, archive):
    append(archive, [make_message("old"), make_message("other", 1)], by_days=True)
    archive.replace_days(make_df(spark, [make_message("new")]), [FIRST])
    assert collect_rows(archive.read()) == [
        make_message("new"),
        make_message("other", 1),
    ]
    archive.replace_days(make_df(spark, []), [FIRST])
    assert collect_rows(archive.read()) == [make_message("other", 1)]


def test_replace_days_rejects_archive_with_unpartitioned_files(spark, archive):
    append(archive, [make_message("old"), make_message("other", 1)])
    with pytest.raises(ValueError, match="compact it first"):
        archive.replace_days(make_df(spark, []), [FIRST])


@pytest.fixture(params=["folder", "catalog"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return FolderStore(spark, str(tmp_path))
    namespace = f"serving_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{tmp_path}'")
    return CatalogStore(spark, namespace)


def test_serving_table_deduplicates_and_drops_rows_with_nulls(spark, store):
    store.create()
    assert store.table_names() == sorted(TABLES)
    assert collect_rows(store.read(WORDFREQ)) == []
    rows = [
        ("room", "hi", 1),
        ("room", "hi", 1),
        ("room", "hi", 3),
        (None, "hi", 1),
        ("room", "Hi", None),
    ]
    df = make_df(spark, rows, WORDFREQ.schema)
    for write in (store.append, store.append, store.record_changes):
        write(WORDFREQ, df)
        assert collect_rows(store.read(WORDFREQ)) == [
            ("room", "hi", 1),
            ("room", "hi", 3),
        ]
    assert collect_rows(store.current(WORDFREQ)) == [("room", "hi", 3)]


def test_tables_are_dropped_only_on_reset(spark, store, tmp_path):
    backup = {WORDFREQ: make_df(spark, [("room", "hi", 1)], WORDFREQ.schema)}
    store_upkeep.restore_tables(store, backup)
    store_upkeep.restore_tables(store, backup)
    assert ("wordfreq", "channel,word,freq", 1) in collect_rows(
        store_upkeep.describe_tables(store)
    )
    old_files = list_parquet_files(tmp_path)
    store.create(reset=True)
    assert [
        n_rows for _, _, n_rows in collect_rows(store_upkeep.describe_tables(store))
    ] == [0] * 6
    assert list_parquet_files(tmp_path) == old_files != set()


def test_compact_history_keeps_latest_counts(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    history = [("room", "ann", 1), ("room", "ann", 4), ("room", "bob", 2)]
    store_upkeep.restore_tables(
        store, {MSGPERUSER: make_df(spark, history, MSGPERUSER.schema)}
    )
    old_files = list_parquet_files(tmp_path)
    for _ in range(2):
        store_upkeep.compact_history(store)
        assert collect_rows(store.read(MSGPERUSER)) == history[1:]
    assert old_files < list_parquet_files(tmp_path)
    assert {str(file.parent) for file in old_files} <= set(store.stale_folders())


def test_recent_word_counts_use_partition_pruning_and_predicate_pushdown(
    spark, tmp_path
):
    store = FolderStore(spark, str(tmp_path))
    minute_counts = [
        ("room", at(minute, days=day), 1)
        for day in range(4)
        for minute in (-21, -20, 10)
    ]
    store_upkeep.restore_tables(
        store, {WORDCOUNT: make_df(spark, minute_counts, WORDCOUNT.schema)}
    )
    for now, day in [(None, 3), (at(10, days=1), 1)]:
        recent_df = get_recent_word_counts(
            store.latest_history(WORDCOUNT, RECENT_SPAN, now), now
        )
        assert collect_rows(recent_df) == [
            ("room", at(minute, days=day), 1) for minute in (-20, 10)
        ]
        assert {file.split("/")[-2] for file in recent_df.inputFiles()} == {
            f"day=2025-03-0{n}" for n in (day, day + 1)
        }
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            assert re.search(
                r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThanOrEqual\(ts,",
                final_plan(recent_df),
            )


def test_uninitialized_store_lists_no_tables_and_raises_on_read(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    assert collect_rows(store_upkeep.describe_tables(store)) == []
    with pytest.raises(LookupError, match="create its tables first"):
        store.read(WORDFREQ)


def test_cassandra_primary_key_includes_all_columns(spark):
    replication = {"class": "SimpleStrategy", "replication_factor": "3"}
    statements = CatalogStore(spark, "cass.chat", "cassandra", replication).statements()
    for statement in statements:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    assert "'replication_factor' = '3'" in statements[0]
    assert (
        "PARTITIONED BY (channel) TBLPROPERTIES (clustering_key = 'word.asc, freq.asc')"
        in statements[2]
    )
    assert not any("DROP" in statement for statement in statements)


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    folder = scratch.new_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    )
    assert folder.startswith("hdfs:///shared/hubbub/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(make_cluster_session({}), "x")


def test_staged_tables_are_broadcast_only_if_small_and_deleted_on_exit(
    spark, monkeypatch
):
    def is_broadcast(df) -> bool:
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return "BroadcastHashJoin" in final_plan(
                spark.range(9).join(scratch.broadcast_if_small(df), "id")
            )

    with scratch.staging(spark, "test") as stage:
        staged_df = stage(spark.range(100))
        assert is_broadcast(staged_df)
        monkeypatch.setattr(
            scratch, "_STORED_BYTES_TO_BROADCAST", scratch.stored_size(staged_df) - 1
        )
        assert not is_broadcast(staged_df)
    assert not any(Location(spark, file).exists() for file in staged_df.inputFiles())
