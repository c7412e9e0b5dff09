"""End-to-end tests of the CLI commands, run in the order an operator would run them.

All names and messages in this file are synthetic.
"""

from __future__ import annotations

import pytest

from hubbub.cli import main
from hubbub.jobs.store_upkeep import restore_tables
from hubbub.plans import counting, layers, upkeep
from hubbub.sources.archive import open_archives
from hubbub.sources.store import WORDCOUNT, FolderStore
from tests.helpers import assert_matches_sql, at, make_df, collect_rows


def test_pipeline_from_stored_chat_to_dashboard(spark, small_dir, tmp_path, capsys):
    message_args = ["--messages", f"{small_dir}/chat_messages.parquet"]
    topic_args = ["--topic", f"{tmp_path}/topic"]
    store_args = ["--store", f"{tmp_path}/store"]
    archive_args = ["--archives", f"{tmp_path}/archives"]
    stream_args = [
        *topic_args,
        *store_args,
        *archive_args,
        "--checkpoints",
        f"{tmp_path}/checkpoints",
        "--state-partitions",
        "2",
    ]

    main(["setup", *store_args, "--reset"])
    main(["republish", *message_args, *topic_args])
    main(
        ["speed", *stream_args, "--once", "--window-lateness", "300", "--refresh", "10"]
    )
    main(["catch-up", *stream_args])
    main(
        [
            "backfill",
            "--messages",
            f"{tmp_path}/archives/messages",
            *archive_args,
            "--days",
            "2025-03-04",
        ]
    )
    main(["compact-archives", *archive_args])
    main(["batch", *archive_args, *store_args])
    main(["compact-store", *store_args])
    main(["dashboard", "users", *store_args, "--out", f"{tmp_path}/users"])
    expected_df = counting.user_counts(spark, small_dir).dropna()
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/users").drop("place")
    ) == collect_rows(expected_df)

    capsys.readouterr()
    main(
        [
            "daily-top-words",
            *archive_args,
            "--out",
            f"{tmp_path}/daily",
            "--through",
            "2025-03-04",
        ]
    )
    assert capsys.readouterr().out.endswith("2025-03-03\n2025-03-04\n")
    main(["tables", *store_args])
    assert "channel,author,msgcount" in capsys.readouterr().out

    archive = open_archives(spark, f"{tmp_path}/archives")["messages"]
    main(
        [
            "expire",
            *archive_args,
            "--summaries",
            f"{tmp_path}/summaries",
            "--before",
            "2025-03-10",
        ]
    )
    main(
        [
            "erase",
            *archive_args,
            *store_args,
            "--requests",
            f"{small_dir}/chat_messages.parquet",
        ]
    )
    assert [str(day) for day in archive.days()] in ([], ["2025-03-10"])
    assert collect_rows(archive.read().select("author").distinct()) == [(None,)]


@pytest.fixture(scope="module")
def topic(spark, small_dir, tmp_path_factory) -> list[str]:
    """Populate a topic with the producer and return the CLI arguments that point to it."""
    topic_args = ["--topic", str(tmp_path_factory.mktemp("topic"))]
    input_args = [
        "--messages",
        f"{small_dir}/chat_messages.parquet",
        "--polls",
        f"{small_dir}/broadcast_polls.parquet",
    ]
    main(["produce", *input_args, *topic_args])
    return topic_args


@pytest.mark.parametrize(
    "application",
    [
        "leaderboard",
        "heavy-words",
        "activity",
        "floods",
        "sessions",
        "dedup",
        "allowlist",
        "engagement",
    ],
)
def test_each_streaming_application_runs_on_producer_topic(
    small_dir, topic, tmp_path, capsys, application
):
    input_args = [
        "--watched",
        f"{small_dir}/watched_channels.parquet",
        "--polls",
        f"{small_dir}/broadcast_polls*",
    ]
    dir_args = ["--checkpoints", f"{tmp_path}/checkpoints", "--out", f"{tmp_path}/out"]
    main(
        [
            "watch",
            application,
            *topic,
            *input_args,
            *dir_args,
            "--state-partitions",
            "2",
            "--once",
        ]
    )
    assert any((tmp_path / "out").rglob("*.parquet"))
    main(["findings", application, "--folder", f"{tmp_path}/out"])
    assert "|channel" in capsys.readouterr().out


def test_merge_is_idempotent_and_stale_lists_old_versions(
    spark, topic, tmp_path, capsys
):
    table_args = ["--table", f"{tmp_path}/words"]
    totals = []
    for run_index, batch_id in enumerate(["monday", "monday", "tuesday"]):
        main(
            [
                "merge",
                "words",
                "--delivery",
                batch_id,
                *topic,
                *table_args,
                "--out",
                f"{tmp_path}/{run_index}",
            ]
        )
        totals.append(
            spark.read.parquet(f"{tmp_path}/{run_index}")
            .groupBy()
            .sum("freq")
            .first()[0]
        )
    assert totals == [totals[0], totals[0], 2 * totals[0]]

    main(["stale", *table_args])
    [stale_dir] = capsys.readouterr().out.split()
    assert stale_dir.startswith(f"{tmp_path}/words/_data/000000000001-")


def test_import_archive_renames_mismatched_columns(spark, small_dir, tmp_path):
    original_df = spark.read.parquet(f"{small_dir}/user_archive.parquet")
    original_df.withColumnRenamed("author", "user").write.parquet(f"{tmp_path}/old")
    command = [
        "import-archive",
        "user_windows",
        "--source",
        f"{tmp_path}/old",
        "--archives",
        f"{tmp_path}/new",
    ]
    with pytest.raises(ValueError, match="author"):
        main(command)
    for _ in range(2):
        main([*command, "--rename", "user=author"])
    assert collect_rows(
        open_archives(spark, f"{tmp_path}/new")["user_windows"].read()
    ) == collect_rows(original_df)


def test_topic_export_is_validated_and_replayed(spark, small_dir, tmp_path):
    export_args = [
        "--topic",
        f"{small_dir}/chat_wire.parquet",
        "--topic-format",
        "parquet",
    ]
    main(
        [
            "quarantine",
            *export_args,
            "--table",
            f"{tmp_path}/intake",
            "--out",
            f"{tmp_path}/rejected",
        ]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").drop("payload")
    assert_matches_sql(rejected_df, upkeep.QUARANTINE_BAD_RECORDS_SQL, small_dir)

    main(
        [
            "watch",
            "dead-letters",
            *export_args,
            f"--checkpoints={tmp_path}/progress",
            f"--out={tmp_path}/dead",
            "--once",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/dead").select("record_id", "reason")
    ) == collect_rows(rejected_df)

    dir_args = [
        f"--{name}={tmp_path}/{name}" for name in ("store", "archives", "checkpoints")
    ]
    main(
        [
            "replay",
            *export_args,
            *dir_args,
            "--state-partitions",
            "2",
            "--outputs",
            "minute_counts",
        ]
    )
    minute_counts_df = open_archives(spark, f"{tmp_path}/archives")[
        "minute_counts"
    ].read()
    assert_matches_sql(
        minute_counts_df, layers.STREAM_LATE_DROP_WORD_COUNT_SQL, small_dir
    )


def test_count_chatters_covers_all_saved_days(spark, small_dir, tmp_path):
    days = ["2025-03-04", "2025-03-05"]
    for day in days:
        input_args = ["--messages", f"{small_dir}/chat_messages.parquet", "--days", day]
        main(
            [
                "count-chatters",
                *input_args,
                "--table",
                f"{tmp_path}/sketches",
                "--out",
                f"{tmp_path}/{day}",
            ]
        )
    estimates_df = spark.read.parquet(f"{tmp_path}/{days[-1]}")
    assert collect_rows(estimates_df.filter("level = 'day'").select("day")) == [
        (day,) for day in days
    ]


def test_recent_panel_ends_at_given_time(spark, tmp_path):
    history = [
        ("room", at(minute), count) for minute in (9, 10, 40, 41) for count in (1, 2)
    ]
    restore_tables(
        FolderStore(spark, f"{tmp_path}/store"),
        {WORDCOUNT: make_df(spark, history, WORDCOUNT.schema)},
    )
    main(
        [
            "dashboard",
            "recent",
            "--now=2025-03-01T00:40Z",
            f"--store={tmp_path}/store",
            f"--out={tmp_path}/out",
        ]
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("room", at(10), 2),
        ("room", at(40), 2),
    ]


def test_query_runs_by_name(spark, small_dir, tmp_path):
    main(["query", "total_top_words", "--data", small_dir, "--out", f"{tmp_path}/out"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == collect_rows(
        counting.total_top_words(spark, small_dir)
    )
