"""Plans for the speed layer, batch layer and producer, covering full jobs and individual outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from hubbub.functions.clock import format_utc
from hubbub.jobs import batch_layer, producer
from hubbub.operators.joins import union_by_name
from hubbub.operators.messages import MESSAGE_COLUMNS, decode
from hubbub.plans import sql_parts as sql
from hubbub.plans.workspace import Workspace
from hubbub.sources.archive import (
    MINUTE_COUNTS,
    RAW_MESSAGES,
    USER_WINDOWS,
    WORD_WINDOWS,
    Archive,
)
from hubbub.sources.store import BATCH_TABLES, ServingStore
from hubbub.sources.tables import read_table, table_path
from hubbub.sources.topic import FolderTopic
from hubbub.streaming.replay import replay_arrivals
from hubbub.streaming.runner import StreamGroup


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to all seven outputs and return control totals per output and channel.

    Use the totals to reconcile the serving tables with the archives. Archives exclude windows that are still
    open, and serving tables exclude rows with a null key.
    """
    workspace = Workspace(spark, data_dir)
    layer = workspace.speed_layer()
    layer.run(spark, workspace.backlog("chat_wire"))
    return layer.control_totals()


def _run_single_output(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    layer = workspace.speed_layer()
    layer.run(spark, workspace.backlog("chat_wire"), [output])
    return layer.read(output)


def stream_serve_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the served word counts per channel and minute, including open windows.

    This feeds the dashboard's time series. Stop words are counted; messages with a null timestamp or channel
    are excluded.
    """
    return _run_single_output(spark, data_dir, "wordcount")


def stream_serve_word_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the served running count per channel and word.

    No watermark applies, so late messages and messages with a null timestamp are counted.
    """
    return _run_single_output(spark, data_dir, "wordfreq")


def stream_serve_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the served running message count per channel and author.

    No watermark applies, and messages with a null timestamp or content are counted.
    """
    return _run_single_output(spark, data_dir, "msgperuser")


def stream_archive_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return word counts per channel and closed one-minute window.

    A window closes once the maximum event time is one minute past its end. Null channels form their own
    group.
    """
    return _run_single_output(spark, data_dir, "minute_counts")


def stream_archive_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return word frequencies per channel and closed five-minute window.

    The watermark delay is two minutes, and only messages that contain a word advance the watermark.
    """
    return _run_single_output(spark, data_dir, "word_windows")


def stream_archive_user_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return message counts per channel, author and closed five-minute window.

    The watermark delay is two minutes. Null channels and authors form their own groups.
    """
    return _run_single_output(spark, data_dir, "user_windows")


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return every record as a typed, cleaned message.

    All records are retained, including malformed ones, so any output can be recomputed from the archive.
    """
    return _run_single_output(spark, data_dir, "messages")


STREAM_SERVE_WORD_COUNT_SQL = (
    f"SELECT * FROM {sql.minute_counts(sql.RECORDS)} WHERE channel IS NOT NULL"
)
STREAM_SERVE_WORD_FREQ_SQL = f"SELECT * FROM {sql.word_counts(sql.RECORDS)}"
STREAM_SERVE_USER_COUNTS_SQL = f"SELECT * FROM {sql.user_counts(sql.RECORDS)}"
STREAM_ARCHIVE_MINUTE_COUNTS_SQL = (
    f"SELECT * FROM {sql.minute_counts(sql.RECORDS, closed_only=True)}"
)
STREAM_ARCHIVE_WORD_WINDOWS_SQL = (
    f"SELECT * FROM {sql.word_windows(sql.RECORDS, closed_only=True)}"
)
STREAM_ARCHIVE_USER_WINDOWS_SQL = (
    f"SELECT * FROM {sql.user_windows(sql.RECORDS, closed_only=True)}"
)
STREAM_ARCHIVE_MESSAGES_SQL = f"SELECT * FROM {sql.preprocessed(sql.RECORDS)}"
SPEED_LAYER_JOB_SQL = f"""
    {sql.control_totals(f"({STREAM_SERVE_WORD_COUNT_SQL})", "wordcount", "wordcount")} UNION ALL
    {sql.control_totals(f"({STREAM_SERVE_WORD_FREQ_SQL})", "wordfreq", "freq")} UNION ALL
    {sql.control_totals(f"({STREAM_SERVE_USER_COUNTS_SQL})", "msgperuser", "msgcount")} UNION ALL
    {sql.control_totals(f"({STREAM_ARCHIVE_MINUTE_COUNTS_SQL})", "minute_counts", "wordcount")} UNION ALL
    {sql.control_totals(f"({STREAM_ARCHIVE_WORD_WINDOWS_SQL})", "word_windows", "freq")} UNION ALL
    {sql.control_totals(f"({STREAM_ARCHIVE_USER_WINDOWS_SQL})", "user_windows", "msgcount")} UNION ALL
    {sql.control_totals(f"({STREAM_ARCHIVE_MESSAGES_SQL})", "messages", "word_count")}
"""


def stream_late_drop_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute archive from hourly batches, dropping late records for closed windows.

    This simulates an hourly job. Processing the whole backlog in one batch would produce no late rows.
    """
    workspace = Workspace(spark, data_dir)
    layer = workspace.speed_layer()
    replay_arrivals(
        read_table(spark, data_dir, "chat_wire"),
        layer,
        workspace.backlog("chat_wire"),
        ["minute_counts"],
    )
    return layer.read("minute_counts")


STREAM_LATE_DROP_WORD_COUNT_SQL = f"""
    WITH records AS (SELECT *, {sql.bucket(60, "arrived_at")} AS delivery FROM {sql.RECORDS}),
    marks AS (
        SELECT delivery, max(max(ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
        FROM records GROUP BY delivery),
    kept AS (
        SELECT * FROM records JOIN marks USING (delivery)
        WHERE mark IS NULL OR {sql.bucket(1)} + INTERVAL 2 MINUTE > mark)
    SELECT * FROM {sql.minute_counts("kept")} WHERE ts + INTERVAL 2 MINUTE <= (SELECT max(ts) FROM records)
"""


def _union_batch_tables(store: ServingStore) -> DataFrame:
    """Union the three batch serving tables, with each table's grouping column as a string in ``item``."""
    return union_by_name(
        [
            store.read(table).select(
                lit(table.name).alias("target"),
                "channel",
                (
                    format_utc(table.item)
                    if table.item_type == "timestamp"
                    else col(table.item)
                ).alias("item"),
                col(table.measure).alias("amount"),
            )
            for table in BATCH_TABLES
        ]
    )


def batch_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the three stored archives into the batch serving tables and return their union.

    The tables hold peak counts: the maximum per-minute word count in each ten-minute window, and the top three
    authors and top five words by their maximum count in a single window.
    """
    table_names = {
        MINUTE_COUNTS: "minute_archive",
        WORD_WINDOWS: "word_archive",
        USER_WINDOWS: "user_archive",
    }
    archives = {
        layout.name: Archive(spark, table_path(data_dir, name), layout)
        for layout, name in table_names.items()
    }
    store = Workspace(spark, data_dir).store()
    batch_layer.run_batch_layer(archives, store)
    return _union_batch_tables(store)


def topic_to_batch_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the window archives, aggregate them and return the batch serving tables.

    This runs both layers as one scheduled job. The result includes only closed windows.
    """
    workspace = Workspace(spark, data_dir)
    layer = workspace.speed_layer()
    batch_layer.run_both_layers(spark, layer, workspace.backlog("chat_wire"))
    return _union_batch_tables(layer.store)


def peak_words_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak archived words per minute for each channel and ten-minute window, sorted by channel and time."""
    return batch_layer.get_peak_minutes(
        read_table(spark, data_dir, "minute_archive")
    ).orderBy("channel", "ts")


def peak_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three authors per channel by peak message count in an archived window, in rank order."""
    return batch_layer.get_peak_users(
        read_table(spark, data_dir, "user_archive")
    ).orderBy("channel", "place")


def peak_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per channel by peak frequency in an archived window, in rank order."""
    return batch_layer.get_peak_words(
        read_table(spark, data_dir, "word_archive")
    ).orderBy("channel", "place")


def _peak_minutes_sql(minutes: str) -> str:
    windows = f"(SELECT channel, {sql.bucket(10, sql.utc('ts'))} AS ts, wordcount FROM {minutes})"
    return sql.peak_counts(windows, "ts", "wordcount")


def _peak_users_sql(user_windows: str) -> str:
    return sql.top_k(
        sql.peak_counts(user_windows, "author", "msgcount"), "author", "msgcount", 3
    )


def _peak_words_sql(word_windows: str) -> str:
    return sql.top_k(sql.peak_counts(word_windows, "word", "freq"), "word", "freq", 5)


def _batch_tables_sql(minutes: str, user_windows: str, word_windows: str) -> str:
    return f"""
    SELECT 'wordcount_batch' AS target, channel, strftime(ts, '%Y-%m-%d %H:%M:%S') AS item, wordcount AS amount
    FROM {_peak_minutes_sql(minutes)}
    UNION ALL SELECT 'msgperuser_batch', channel, author, msgcount FROM {_peak_users_sql(user_windows)}
    UNION ALL SELECT 'wordfreq_batch', channel, word, freq FROM {_peak_words_sql(word_windows)}"""


PEAK_WORDS_10M_SQL = f"SELECT * FROM {_peak_minutes_sql('minute_archive')}"
PEAK_TOP_USERS_SQL = f"SELECT * FROM {_peak_users_sql('user_archive')}"
PEAK_TOP_WORDS_SQL = f"SELECT * FROM {_peak_words_sql('word_archive')}"
BATCH_LAYER_JOB_SQL = _batch_tables_sql(
    "minute_archive", "user_archive", "word_archive"
)
TOPIC_TO_BATCH_TABLES_JOB_SQL = _batch_tables_sql(
    f"({STREAM_ARCHIVE_MINUTE_COUNTS_SQL})",
    f"({STREAM_ARCHIVE_USER_WINDOWS_SQL})",
    f"({STREAM_ARCHIVE_WORD_WINDOWS_SQL})",
)


def producer_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish messages from the most watched channels and return each payload with its four decoded fields.

    This simulates a capture client: it selects the top ten English talk channels in the first poll and publishes
    their messages from that poll onward.
    """
    topic = FolderTopic(Workspace(spark, data_dir).path("topic"))
    producer.publish_top_channels(
        read_table(spark, data_dir, "chat_messages"),
        read_table(spark, data_dir, "broadcast_polls"),
        topic,
    )
    return decode(topic.read(spark)).select(
        format_utc("ts").alias("wire_time"),
        "channel",
        "author",
        "content",
        col("payload").cast("string"),
    )


def replay_messages_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish all stored messages, consume them as a stream and count the copies of each.

    Backfills use this path, so the round trip must be lossless apart from sub-second timestamp precision.
    """
    workspace = Workspace(spark, data_dir)
    topic = FolderTopic(workspace.path("topic"))
    archive = workspace.archive(RAW_MESSAGES)
    producer.republish(read_table(spark, data_dir, "chat_messages"), topic)
    options = workspace.backlog("chat_messages")
    with StreamGroup(spark, options) as streams:
        records = topic.stream(spark, "earliest", options.checkpoints)
        streams.to_archive(decode(records).select(*MESSAGE_COLUMNS), archive)
    return archive.read().groupBy(*MESSAGE_COLUMNS).agg(count("*").alias("copies"))


REPLAY_MESSAGES_TO_TOPIC_SQL = f"""
    SELECT date_trunc('second', ts) AS ts, channel, author, content, count(*) AS copies FROM {sql.MESSAGES} GROUP BY ALL
"""
