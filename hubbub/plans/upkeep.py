"""Table maintenance jobs: ingestion, backfills, upserts and incremental daily runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hubbub.functions.clock import utc_day
from hubbub.jobs.backfill import backfill
from hubbub.jobs.counters import open_minute_counters, open_word_counters
from hubbub.jobs.daily_top_words import DailyTopWords
from hubbub.jobs.quarantine import ValidationResult
from hubbub.operators import counts
from hubbub.operators.joins import union_by_name
from hubbub.operators.messages import decode, preprocess
from hubbub.plans import sql_parts as sql
from hubbub.plans.workspace import Workspace, read_words
from hubbub.sources.archive import WINDOW_LAYOUTS, WORD_WINDOWS, Archive, open_archives
from hubbub.sources.store import WORDFREQ
from hubbub.sources.tables import read_table, table_path


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every topic record, and return the rejected ones with their rejection reasons.

    Valid records are saved as typed messages. Quarantined records keep their raw payload, so that a faulty
    producer can be traced.
    """
    validation = ValidationResult(spark, Workspace(spark, data_dir).path("intake"))
    validation.run(read_table(spark, data_dir, "chat_wire"))
    return validation.quarantined().select("record_id", "reason")


QUARANTINE_BAD_RECORDS_SQL = f"SELECT record_id, reason FROM {sql.REJECTED}"


def backfill_window_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three window archives from the stored messages, and summarize each per channel and day.

    Unlike the stream, this includes late messages, so it repairs days on which many were dropped.
    """
    archives = open_archives(spark, Workspace(spark, data_dir).root)
    backfill(
        read_table(spark, data_dir, "chat_messages"),
        read_table(spark, data_dir, "stop_words"),
        archives,
    )
    windows_df = union_by_name(
        [
            archives[layout.name]
            .read()
            .select(
                lit(layout.name), "channel", utc_day(layout.time_column), layout.measure
            )
            .toDF("target", "channel", "day", "amount")
            for layout in WINDOW_LAYOUTS
        ]
    )
    return windows_df.groupBy("target", "channel", "day").agg(
        count("*").alias("n_rows"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("peak"),
    )


BACKFILL_WINDOW_ARCHIVES_SQL = f"""
    SELECT target, channel, ts::DATE AS day, count(*) AS n_rows, sum(amount)::BIGINT AS total, max(amount) AS peak
    FROM (SELECT 'minute_counts' AS target, channel, ts, wordcount AS amount FROM {sql.minute_counts(sql.MESSAGES)}
          UNION ALL SELECT 'word_windows', channel, window_start, freq FROM {sql.word_windows(sql.MESSAGES)}
          UNION ALL SELECT 'user_windows', channel, window_start, msgcount FROM {sql.user_windows(sql.MESSAGES)})
    GROUP BY ALL
"""


def merge_late_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store word counts per channel and minute, then merge in the topic's records regardless of lateness.

    Only the affected day partitions are rewritten. ``status`` indicates whether a minute was kept, inserted or
    updated.
    """
    table = open_minute_counters(spark, Workspace(spark, data_dir).path("minutes"))
    table.add(
        counts.words_per_minute(
            preprocess(read_table(spark, data_dir, "chat_messages"))
        ),
        "chat_messages",
    )
    table.add(
        counts.words_per_minute(
            preprocess(decode(read_table(spark, data_dir, "chat_wire")))
        ),
        "chat_wire",
    )
    return table.read()


def store_upsert_word_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved word counters, then increment them with the word counts of the stored messages.

    This carries counts forward without needing their history. The upsert is atomic and idempotent.
    """
    table = open_word_counters(spark, Workspace(spark, data_dir).path("words"))
    table.add(
        WORDFREQ.current(read_table(spark, data_dir, "wordfreq_store")),
        "wordfreq_store",
    )
    table.add(counts.word_counts(read_words(spark, data_dir)), "chat_messages")
    return table.read()


def _upsert_sql(target: str, updates: str, key_col: str, measure: str) -> str:
    return f"""
    SELECT channel, {key_col}, coalesce(s.{measure}, 0) + coalesce(d.{measure}, 0) AS {measure},
           CASE WHEN d.{measure} IS NULL THEN 'kept' WHEN s.{measure} IS NULL THEN 'inserted'
                ELSE 'updated' END AS status
    FROM {target} s FULL JOIN {updates} d USING (channel, {key_col}) WHERE channel IS NOT NULL"""


MERGE_LATE_MINUTES_SQL = _upsert_sql(
    sql.minute_counts(sql.MESSAGES), sql.minute_counts(sql.RECORDS), "ts", "wordcount"
)
STORE_UPSERT_WORD_FREQ_SQL = _upsert_sql(
    sql.peak_counts("wordfreq_store", "word", "freq"),
    sql.word_counts(sql.MESSAGES),
    "word",
    "freq",
)


def incremental_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each channel's top five words by peak frequency as of each day.

    A daily run reads one day of the word archive and the saved rankings, so its cost does not grow with the archive.
    """
    job = DailyTopWords(spark, Workspace(spark, data_dir).path("top_words"))
    job.run(Archive(spark, table_path(data_dir, "word_archive"), WORD_WINDOWS))
    return job.read()


INCREMENTAL_TOP_WORDS_SQL = f"""
    WITH windows AS (SELECT channel, word, freq, {sql.utc("window_start")}::DATE AS day FROM word_archive),
    so_far AS (
        SELECT d.day, d.channel, word, max(freq) AS freq
        FROM (SELECT DISTINCT channel, day FROM windows) d JOIN windows w ON w.channel = d.channel AND w.day <= d.day
        GROUP BY ALL)
    SELECT day, channel, (row_number() OVER (PARTITION BY day, channel ORDER BY freq DESC, word))::INTEGER AS place,
           word, freq
    FROM so_far QUALIFY place <= 5
"""
