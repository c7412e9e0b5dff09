"""Plans that decode, clean and count stored chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubbub.analytics import volume
from hubbub.operators import counts
from hubbub.operators.messages import (
    MESSAGE_COLUMNS,
    decode,
    filter_watched_channels,
    preprocess,
)
from hubbub.plans import sql_parts as sql
from hubbub.plans.workspace import read_words
from hubbub.sources.tables import read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into a typed message, with nulls for fields that cannot be parsed.

    A payload that is not exactly one JSON object gives four nulls; a malformed timestamp nulls only ``ts``.
    """
    return decode(read_table(spark, data_dir, "chat_wire")).select(
        "record_id", *MESSAGE_COLUMNS
    )


DECODE_MESSAGES_SQL = (
    f"SELECT record_id, ts, channel, author, content FROM {sql.RECORDS}"
)


def preprocess_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and count the words in each stored message."""
    return preprocess(read_table(spark, data_dir, "chat_messages"))


PREPROCESS_MESSAGES_SQL = f"SELECT * FROM {sql.preprocessed(sql.MESSAGES)}"


def channel_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stored messages to the watched channels."""
    return filter_watched_channels(
        read_table(spark, data_dir, "chat_messages"),
        read_table(spark, data_dir, "watched_channels"),
    )


CHANNEL_ALLOWLIST_SQL = f"""
    SELECT * FROM {sql.MESSAGES} WHERE channel IN (SELECT lower(trim(user_name, ' ')) FROM watched_channels)
"""


def words_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per channel and minute over all stored messages."""
    return counts.words_per_minute(preprocess_messages(spark, data_dir))


WORDS_PER_MINUTE_SQL = f"SELECT * FROM {sql.minute_counts(sql.MESSAGES)}"


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per channel and word over all stored messages."""
    return counts.word_counts(read_words(spark, data_dir))


WORD_COUNTS_SQL = f"SELECT channel, word, count(*) AS freq FROM {sql.words(sql.MESSAGES)} GROUP BY ALL"


def word_counts_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per channel, word and five-minute window over all stored messages."""
    return counts.word_windows(read_words(spark, data_dir))


WORD_COUNTS_5M_SQL = f"SELECT * FROM {sql.word_windows(sql.MESSAGES)}"


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored messages per channel and author."""
    return counts.user_counts(read_table(spark, data_dir, "chat_messages"))


USER_COUNTS_SQL = (
    "SELECT channel, author, count(*) AS msgcount FROM chat_messages GROUP BY ALL"
)


def user_counts_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored messages per channel, author and five-minute window."""
    return counts.user_windows(read_table(spark, data_dir, "chat_messages"))


USER_COUNTS_5M_SQL = f"SELECT * FROM {sql.user_windows(sql.MESSAGES)}"


def total_words_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the minute archive's word counts per channel and ten-minute window.

    The batch layer serves each window's maximum per-minute count, whereas this returns the sum. Negative counts
    are skipped, and minutes archived more than once are deduplicated.
    """
    return volume.sum_words_by_window(read_table(spark, data_dir, "minute_archive"))


TOTAL_WORDS_10M_SQL = f"""
    SELECT channel, {sql.bucket(10, sql.utc("ts"))} AS ts, sum(wordcount)::BIGINT AS wordcount, count(*) AS n_minutes
    FROM {sql.peak_counts("minute_archive", "ts", "wordcount")} WHERE wordcount >= 0 GROUP BY 1, 2
"""


def total_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three authors per channel by stored message count."""
    return volume.top_users(read_table(spark, data_dir, "chat_messages"))


TOTAL_TOP_USERS_SQL = (
    f"SELECT * FROM {sql.top_k(sql.user_counts(sql.MESSAGES), 'author', 'msgcount', 3)}"
)


def total_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per channel over all stored messages."""
    return volume.top_words(read_words(spark, data_dir))


TOTAL_TOP_WORDS_SQL = (
    f"SELECT * FROM {sql.top_k(sql.word_counts(sql.MESSAGES), 'word', 'freq', 5)}"
)


def merged_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archived message counts per channel and author with counts from messages newer than the archive.

    This combines the two layers: the archive covers history cheaply, and only the rest is counted from messages.
    """
    archived = read_table(spark, data_dir, "user_archive")
    messages = read_table(spark, data_dir, "chat_messages")
    return volume.merge_layer_counts(archived, messages, "author", "msgcount")


def merged_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archived counts per channel and word with counts from messages newer than the archive."""
    archived = read_table(spark, data_dir, "word_archive")
    return volume.merge_layer_counts(
        archived, read_words(spark, data_dir), "word", "freq"
    )


def _merged_totals_sql(
    archive_table: str, events_sql: str, item_col: str, measure_col: str
) -> str:
    return f"""
    SELECT channel, {item_col}, sum(archived)::BIGINT AS archived, sum(recent)::BIGINT AS recent,
           sum(archived + recent)::BIGINT AS {measure_col}
    FROM (SELECT channel, {item_col}, max({measure_col}) AS archived, 0 AS recent
          FROM {archive_table} GROUP BY channel, {item_col}, window_start
          UNION ALL
          SELECT channel, {item_col}, 0, 1 FROM {events_sql}
          WHERE ts >= coalesce((SELECT {sql.utc("max(window_end)")} FROM {archive_table}), ts))
    WHERE channel IS NOT NULL AND {item_col} IS NOT NULL GROUP BY channel, {item_col}"""


MERGED_USER_TOTALS_SQL = _merged_totals_sql(
    "user_archive", sql.MESSAGES, "author", "msgcount"
)
MERGED_WORD_TOTALS_SQL = _merged_totals_sql(
    "word_archive", sql.words(sql.MESSAGES), "word", "freq"
)


def chat_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a channel's message count is at least three times its mean over the preceding ten.

    Spikes mark a broadcast's highlights. A spike requires at least five messages and a non-zero
    baseline.
    """
    return volume.detect_spikes(read_table(spark, data_dir, "chat_messages"))


CHAT_SPIKES_SQL = f"""
    WITH minutes AS (SELECT channel, {sql.bucket(1)} AS ts, count(*) AS n FROM {sql.MESSAGES} GROUP BY 1, 2)
    SELECT m.channel, m.ts, m.n AS msgcount, sum(earlier.n) / 10 AS baseline
    FROM minutes m JOIN minutes earlier
      ON earlier.channel = m.channel AND earlier.ts < m.ts AND earlier.ts >= m.ts - INTERVAL 10 MINUTE
    GROUP BY 1, 2, 3 HAVING m.n >= 5 AND 10 * m.n >= 3 * sum(earlier.n)
"""


def chat_spike_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spike's top three words by distinct author count, as a caption for the highlight."""
    return volume.get_top_spike_words(
        read_table(spark, data_dir, "chat_messages"),
        read_table(spark, data_dir, "stop_words"),
    )


CHAT_SPIKE_WORDS_SQL = f"""
    WITH voices AS (
        SELECT channel, {sql.bucket(1)} AS ts, word, count(DISTINCT author) AS n_authors
        FROM {sql.words(sql.MESSAGES)} WHERE author IS NOT NULL GROUP BY 1, 2, 3)
    SELECT channel, ts, (row_number() OVER (PARTITION BY channel, ts ORDER BY n_authors DESC, word))::INTEGER AS place,
           word, n_authors
    FROM voices SEMI JOIN ({CHAT_SPIKES_SQL}) USING (channel, ts) QUALIFY place <= 3
"""
