"""Subqueries shared by the SQL statements of several plans. Times are returned as timezone-naive UTC timestamps."""

from __future__ import annotations


def utc(column: str) -> str:
    """Convert a timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def bucket(minutes: int, column: str = "ts") -> str:
    """Return the start of the tumbling window of length ``minutes`` that contains the timestamp."""
    return f"time_bucket(INTERVAL {minutes} MINUTE, {column})"


MESSAGES = f"(SELECT {utc('ts')} AS ts, channel, author, content FROM chat_messages)"

POLLS = f"""(
    SELECT broadcast_id, {utc("polled_at")} AS polled_at, lower(user_name) AS channel, game_id, lang,
           viewer_count, {utc("started_at")} AS started_at
    FROM broadcast_polls)"""

RECORDS = rf"""(
    SELECT record_id, {utc("arrived_at")} AS arrived_at, payload, body IS NOT NULL AS is_object,
           CASE WHEN regexp_full_match(body ->> 'timestamp', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(body ->> 'timestamp', '%Y-%m-%d %H:%M:%S') END AS ts,
           body ->> 'channel' AS channel, body ->> 'author' AS author, body ->> 'content' AS content
    FROM (SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') THEN text END AS body
          FROM (SELECT *, try(decode(payload)) AS text FROM chat_wire)))"""

REJECTED = f"""(
    SELECT *, CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
                   WHEN NOT is_object THEN 'malformed'
                   WHEN ts IS NULL THEN 'bad_timestamp'
                   WHEN channel IS NULL THEN 'no_channel'
                   WHEN author IS NULL THEN 'no_author' END AS reason
    FROM {RECORDS} WHERE reason IS NOT NULL)"""

LINK_HOSTS = r"regexp_extract_all(content, '(?i)(?:^|[\t-\r ])https?://(?:[^\t-\r /?#@]*@)?([^\t-\r /?#@:]+)', 1)"

AUDIENCES = "(SELECT DISTINCT channel, author FROM chat_messages WHERE channel IS NOT NULL AND author IS NOT NULL)"


def preprocessed(messages: str) -> str:
    """Normalize whitespace in message content and add a word count."""
    return rf"""(
    SELECT *, len(string_split(content, ' '))::INTEGER AS word_count
    FROM (SELECT ts, channel, author, trim(regexp_replace(content, '[\t-\r ]+', ' ', 'g'), ' ') AS content
          FROM {messages}))"""


def words(messages: str) -> str:
    """Tokenize messages into one row per word occurrence, excluding stop words."""
    return f"""(
    SELECT * FROM (SELECT ts, channel, author, unnest(string_split(content, ' ')) AS word FROM {preprocessed(messages)})
    WHERE word <> '' AND lower(word) NOT IN (SELECT word FROM stop_words))"""


def minute_counts(messages: str, closed_only: bool = False) -> str:
    """Count words per channel and minute. ``closed_only`` keeps only windows that the watermark would have closed."""
    return f"""(
    SELECT channel, {bucket(1)} AS ts, coalesce(sum(word_count), 0)::BIGINT AS wordcount
    FROM {_filter_window_rows(preprocessed(messages), 1, 1, closed_only)} GROUP BY 1, 2)"""


def word_windows(messages: str, closed_only: bool = False) -> str:
    """Count occurrences per channel, word and five-minute window."""
    return _five_minute_counts(words(messages), "word", "freq", closed_only)


def user_windows(messages: str, closed_only: bool = False) -> str:
    """Count messages per channel, author and five-minute window."""
    return _five_minute_counts(messages, "author", "msgcount", closed_only)


def word_counts(messages: str) -> str:
    """Count occurrences per channel and word, excluding null keys."""
    return f"(SELECT channel, word, count(*) AS freq FROM {words(messages)} WHERE channel IS NOT NULL GROUP BY ALL)"


def user_counts(messages: str) -> str:
    """Count messages per channel and author, excluding null keys."""
    return f"""(
    SELECT channel, author, count(*) AS msgcount FROM {messages}
    WHERE channel IS NOT NULL AND author IS NOT NULL GROUP BY ALL)"""


def peak_counts(windows: str, key_col: str, measure: str) -> str:
    """Select the maximum ``measure`` per channel and ``key_col``, excluding nulls."""
    return f"""(
    SELECT channel, {key_col}, max({measure})::BIGINT AS {measure} FROM {windows}
    WHERE channel IS NOT NULL AND {key_col} IS NOT NULL AND {measure} IS NOT NULL GROUP BY ALL)"""


def top_k(counts: str, key_col: str, measure: str, k: int) -> str:
    """Select the top ``k`` rows per channel by ``measure``, with their rank as ``place``."""
    return f"""(
    SELECT channel, (row_number() OVER (PARTITION BY channel ORDER BY {measure} DESC, {key_col}))::INTEGER AS place,
           {key_col}, {measure}
    FROM {counts} QUALIFY place <= {k})"""


def control_totals(source: str, target: str, measure: str) -> str:
    """Compute the row count and the sum of ``measure`` per channel, labelled with ``target``."""
    return f"""
    SELECT '{target}' AS target, channel, count(*) AS n_rows, coalesce(sum({measure}), 0)::BIGINT AS total
    FROM {source} GROUP BY channel"""


def _five_minute_counts(
    source: str, key_col: str, measure: str, closed_only: bool
) -> str:
    return f"""(
    SELECT channel, {key_col}, count(*) AS {measure}, {bucket(5)} AS window_start,
           {bucket(5)} + INTERVAL 5 MINUTE AS window_end
    FROM {_filter_window_rows(source, 5, 2, closed_only)} GROUP BY ALL)"""


def _filter_window_rows(
    source: str, minutes: int, watermark_delay: int, closed_only: bool
) -> str:
    closed_filter = f"QUALIFY {bucket(minutes)} + INTERVAL {minutes + watermark_delay} MINUTE <= max(ts) OVER ()"
    return f"(SELECT * FROM {source} WHERE ts IS NOT NULL {closed_filter if closed_only else ''})"
