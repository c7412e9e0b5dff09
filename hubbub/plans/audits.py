"""Plans that audit data quality and pipeline settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubbub.analytics import health, sketches
from hubbub.operators.messages import decode
from hubbub.plans import sql_parts as sql
from hubbub.sources.tables import read_table


def speed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes whose counts differ between the serving table and the archive.

    Both are fed by the same stream, so a mismatch indicates a lost write, a restart with empty state or an open
    window.
    """
    return health.find_layer_mismatches(
        read_table(spark, data_dir, "wordcount_store"),
        read_table(spark, data_dir, "minute_archive"),
    )


SPEED_BATCH_RECONCILIATION_SQL = f"""
    SELECT channel, {sql.utc("ts")} AS ts, s.wordcount AS store_count, a.wordcount AS archive_count,
           CASE WHEN a.wordcount IS NULL THEN 'store_only' WHEN s.wordcount IS NULL THEN 'archive_only'
                WHEN s.wordcount > a.wordcount THEN 'store_higher' ELSE 'archive_higher' END AS status
    FROM {sql.peak_counts("wordcount_store", "ts", "wordcount")} s
    FULL JOIN {sql.peak_counts("minute_archive", "ts", "wordcount")} a USING (channel, ts)
    WHERE s.wordcount IS DISTINCT FROM a.wordcount
"""


def late_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages per channel that each of the two watermark settings would drop.

    The watermark delay is one minute for one-minute windows, and two minutes for five-minute windows.
    """
    return health.count_late_messages(decode(read_table(spark, data_dir, "chat_wire")))


def _is_late_sql(minutes: int, lateness: int) -> str:
    window_spec = f"ORDER BY {sql.bucket(minutes, 'arrived_at')} GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"{sql.bucket(minutes)} + INTERVAL {minutes + lateness} MINUTE <= max(ts) OVER ({window_spec})"


LATE_DATA_AUDIT_SQL = f"""
    SELECT channel, count(*) AS n_messages, count(*) FILTER (by_minute) AS late_1m, count(*) FILTER (by_five) AS late_5m
    FROM (SELECT channel, {_is_late_sql(1, 1)} AS by_minute, {_is_late_sql(5, 2)} AS by_five
          FROM {sql.RECORDS} WHERE ts IS NOT NULL)
    GROUP BY channel
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that one- and five-minute windows would drop at watermark delays from zero to one day."""
    return health.count_drops_by_watermark(
        decode(read_table(spark, data_dir, "chat_wire"))
    )


def _late_counts_sql(wait: int) -> str:
    return f"""
    SELECT {wait} AS wait_minutes, count(*) AS n_messages, count(*) FILTER (by_minute) AS late_1m,
           count(*) FILTER (by_five) AS late_5m
    FROM (SELECT {_is_late_sql(1, wait)} AS by_minute, {_is_late_sql(5, wait)} AS by_five FROM dated)"""


LATENESS_TRADEOFF_SQL = f"""
    WITH dated AS MATERIALIZED (SELECT arrived_at, ts FROM {sql.RECORDS} WHERE ts IS NOT NULL)
    {" UNION ALL ".join(map(_late_counts_sql, [0, 1, 2, 5, 10, 30, 60, 360, 1440]))}
"""


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum ingestion lag and three approximate quantiles per five-minute arrival window.

    Lags are in seconds, and negative if the sender's clock is ahead. Use them to choose watermark delays.
    """
    return sketches.compute_lag_quantiles(
        decode(read_table(spark, data_dir, "chat_wire"))
    )


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and blank, overlong and duplicate messages per day.

    Check this report before relying on a day's totals. Messages without a timestamp are reported under a null day.
    """
    return health.compute_quality_metrics(read_table(spark, data_dir, "chat_messages"))


MESSAGE_QUALITY_REPORT_SQL = rf"""
    SELECT ts::DATE AS day, count(*) AS n_rows,
           count(*) FILTER (coalesce(channel, '') = '') AS no_channel,
           count(*) FILTER (coalesce(author, '') = '') AS no_author,
           count(*) FILTER (content IS NULL) AS null_content,
           count(*) FILTER (regexp_full_match(content, '[\t-\r ]*')) AS blank_content,
           count(*) FILTER (length(content) > 500) AS overlong,
           count(*) - count(DISTINCT (ts, channel, author, content)) AS repeats
    FROM {sql.MESSAGES} GROUP BY 1
"""


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in captured chat while a channel was live with a sizeable audience.

    A gap of more than ten minutes that spans at least two polls with fifty or more viewers suggests a capture outage.
    """
    return health.find_chat_gaps(
        read_table(spark, data_dir, "chat_messages"),
        read_table(spark, data_dir, "broadcast_polls"),
    )


CAPTURE_GAPS_SQL = f"""
    WITH gaps AS (
        SELECT channel, lag(ts) OVER (PARTITION BY channel ORDER BY ts) AS gap_start, ts AS gap_end
        FROM {sql.MESSAGES} WHERE ts IS NOT NULL QUALIFY gap_end > gap_start + INTERVAL 10 MINUTE)
    SELECT channel, gap_start, gap_end, count(DISTINCT polled_at) AS live_polls
    FROM gaps JOIN {sql.POLLS} USING (channel)
    WHERE viewer_count >= 50 AND polled_at > gap_start AND polled_at < gap_end
    GROUP BY ALL HAVING live_polls >= 2
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly growth in the number of word and author keys held by the running counts.

    Running counts never evict keys, so use this to size their state.
    """
    return health.compute_counter_growth(
        read_table(spark, data_dir, "chat_messages"),
        read_table(spark, data_dir, "stop_words"),
    )


VOCABULARY_GROWTH_SQL = f"""
    WITH dated AS (
        SELECT {sql.bucket(60)} AS ts, channel, author, content FROM {sql.MESSAGES}
        WHERE ts IS NOT NULL AND channel IS NOT NULL),
    first_words AS (SELECT min(ts) AS ts FROM {sql.words("dated")} GROUP BY channel, word),
    first_authors AS (SELECT min(ts) AS ts FROM dated WHERE author IS NOT NULL GROUP BY channel, author),
    hours AS (
        SELECT ts AS hour_start, (SELECT count(*) FROM first_words f WHERE f.ts = h.ts) AS new_words,
               (SELECT count(*) FROM first_authors f WHERE f.ts = h.ts) AS new_authors
        FROM (SELECT DISTINCT ts FROM dated) h)
    SELECT *, (sum(new_words) OVER (ORDER BY hour_start))::BIGINT AS all_words,
           (sum(new_authors) OVER (ORDER BY hour_start))::BIGINT AS all_authors
    FROM hours
"""
