"""Plans for broadcast, viewer and category metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubbub.analytics import broadcasts
from hubbub.operators.polls import top_channels_by_viewers
from hubbub.plans import sql_parts as sql
from hubbub.plans.workspace import read_messages_and_polls
from hubbub.sources.tables import read_table


def select_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten channels that a producer would join at startup, for each poll, category and language.

    Channels are ranked by viewer count. Duplicates within a poll count once, with their highest viewer count.
    """
    return top_channels_by_viewers(read_table(spark, data_dir, "broadcast_polls"))


SELECT_CHANNELS_SQL = f"""
    SELECT polled_at, game_id, lang,
           (row_number() OVER (
               PARTITION BY polled_at, game_id, lang ORDER BY viewer_count DESC NULLS LAST, channel))::INTEGER AS place,
           channel, viewer_count
    FROM (SELECT polled_at, game_id, lang, channel, max(viewer_count) AS viewer_count
          FROM {sql.POLLS} WHERE game_id <> '' AND lang <> '' GROUP BY ALL)
    QUALIFY place <= 10
"""


def engagement_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages per viewer for each channel and five-minute window.

    This makes channels of different sizes comparable. The viewer count comes from the latest poll in the fifteen
    minutes before the window ends.
    """
    return broadcasts.compute_engagement(*read_messages_and_polls(spark, data_dir))


ENGAGEMENT_PER_VIEWER_SQL = f"""
    WITH chat AS (
        SELECT channel, {sql.bucket(5)} AS window_start, count(*) AS msgcount, count(DISTINCT author) AS chatters
        FROM {sql.MESSAGES} WHERE ts IS NOT NULL AND channel IS NOT NULL GROUP BY ALL)
    SELECT chat.*, viewer_count AS viewers, CASE WHEN viewer_count > 0 THEN msgcount / viewer_count END AS engagement
    FROM chat LEFT JOIN {sql.POLLS} p
      ON p.channel = chat.channel AND viewer_count IS NOT NULL
     AND polled_at >= window_start - INTERVAL 10 MINUTE AND polled_at < window_start + INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY chat.channel, window_start ORDER BY polled_at DESC, viewer_count DESC) = 1
"""


def broadcast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per broadcast with its start and end times, viewer counts and chat activity.

    A broadcast ends five minutes after its last poll. A message counts towards every broadcast running in its
    channel.
    """
    return broadcasts.summarize_broadcasts_with_chat(
        *read_messages_and_polls(spark, data_dir)
    )


BROADCAST_SUMMARY_SQL = f"""
    WITH runs AS (
        SELECT broadcast_id, min(channel) AS channel, coalesce(min(started_at), min(polled_at)) AS began,
               max(polled_at) + INTERVAL 5 MINUTE AS ended
        FROM {sql.POLLS} GROUP BY broadcast_id),
    audiences AS (
        SELECT broadcast_id, max(viewers) AS peak_viewers, avg(viewers) AS mean_viewers
        FROM (SELECT broadcast_id, max(viewer_count) AS viewers FROM broadcast_polls GROUP BY broadcast_id, polled_at)
        GROUP BY broadcast_id)
    SELECT runs.*, peak_viewers, mean_viewers, count(ts) AS msgcount, count(DISTINCT author) AS chatters
    FROM runs JOIN audiences USING (broadcast_id)
    LEFT JOIN {sql.MESSAGES} m ON m.channel = runs.channel AND ts >= began AND ts < ended
    GROUP BY ALL
"""


def viewer_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broadcast's change in viewer count between polls, and its thirty-minute rolling mean viewer count.

    The change shows sudden spikes and drops, and the mean shows the trend. Missing polls are not filled in.
    """
    return broadcasts.compute_viewer_changes(
        read_table(spark, data_dir, "broadcast_polls")
    )


VIEWER_EVOLUTION_SQL = f"""
    WITH per_poll AS (
        SELECT broadcast_id, polled_at, max(viewer_count) AS viewers
        FROM {sql.POLLS} WHERE viewer_count IS NOT NULL GROUP BY ALL)
    SELECT *, viewers::BIGINT - lag(viewers) OVER (PARTITION BY broadcast_id ORDER BY polled_at) AS gained,
           (SELECT avg(e.viewers) FROM per_poll e
            WHERE e.broadcast_id = p.broadcast_id AND e.polled_at <= p.polled_at
              AND e.polled_at > p.polled_at - INTERVAL 30 MINUTE) AS mean_30m
    FROM per_poll p
"""


def category_language_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chat volume and audience by category and language as of each message, with subtotals.

    A message gets its category and language from its channel's latest poll in the preceding ten minutes, or
    'unknown'. '*' marks a subtotal.
    """
    return broadcasts.build_category_rollup(*read_messages_and_polls(spark, data_dir))


CATEGORY_LANGUAGE_ROLLUP_SQL = f"""
    WITH chat AS (
        SELECT *, row_number() OVER () AS id FROM {sql.MESSAGES} WHERE ts IS NOT NULL AND channel IS NOT NULL),
    listed AS (
        SELECT chat.channel, author, coalesce(nullif(game_id, ''), 'unknown') AS game,
               coalesce(nullif(lang, ''), 'unknown') AS tongue
        FROM chat LEFT JOIN {sql.POLLS} p
          ON p.channel = chat.channel AND polled_at BETWEEN ts - INTERVAL 10 MINUTE AND ts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, game, tongue) = 1)
    SELECT ['both', 'game', 'lang', 'all'][grouping(game, tongue) + 1] AS level,
           coalesce(game, '*') AS game_id, coalesce(tongue, '*') AS lang, count(*) AS msgcount,
           count(DISTINCT author) AS chatters, count(DISTINCT channel) AS n_channels
    FROM listed GROUP BY CUBE (game, tongue) HAVING count(*) > 0
"""


def category_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often broadcasts switch from one category to another, with the mean change in viewers."""
    return broadcasts.count_category_switches(
        read_table(spark, data_dir, "broadcast_polls")
    )


CATEGORY_SWITCHES_SQL = """
    WITH per_poll AS (
        SELECT * FROM broadcast_polls WHERE viewer_count IS NOT NULL AND game_id <> ''
        QUALIFY row_number() OVER (PARTITION BY broadcast_id, polled_at ORDER BY viewer_count DESC, game_id DESC) = 1),
    steps AS (
        SELECT lag(game_id) OVER in_time AS from_game, game_id AS to_game,
               viewer_count::BIGINT - lag(viewer_count) OVER in_time AS gained
        FROM per_poll WINDOW in_time AS (PARTITION BY broadcast_id ORDER BY polled_at))
    SELECT from_game, to_game, count(*) AS switches, avg(gained) AS mean_gained
    FROM steps WHERE from_game <> to_game GROUP BY ALL
"""


def category_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours broadcast, hours watched and peak concurrent viewers per category and day."""
    return broadcasts.compute_watch_time(read_table(spark, data_dir, "broadcast_polls"))


CATEGORY_WATCH_TIME_SQL = f"""
    WITH listed AS (
        SELECT coalesce(nullif(game_id, ''), 'unknown') AS game_id, polled_at, broadcast_id,
               coalesce(max(viewer_count) FILTER (viewer_count > 0), 0) AS viewers
        FROM {sql.POLLS} GROUP BY 1, 2, 3)
    SELECT game_id, polled_at::DATE AS day, count(*) / 12 AS hours_live, sum(viewers) / 12 AS hours_watched,
           max(at_once)::BIGINT AS peak_viewers
    FROM (SELECT *, sum(viewers) OVER (PARTITION BY game_id, polled_at) AS at_once FROM listed) GROUP BY ALL
"""
