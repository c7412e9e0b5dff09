"""Analytics on chatter activity, shared channel audiences and the mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubbub.analytics import audiences, automation, chatters, mentions, threads
from hubbub.analytics.sketches import ChatterSketches
from hubbub.plans import sql_parts as sql
from hubbub.plans.workspace import Workspace
from hubbub.sources.tables import read_table

_SIGNED_SQL = (
    f"(SELECT * FROM {sql.MESSAGES} WHERE channel IS NOT NULL AND author IS NOT NULL)"
)


def chatter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per author with their activity metrics and home channel.

    The home channel is the one they post in most, and ``home_share`` is the fraction of their messages sent there.
    """
    return chatters.build_author_profiles(read_table(spark, data_dir, "chat_messages"))


CHATTER_PROFILES_SQL = f"""
    WITH homes AS (
        SELECT author, channel AS home_channel, msgcount AS at_home FROM {sql.user_counts(sql.MESSAGES)}
        QUALIFY row_number() OVER (PARTITION BY author ORDER BY msgcount DESC, channel) = 1)
    SELECT author, count(*) AS msgcount, count(DISTINCT channel) AS n_channels, count(DISTINCT ts::DATE) AS active_days,
           min(ts) AS first_ts, max(ts) AS last_ts, home_channel, at_home / count(*) AS home_share
    FROM {_SIGNED_SQL} JOIN homes USING (author) GROUP BY author, home_channel, at_home
"""


def chatter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cohort retention of new chatters per channel.

    A cohort consists of the authors who first posted in the channel on the same day.
    """
    return chatters.compute_cohort_retention(
        read_table(spark, data_dir, "chat_messages")
    )


CHATTER_RETENTION_SQL = f"""
    WITH visits AS (SELECT DISTINCT channel, author, ts::DATE AS day FROM {_SIGNED_SQL} WHERE ts IS NOT NULL),
    arrivals AS (SELECT channel, author, min(day) AS cohort_day FROM visits GROUP BY ALL),
    cohorts AS (SELECT channel, cohort_day, count(*) AS cohort_size FROM arrivals GROUP BY ALL)
    SELECT channel, cohort_day, (day - cohort_day)::INTEGER AS days_later, cohort_size, count(*) AS active,
           count(*) / cohort_size AS retention
    FROM visits JOIN arrivals USING (channel, author) JOIN cohorts USING (channel, cohort_day)
    GROUP BY channel, cohort_day, day, cohort_size
"""


def chatter_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and returning chatters per day, and those who lapsed since the previous day."""
    return chatters.compute_daily_turnover(read_table(spark, data_dir, "chat_messages"))


CHATTER_TURNOVER_SQL = f"""
    WITH visits AS (
        SELECT *, min(day) OVER (PARTITION BY author) AS first_day
        FROM (SELECT DISTINCT author, ts::DATE AS day FROM {sql.MESSAGES} WHERE ts IS NOT NULL AND author IS NOT NULL)),
    days AS (
        SELECT v.day, count(*) AS active, count(*) FILTER (v.day = v.first_day) AS newcomers, count(e.day) AS retained
        FROM visits v LEFT JOIN visits e ON e.author = v.author AND e.day = v.day - 1 GROUP BY v.day)
    SELECT d.*, d.active - d.newcomers - d.retained AS returned, coalesce(e.active, 0) - d.retained AS lapsed
    FROM days d LEFT JOIN days e ON e.day = d.day - 1
"""


def likely_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors active in five or more channels who mostly post duplicate messages or links."""
    return automation.find_likely_bots(read_table(spark, data_dir, "chat_messages"))


LIKELY_BOTS_SQL = f"""
    SELECT author, count(*) AS msgcount, count(DISTINCT channel) AS n_channels,
           (count(*) - count(DISTINCT content)) / count(*) AS repeat_share,
           count(*) FILTER (len({sql.LINK_HOSTS}) > 0) / count(*) AS link_share
    FROM {_SIGNED_SQL} WHERE content IS NOT NULL GROUP BY author
    HAVING msgcount >= 20 AND n_channels >= 5 AND (repeat_share >= 0.5 OR link_share >= 0.5)
"""


def chat_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each channel's messages are among its authors.

    The Gini coefficient is 0 when all authors post equally and approaches 1 when one of many posts nearly everything.
    """
    return chatters.compute_author_concentration(
        read_table(spark, data_dir, "chat_messages")
    )


CHAT_CONCENTRATION_SQL = f"""
    WITH ranked AS (
        SELECT channel, msgcount AS n, row_number() OVER (PARTITION BY channel ORDER BY msgcount DESC) AS place,
               count(*) OVER (PARTITION BY channel) AS chatters
        FROM {sql.user_counts(sql.MESSAGES)})
    SELECT channel, chatters, sum(n)::BIGINT AS msgcount, sum(n) FILTER (place <= 3) / sum(n) AS top3_share,
           sum(n * (chatters + 1 - 2 * place)) / (chatters * sum(n)) AS gini
    FROM ranked GROUP BY channel, chatters
"""


def audience_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chatter transitions between channels.

    A transition is two consecutive messages by one author in different channels, at most thirty minutes apart.
    High counts indicate channels that compete for the same audience.
    """
    return chatters.count_channel_transitions(
        read_table(spark, data_dir, "chat_messages")
    )


AUDIENCE_MIGRATION_SQL = f"""
    SELECT from_channel, channel AS to_channel, count(*) AS moves, count(DISTINCT author) AS n_authors
    FROM (SELECT *, lag(channel) OVER steps AS from_channel, lag(ts) OVER steps AS left_at
          FROM {_SIGNED_SQL} WHERE ts IS NOT NULL WINDOW steps AS (PARTITION BY author ORDER BY ts, channel))
    WHERE from_channel <> channel AND ts <= left_at + INTERVAL 30 MINUTE GROUP BY ALL
"""


def approx_distinct_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct chatters per channel and day, plus rollups, from stored daily sketches.

    Distinct counts are not additive, but sketches can be merged, so rollups do not rescan the messages.
    """
    sketches = ChatterSketches(spark, Workspace(spark, data_dir).path("chatters"))
    sketches.update(read_table(spark, data_dir, "chat_messages"))
    return sketches.estimates()


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel pairs that share five or more chatters, with their similarity.

    Similarity is the Jaccard index of the two channels' author sets. All counts are exact, and bots are
    included.
    """
    return audiences.compute_audience_overlap(
        read_table(spark, data_dir, "chat_messages")
    )


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel pairs whose audiences have a Jaccard similarity of at least 0.2.

    Each channel needs at least twenty authors. The threshold prunes enough candidates to compute exact results.
    """
    return audiences.find_similar_audiences(
        read_table(spark, data_dir, "chat_messages")
    )


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each channel to a community: its connected component in the audience overlap graph.

    An edge requires at least five shared authors and a Jaccard similarity of at least 0.05. Each community is
    named after its lexicographically first channel.
    """
    return audiences.find_channel_communities(
        read_table(spark, data_dir, "chat_messages")
    )


_CHANNEL_PAIRS_SQL = f"""(
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY channel) AS size FROM {sql.AUDIENCES})
    SELECT a.channel AS channel_a, b.channel AS channel_b, a.size AS size_a, b.size AS size_b, count(*) AS shared,
           a.size + b.size - count(*) AS either
    FROM sized a JOIN sized b ON a.author = b.author AND a.channel < b.channel GROUP BY 1, 2, 3, 4)"""

AUDIENCE_OVERLAP_SQL = f"""
    SELECT channel_a, channel_b, shared, shared / either AS similarity FROM {_CHANNEL_PAIRS_SQL} WHERE shared >= 5
"""
APPROX_SIMILAR_AUDIENCES_SQL = f"""
    SELECT channel_a, channel_b, size_a, size_b, shared / either AS similarity FROM {_CHANNEL_PAIRS_SQL}
    WHERE size_a >= 20 AND size_b >= 20 AND 5 * shared >= either
"""
CHANNEL_COMMUNITIES_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([channel_a, channel_b]) AS near, unnest([channel_b, channel_a]) AS far
        FROM {_CHANNEL_PAIRS_SQL} WHERE shared >= 5 AND 20 * shared >= either),
    reaches AS (
        SELECT channel, channel AS reached FROM {sql.AUDIENCES}
        UNION SELECT channel, far FROM reaches JOIN links ON near = reached)
    SELECT channel, min(reached) AS community, count(*) AS n_channels FROM reaches GROUP BY channel
"""


def community_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bipartite core of the channel-chatter graph.

    Channels with fewer than ten chatters and chatters in fewer than three channels are pruned until convergence.
    ``links`` is a node's degree in the remaining graph.
    """
    return audiences.compute_bipartite_core(
        read_table(spark, data_dir, "chat_messages")
    )


def chatter_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by PageRank over the '@name' mention graph.

    A high score comes from being mentioned by central authors, not from message volume.
    """
    return mentions.compute_pagerank(read_table(spark, data_dir, "chat_messages"))


def chatter_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of authors who mostly mention each other.

    Communities can span channels. More than two thirds of each community's mentions are internal.
    """
    return mentions.find_mention_communities(
        read_table(spark, data_dir, "chat_messages")
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's reply threads with their root message, size and depth.

    A message starting with '@name' is a reply to that author's latest message in the preceding ten minutes.
    """
    return threads.build_threads(read_table(spark, data_dir, "chat_messages"))


REPLY_THREADS_SQL = rf"""
    WITH RECURSIVE posts AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id, lower(author) AS person,
               lower(regexp_extract(content, '^[\t-\r ]*@([A-Za-z0-9_]+)', 1)) AS addressee
        FROM (SELECT DISTINCT * FROM {_SIGNED_SQL} WHERE ts IS NOT NULL AND content IS NOT NULL)),
    replies AS MATERIALIZED (
        SELECT r.id, first(p.id ORDER BY p.ts DESC, p.author, p.content) AS parent
        FROM posts r JOIN posts p ON p.channel = r.channel AND p.person = r.addressee
        WHERE r.addressee NOT IN ('', r.person) AND p.ts < r.ts AND p.ts >= r.ts - INTERVAL 10 MINUTE GROUP BY r.id),
    members AS (
        SELECT id, id AS root, 0::BIGINT AS depth FROM posts ANTI JOIN replies USING (id)
        UNION ALL SELECT r.id, root, depth + 1 FROM members m JOIN replies r ON r.parent = m.id)
    SELECT f.channel, f.ts, f.author, f.content, count(*) AS msgcount, count(DISTINCT p.person) AS n_people,
           max(depth) AS depth, max(p.ts) AS last_ts
    FROM members JOIN posts p USING (id) JOIN posts f ON f.id = root GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""
