"""Serving store maintenance and dashboard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hubbub.analytics import dashboard
from hubbub.jobs import store_upkeep
from hubbub.operators.counts import control_totals
from hubbub.operators.joins import union_by_name
from hubbub.operators.ranking import top_k
from hubbub.plans import sql_parts as sql
from hubbub.plans.workspace import Workspace
from hubbub.sources.store import (
    MSGPERUSER,
    SPEED_TABLES,
    WORDCOUNT,
    WORDFREQ,
    ServingTable,
)
from hubbub.sources.tables import read_table

HEAD_ROWS = 10


def _read_serving_tables(
    spark: SparkSession, data_dir: str
) -> dict[ServingTable, DataFrame]:
    return {
        table: read_table(spark, data_dir, f"{table.name}_store")
        for table in SPEED_TABLES
    }


def dashboard_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per channel and minute for the time series panel.

    The store retains every historical value of a counter; the maximum is the current value.
    """
    return dashboard.get_word_count_series(
        read_table(spark, data_dir, "wordcount_store")
    )


DASHBOARD_WORD_COUNT_SQL = f"""
    SELECT channel, {sql.utc("ts")} AS ts, max(wordcount)::BIGINT AS wordcount FROM wordcount_store GROUP BY 1, 2
"""


def dashboard_recent_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count time series for the thirty minutes up to the latest stored minute."""
    return dashboard.get_recent_word_counts(
        read_table(spark, data_dir, "wordcount_store")
    )


DASHBOARD_RECENT_WORD_COUNT_SQL = f"""
    SELECT * FROM ({DASHBOARD_WORD_COUNT_SQL}) QUALIFY ts >= max(ts) OVER () - INTERVAL 30 MINUTE
"""


def dashboard_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (channel, word) pairs by descending frequency for the word panel."""
    return dashboard.rank_words(read_table(spark, data_dir, "wordfreq_store"))


DASHBOARD_WORD_FREQUENCIES_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY freq DESC, channel, word) AS place
    FROM {sql.peak_counts("wordfreq_store", "word", "freq")}
"""


def dashboard_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (channel, author) pairs by descending message count for the user panel."""
    return dashboard.rank_users(read_table(spark, data_dir, "msgperuser_store"))


DASHBOARD_TOP_USERS_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY msgcount DESC, channel, author) AS place
    FROM {sql.peak_counts("msgperuser_store", "author", "msgcount")}
"""


def store_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each of the word and user tables, in key order.

    This previews the stored data, including superseded values.
    """
    snapshots = _read_serving_tables(spark, data_dir)
    heads = [
        table.head(snapshots[table], HEAD_ROWS)
        .toDF("channel", "item", "amount")
        .withColumn("target", lit(table.name))
        for table in (WORDFREQ, MSGPERUSER)
    ]
    ranked = top_k(
        union_by_name(heads), ["target"], ["channel", "item", "amount"], HEAD_ROWS
    )
    return ranked.select("target", "place", "channel", "item", "amount")


STORE_HEAD_SQL = """
    SELECT target, (row_number() OVER (PARTITION BY target ORDER BY channel, item, amount))::INTEGER AS place,
           channel, item, amount
    FROM (SELECT 'wordfreq' AS target, channel, word AS item, freq::BIGINT AS amount FROM wordfreq_store
          UNION ALL SELECT 'msgperuser', channel, author, msgcount FROM msgperuser_store)
    QUALIFY place <= 10
"""


def serving_schema_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the store, restore the three table snapshots and describe all six serving tables.

    Use this to initialize a new store or recover a corrupted one. The batch tables stay empty until the batch
    layer runs.
    """
    store = Workspace(spark, data_dir).store()
    store_upkeep.restore_tables(
        store, _read_serving_tables(spark, data_dir), reset=True
    )
    return store_upkeep.describe_tables(store)


SERVING_SCHEMA_SETUP_SQL = """
    SELECT 'wordcount' AS table_name, 'channel,ts,wordcount' AS column_names, count(DISTINCT t) AS n_rows
    FROM wordcount_store t
    UNION ALL SELECT 'wordfreq', 'channel,word,freq', count(DISTINCT t) FROM wordfreq_store t
    UNION ALL SELECT 'msgperuser', 'channel,author,msgcount', count(DISTINCT t) FROM msgperuser_store t
    UNION ALL SELECT 'wordcount_batch', 'channel,ts,wordcount', 0
    UNION ALL SELECT 'wordfreq_batch', 'channel,word,freq', 0
    UNION ALL SELECT 'msgperuser_batch', 'channel,author,msgcount', 0
"""


def store_set_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-minute table from the archive twice and flag the added rows.

    This recovers lost writes. The table has set semantics, so appending the whole archive is idempotent.
    """
    snapshot = read_table(spark, data_dir, "wordcount_store")
    archived = read_table(spark, data_dir, "minute_archive")
    store = Workspace(spark, data_dir).store()
    store.create()
    for df in (snapshot, archived, archived):
        store.append(WORDCOUNT, df)
    existing_rows = snapshot.distinct().withColumn("added", lit(False))
    return (
        store.read(WORDCOUNT)
        .join(existing_rows, WORDCOUNT.key, "left")
        .fillna(True, "added")
    )


STORE_SET_APPEND_SQL = f"""
    SELECT channel, {sql.utc("ts")} AS ts, wordcount, bool_and(added) AS added
    FROM (SELECT channel, ts, wordcount::BIGINT AS wordcount, false AS added FROM wordcount_store
          UNION ALL SELECT channel, ts, wordcount, true FROM minute_archive)
    WHERE channel IS NOT NULL AND wordcount IS NOT NULL GROUP BY 1, 2, 3
"""


def store_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the three table snapshots by dropping superseded values, and compare row counts per channel.

    The tables grow with every update, but dashboards read only the maximum value of each counter.
    """
    snapshots = _read_serving_tables(spark, data_dir)
    store = Workspace(spark, data_dir).store()
    store_upkeep.compact_history(store, snapshots)
    totals_before = control_totals(
        {table.name: snapshots[table].drop(table.item) for table in snapshots}
    )
    totals_after = control_totals(
        {table.name: store.read(table).drop(table.item) for table in snapshots}
    )
    return totals_before.select(
        "target", "channel", col("n_rows").alias("rows_before")
    ).join(
        totals_after.withColumnRenamed("n_rows", "rows_after"), ["target", "channel"]
    )


STORE_HISTORY_COMPACTION_SQL = """
    SELECT target, channel, sum(n)::BIGINT AS rows_before, count(*) AS rows_after, sum(kept)::BIGINT AS total
    FROM (SELECT 'wordcount' AS target, channel, count(*) AS n, max(wordcount) AS kept
          FROM wordcount_store GROUP BY channel, ts
          UNION ALL SELECT 'wordfreq', channel, count(*), max(freq) FROM wordfreq_store GROUP BY channel, word
          UNION ALL SELECT 'msgperuser', channel, count(*), max(msgcount)
          FROM msgperuser_store GROUP BY channel, author)
    GROUP BY ALL
"""
