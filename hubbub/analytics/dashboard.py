"""Dashboard panel queries. Each takes a serving table's rows, which may include superseded values."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros

from hubbub.functions.clock import shift_timestamp
from hubbub.operators.ranking import with_global_row_number
from hubbub.sources.store import MSGPERUSER, WORDCOUNT, WORDFREQ, ServingTable

RECENT_SPAN = timedelta(minutes=30)


def get_word_count_series(wordcount: DataFrame) -> DataFrame:
    """Return the current word count per channel and minute."""
    return WORDCOUNT.current(wordcount)


def get_recent_word_counts(
    wordcount: DataFrame, now: datetime | None = None, span: timedelta = RECENT_SPAN
) -> DataFrame:
    """Return word counts from ``now - span`` to ``now``, inclusive. ``now`` defaults to the latest minute in the data.

    That minute is collected first, so the scan filters on literals. Pass a store's `latest_history` to skip old days.
    """
    if now is None:
        end = timestamp_micros(
            lit(wordcount.agg(F.max(unix_micros("ts"))).collect()[0][0] or 0)
        )
    else:
        end = lit(now)
    return get_word_count_series(
        wordcount.filter(col("ts").between(shift_timestamp(end, -span), end))
    )


def rank_words(wordfreq: DataFrame) -> DataFrame:
    """Rank all (channel, word) pairs by descending frequency, with the global rank in ``place``."""
    return _rank_by_measure(WORDFREQ, wordfreq)


def rank_users(msgperuser: DataFrame) -> DataFrame:
    """Rank all (channel, author) pairs by descending message count, with the global rank in ``place``."""
    return _rank_by_measure(MSGPERUSER, msgperuser)


def _rank_by_measure(table: ServingTable, history: DataFrame) -> DataFrame:
    return with_global_row_number(
        table.current(history), [desc(table.measure), "channel", table.item]
    )
