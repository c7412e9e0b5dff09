"""Chat text analytics: case variants, bigrams, trending words, TF-IDF and copy-paste detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lag,
    length,
    lit,
    log,
    lower,
    when,
    xxhash64,
)

from hubbub.functions import text
from hubbub.functions.clock import (
    HOUR,
    MINUTE,
    shift_timestamp,
    window_index,
    window_start_from_index,
)
from hubbub.operators.counts import word_counts
from hubbub.operators.joins import skew_join
from hubbub.operators.messages import (
    MESSAGE_COLUMNS,
    filter_not_null,
    preprocess,
    remove_stop_words,
)
from hubbub.operators.messages import words as all_words
from hubbub.operators.polls import with_channel
from hubbub.operators.ranking import most_frequent, top_k
from hubbub.scratch import checkpoint, written


def count_case_folded_words(words: DataFrame) -> DataFrame:
    """Count occurrences and distinct case variants (``spellings``) per channel and lowercased word."""
    return (
        word_counts(filter_not_null(words, "channel"))
        .groupBy("channel", lower("word").alias("word"))
        .agg(F.sum("freq").alias("freq"), count("*").alias("spellings"))
    )


def get_top_bigrams(
    preprocessed: DataFrame, stop_words: DataFrame, k: int = 5
) -> DataFrame:
    """Return each channel's most frequent bigrams. Words separated by a stop word do not form a bigram."""
    tokenized = filter_not_null(preprocessed, "channel").select(
        "channel", text.split_on_spaces("content").alias("first")
    )
    with_next_tokens = tokenized.withColumn(
        "second", F.slice("first", 2, array_size("first"))
    )
    bigrams = with_next_tokens.select("channel", inline(arrays_zip("first", "second")))
    bigrams = remove_stop_words(bigrams, stop_words, ["first", "second"])
    grouped_bigrams = bigrams.groupBy(
        "channel", concat_ws(" ", "first", "second").alias("phrase")
    )
    return most_frequent(
        grouped_bigrams.agg(count("*").alias("freq")), "phrase", "freq", k
    )


def find_trending_words(
    words: DataFrame, k: int = 10, min_authors: int = 3
) -> DataFrame:
    """Return each hour's top words by hour-over-hour growth in distinct authors, across all channels.

    Counting authors rather than occurrences prevents one user from creating a trend by repeating a word.
    """
    hourly_author_counts = (
        filter_not_null(words, "ts", "author")
        .groupBy(lower("word").alias("word"), window_index("ts", HOUR).alias("hour"))
        .agg(count_distinct("author").alias("n_authors"))
    )
    previous_hour_window = (
        Window.partitionBy("word").orderBy("hour").rangeBetween(-1, -1)
    )
    with_growth = (
        hourly_author_counts.withColumn(
            "previous", coalesce(F.max("n_authors").over(previous_hour_window), lit(0))
        )
        .filter(col("n_authors") >= min_authors)
        .withColumn("growth", col("n_authors") / (col("previous") + 1))
    )
    return top_k(
        with_growth, ["hour"], [desc("growth"), desc("n_authors"), "word"], k
    ).select(
        window_start_from_index(col("hour"), HOUR).alias("hour_start"),
        "place",
        "word",
        "n_authors",
        "previous",
        "growth",
    )


def get_top_tfidf_words(words: DataFrame, k: int = 5) -> DataFrame:
    """Return each channel's top words by TF-IDF ``score``, treating each channel as one document."""
    term_freqs = checkpoint(word_counts(filter_not_null(words, "channel")))
    doc_freqs = term_freqs.groupBy("word").agg(count("*").alias("n_channels"))
    total_channels = term_freqs.select(count_distinct("channel")).scalar()
    scored = skew_join(term_freqs, doc_freqs, ["word"]).withColumn(
        "score", col("freq") * log(total_channels / col("n_channels"))
    )
    top_words = top_k(scored, ["channel"], [F.round("score", 6).desc(), "word"], k)
    return top_words.select("channel", "place", "word", "freq", "n_channels", "score")


def detect_copy_paste_bursts(
    messages: DataFrame,
    gap: timedelta = MINUTE,
    min_length: int = 20,
    min_authors: int = 3,
) -> DataFrame:
    """Find bursts of the same text from several authors in a channel, with messages at most ``gap`` apart.

    Duplicates in a time slot of width ``gap`` always belong to the same burst, so sessionization needs only one row
    per text and slot, regardless of the number of duplicates. Authors are counted only for bursts with enough messages.
    """
    text_keys = ["channel", "pasted"]
    normalized = (
        filter_not_null(messages, *MESSAGE_COLUMNS)
        .withColumn("pasted", lower(text.normalize_whitespace("content")))
        .drop("content")
    )
    candidates = _filter_duplicate_candidates(
        normalized, text_keys, min_authors, length("pasted") >= min_length
    )
    candidates = checkpoint(candidates).withColumn("slot", window_index("ts", gap))
    slot_stats = candidates.groupBy(*text_keys, "slot").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("n"),
    )
    text_window = Window.partitionBy(*text_keys).orderBy("slot")
    continues_burst = col("first_ts") <= shift_timestamp(
        lag("last_ts").over(text_window), gap
    )
    large_bursts = (
        slot_stats.withColumn(
            "opens", when(continues_burst, None).otherwise(col("slot"))
        )
        .withColumn("wave", F.max("opens").over(text_window))
        .withColumn("n", F.sum("n").over(Window.partitionBy(*text_keys, "wave")))
        .filter(col("n") >= min_authors)
        .select(*text_keys, "slot", "wave")
    )
    return (
        skew_join(candidates, large_bursts, [*text_keys, "slot"])
        .groupBy(*text_keys, "wave")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("msgcount"),
            count_distinct("author").alias("n_authors"),
        )
        .filter(col("n_authors") >= min_authors)
        .drop("wave")
    )


def _filter_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], min_count: int, is_eligible: Column
) -> DataFrame:
    """Return eligible rows whose ``keys`` occur at least ``min_count`` times. Hash collisions may add false positives.

    Most messages are unique. Counting hashes filters them out without grouping by the full text.
    """
    hashed = df.withColumn("_hash", explode(when(is_eligible, array(xxhash64(*keys)))))
    frequent_hashes = hashed.groupBy("_hash").count().filter(col("count") >= min_count)
    return skew_join(hashed, frequent_hashes, ["_hash"], "left_semi").drop("_hash")


def find_stop_word_candidates(
    messages: DataFrame,
    polls: DataFrame,
    stop_words: DataFrame,
    min_terms: int = 200,
    min_channels: int = 5,
) -> DataFrame:
    """Find lowercased words used in at least half of a language's channels. ``listed`` flags existing stop words.

    Each channel is assigned its most frequent language in the polls, and is included only if it has at least
    ``min_terms`` words. A language needs at least ``min_channels`` such channels.
    """
    polled_languages = (
        with_channel(polls)
        .filter(col("lang") != "")
        .select("channel", "lang", "polled_at")
        .distinct()
    )
    channel_languages = top_k(
        polled_languages.groupBy("channel", "lang").count(),
        ["channel"],
        [desc("count"), "lang"],
        1,
    )
    term_freqs = written(
        word_counts(
            all_words(preprocess(messages), None).withColumn("word", lower("word"))
        )
    )
    active_channels = (
        term_freqs.groupBy("channel")
        .agg(F.sum("freq").alias("terms"))
        .filter(col("terms") >= min_terms)
    )
    eligible_channels = written(
        channel_languages.join(active_channels, "channel").select("channel", "lang")
    )
    eligible_languages = (
        eligible_channels.groupBy("lang").count().filter(col("count") >= min_channels)
    )
    grouped_words = skew_join(term_freqs, eligible_channels, ["channel"]).groupBy(
        "lang", "word"
    )
    doc_freqs = skew_join(
        grouped_words.agg(count("*").alias("n_channels"), F.sum("freq").alias("freq")),
        eligible_languages,
        ["lang"],
    )
    common_words = doc_freqs.filter(2 * col("n_channels") >= col("count"))
    candidates = common_words.withColumn(
        "share", col("n_channels") / col("count")
    ).drop("count")
    known_stop_words = stop_words.select("word", lit(True).alias("listed")).distinct()
    return skew_join(candidates, known_stop_words, ["word"], "left").fillna(
        False, "listed"
    )
