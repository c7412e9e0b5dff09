"""Word and phrase analytics over stored chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubbub.analytics import automation, wording
from hubbub.operators.messages import preprocess
from hubbub.plans import sql_parts as sql
from hubbub.plans.workspace import read_messages_and_polls, read_words
from hubbub.sources.tables import read_table


def word_counts_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-insensitive word counts per channel.

    The serving tables count 'LOL' and 'lol' separately; ``spellings`` is the number of case variants of a word.
    """
    return wording.count_case_folded_words(read_words(spark, data_dir))


WORD_COUNTS_CASE_FOLDED_SQL = f"""
    SELECT channel, lower(word) AS word, count(*) AS freq, count(DISTINCT word) AS spellings
    FROM {sql.words(sql.MESSAGES)} WHERE channel IS NOT NULL GROUP BY 1, 2
"""


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent bigrams per channel.

    Phrases characterize a community better than single words. Bigrams containing a stop word are excluded.
    """
    messages = preprocess(read_table(spark, data_dir, "chat_messages"))
    return wording.get_top_bigrams(messages, read_table(spark, data_dir, "stop_words"))


TOP_PHRASES_SQL = f"""
    WITH pairs AS (
        SELECT channel, unnest(string_split(content, ' ')) AS one, unnest(string_split(content, ' ')[2:]) AS two
        FROM {sql.preprocessed(sql.MESSAGES)} WHERE channel IS NOT NULL),
    phrases AS (
        SELECT channel, one || ' ' || two AS phrase, count(*) AS freq FROM pairs
        WHERE two IS NOT NULL AND lower(one) NOT IN (FROM stop_words) AND lower(two) NOT IN (FROM stop_words)
        GROUP BY ALL)
    SELECT * FROM {sql.top_k("phrases", "phrase", "freq", 5)}
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing words per hour across all channels.

    Growth is ``n_authors / (previous + 1)``, where ``previous`` is the word's distinct author count in the prior
    hour. A word needs at least three authors in the current hour to qualify.
    """
    return wording.find_trending_words(read_words(spark, data_dir))


TRENDING_WORDS_SQL = f"""
    WITH used AS (
        SELECT {sql.bucket(60)} AS hour_start, lower(word) AS word, count(DISTINCT author) AS n_authors
        FROM {sql.words(sql.MESSAGES)} WHERE ts IS NOT NULL GROUP BY 1, 2),
    grown AS (
        SELECT u.*, coalesce(e.n_authors, 0) AS previous, u.n_authors / (previous + 1) AS growth
        FROM used u LEFT JOIN used e ON e.word = u.word AND e.hour_start = u.hour_start - INTERVAL 1 HOUR
        WHERE u.n_authors >= 3)
    SELECT hour_start,
           (row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, n_authors DESC, word))::INTEGER AS place,
           word, n_authors, previous, growth
    FROM grown QUALIFY place <= 10
"""


def distinctive_channel_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per channel by TF-IDF.

    Ranking by raw frequency gives similar results for every channel. TF-IDF treats each channel as a document.
    """
    return wording.get_top_tfidf_words(read_words(spark, data_dir))


DISTINCTIVE_CHANNEL_WORDS_SQL = f"""
    WITH counts AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_channels FROM {sql.word_counts(sql.MESSAGES)}),
    scored AS (SELECT *, freq * ln((SELECT count(DISTINCT channel) FROM counts) / n_channels) AS score FROM counts)
    SELECT channel, (row_number() OVER (PARTITION BY channel ORDER BY round(score, 6) DESC, word))::INTEGER AS place,
           word, freq, n_channels, score
    FROM scored QUALIFY place <= 5
"""


def copy_paste_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which three or more authors paste the same text in one channel.

    These bursts inflate word counts. Texts must be at least twenty characters long and are matched
    case-insensitively; a gap of more than one minute ends a burst.
    """
    return wording.detect_copy_paste_bursts(
        read_table(spark, data_dir, "chat_messages")
    )


COPY_PASTE_WAVES_SQL = f"""
    WITH copies AS (
        SELECT channel, author, ts, lower(content) AS pasted FROM {sql.preprocessed(sql.MESSAGES)}
        WHERE ts IS NOT NULL AND channel IS NOT NULL AND author IS NOT NULL AND length(lower(content)) >= 20),
    flagged AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY channel, pasted ORDER BY ts) + INTERVAL 60 SECOND AS opens
        FROM copies),
    waves AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY channel, pasted ORDER BY ts) AS wave FROM flagged)
    SELECT channel, pasted, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS msgcount,
           count(DISTINCT author) AS n_authors
    FROM waves GROUP BY channel, pasted, wave HAVING n_authors >= 3
"""


def chat_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and distinct authors per channel and bot command."""
    return automation.count_command_usage(
        preprocess(read_table(spark, data_dir, "chat_messages"))
    )


CHAT_COMMANDS_SQL = rf"""
    SELECT channel, lower(regexp_extract(content, '^\?(\w+)( |$)', 1)) AS command, count(*) AS calls,
           count(DISTINCT author) AS n_authors
    FROM {sql.preprocessed(sql.MESSAGES)} WHERE channel IS NOT NULL AND command <> '' GROUP BY ALL
"""


def shared_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links, distinct authors and distinct channels per day and linked host."""
    return automation.count_links_by_host(read_table(spark, data_dir, "chat_messages"))


SHARED_LINKS_SQL = f"""
    SELECT ts::DATE AS day, lower(typed) AS host, count(*) AS links, count(DISTINCT author) AS n_authors,
           count(DISTINCT channel) AS n_channels
    FROM (SELECT *, unnest({sql.LINK_HOSTS}) AS typed FROM {sql.MESSAGES} WHERE ts IS NOT NULL) GROUP BY ALL
"""


def suggest_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: words used in at least half of a language's channels.

    These words dominate the frequency rankings for languages that the stop word list does not cover.
    """
    return wording.find_stop_word_candidates(
        *read_messages_and_polls(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
    )


SUGGEST_STOP_WORDS_SQL = f"""
    WITH spoken AS (
        SELECT channel, first(lang ORDER BY polls DESC, lang) AS lang
        FROM (SELECT channel, lang, count(DISTINCT polled_at) AS polls FROM {sql.POLLS} WHERE lang <> '' GROUP BY ALL)
        GROUP BY channel),
    terms AS (
        SELECT * FROM (SELECT channel, lower(unnest(string_split(content, ' '))) AS word
                       FROM {sql.preprocessed(sql.MESSAGES)}) JOIN spoken USING (channel)
        WHERE word <> '' QUALIFY count(*) OVER (PARTITION BY channel) >= 200),
    languages AS (SELECT lang, count(DISTINCT channel) AS size FROM terms GROUP BY lang HAVING size >= 5)
    SELECT lang, word, count(DISTINCT channel) AS n_channels, count(*) AS freq, n_channels / size AS share,
           word IN (SELECT word FROM stop_words) AS listed
    FROM terms JOIN languages USING (lang) GROUP BY lang, word, size HAVING 2 * n_channels >= size
"""
