"""Maintenance commands that backfill, update and compact archives and tables. None of them deletes files."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from hubbub.analytics.sketches import ChatterSketches
from hubbub.cli import options
from hubbub.cli.options import (
    ARCHIVES,
    MESSAGES,
    STOP_WORDS,
    CommandRegistry,
    option,
    result_options,
    topic_options,
)
from hubbub.jobs import backfill as backfilling
from hubbub.jobs import store_upkeep
from hubbub.jobs.counters import open_minute_counters, open_word_counters
from hubbub.jobs.daily_top_words import DailyTopWords
from hubbub.jobs.erasure import erase_authors
from hubbub.jobs.quarantine import ValidationResult
from hubbub.jobs.retention import RetentionManager
from hubbub.operators import counts
from hubbub.operators.messages import decode, preprocess, words
from hubbub.sources.archive import LAYOUTS, open_archives
from hubbub.sources.store import FolderStore
from hubbub.sources.versioned import stale_folders

commands = CommandRegistry()

_DAYS = option(
    "--days",
    nargs="+",
    type=date.fromisoformat,
    help="UTC days (default: all with messages)",
)
_STORE = option("--store", required=True, help="folder of the serving store")
_TABLE = option("--table", required=True, help="folder of the table that the job keeps")


@commands.taking(topic_options, _TABLE, result_options)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the topic into valid messages and quarantined records, and show the quarantined records."""
    validation = ValidationResult(spark, args.table)
    validation.run(options.build_topic(args).read(spark))
    options.output_result(validation.quarantined(), args)


@commands.taking(MESSAGES, ARCHIVES, STOP_WORDS, _DAYS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild daily partitions of the window archives from stored messages."""
    messages = options.open_messages(spark, args).read(args.days)
    backfilling.backfill(
        messages,
        options.load_stop_words(spark, args),
        open_archives(spark, args.archives),
        args.days,
    )


@commands.taking(
    option("archive", choices=[layout.name for layout in LAYOUTS]),
    option("--source", required=True, help="Parquet table to bring in"),
    ARCHIVES,
    lambda parser: options.add_key_value_option(
        parser, "--rename", "a column of the source and its name here, as count=freq"
    ),
)
def import_archive(spark: SparkSession, args: Namespace) -> None:
    """Import an external table into an archive, overwriting the daily partitions it covers."""
    source_df = spark.read.parquet(args.source).withColumnsRenamed(dict(args.rename))
    open_archives(spark, args.archives)[args.archive].take_over(source_df)


@commands.taking(
    option("counters", choices=["minutes", "words"]),
    option(
        "--delivery",
        required=True,
        help="a name for these records; a name seen before is skipped",
    ),
    topic_options,
    STOP_WORDS,
    _TABLE,
    result_options,
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge records, regardless of lateness, into a words-per-minute or word-frequency table, and show it."""
    messages = preprocess(decode(options.build_topic(args).read(spark)))
    if args.counters == "minutes":
        table = open_minute_counters(spark, args.table)
        increments = counts.words_per_minute(messages)
    else:
        occurrences = words(messages, options.load_stop_words(spark, args))
        table = open_word_counters(spark, args.table)
        increments = counts.word_counts(occurrences)
    table.add(increments, args.delivery)
    options.output_result(table.read(), args)


@commands.taking(
    ARCHIVES,
    option("--out", required=True, help="folder of the results and the progress"),
    option(
        "--through",
        required=True,
        type=date.fromisoformat,
        help="the last complete UTC day",
    ),
)
def daily_top_words(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each channel's top words from unprocessed archive days, and print those days."""
    for day in DailyTopWords(spark, args.out).run(
        open_archives(spark, args.archives)["word_windows"], args.through
    ):
        print(day)


@commands.taking(MESSAGES, _DAYS, _TABLE, result_options)
def count_chatters(spark: SparkSession, args: Namespace) -> None:
    """Save chatter sketches for the given days, and estimate distinct chatters across all saved days."""
    sketches = ChatterSketches(spark, args.table)
    sketches.update(options.open_messages(spark, args).read(args.days))
    options.output_result(sketches.estimates(), args)


@commands.taking(ARCHIVES, _DAYS)
def compact_archives(spark: SparkSession, args: Namespace) -> None:
    """Compact the archives into a few files per day, and print the stale paths."""
    for archive in open_archives(spark, args.archives).values():
        archive.compact(args.days)
        for path in archive.stale_paths():
            print(path)


@commands.taking(
    ARCHIVES,
    STOP_WORDS,
    option("--summaries", required=True, help="folder of the daily summaries"),
    option(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first UTC day whose messages stay",
    ),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Replace expired archived messages with daily summaries, and print the stale paths."""
    archive = open_archives(spark, args.archives)["messages"]
    RetentionManager(
        archive, args.summaries, options.load_stop_words(spark, args)
    ).expire(args.before)
    for path in archive.stale_paths():
        print(path)


@commands.taking(
    ARCHIVES,
    _STORE,
    option("--requests", required=True, help="Parquet table with a column 'author'"),
)
def erase(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the archives and a folder store without the given authors, and print the paths that must be deleted."""
    requests = spark.read.parquet(args.requests)
    for path in erase_authors(
        requests, open_archives(spark, args.archives), FolderStore(spark, args.store)
    ):
        print(path)


@commands.taking(_STORE)
def compact_store(spark: SparkSession, args: Namespace) -> None:
    """Drop superseded values from a folder store, and print the stale directories."""
    store = FolderStore(spark, args.store)
    store_upkeep.compact_history(store)
    for path in store.stale_folders():
        print(path)


@commands.taking(_TABLE)
def stale(spark: SparkSession, args: Namespace) -> None:
    """Print the directories of old table versions that are no longer needed."""
    for path in stale_folders(spark, args.table):
        print(path)
