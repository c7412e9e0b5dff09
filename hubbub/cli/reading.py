"""Commands for reading serving tables, computing dashboard panels and running predefined queries."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from hubbub.analytics.dashboard import (
    RECENT_SPAN,
    get_recent_word_counts,
    rank_users,
    get_word_count_series,
    rank_words,
)
from hubbub.cli import options
from hubbub.cli.options import CommandRegistry, option, result_options, store_options
from hubbub.jobs import store_upkeep
from hubbub.plans.catalog import all_plans
from hubbub.sources.store import MSGPERUSER, TABLES, WORDCOUNT, WORDFREQ

commands = CommandRegistry()


@commands.taking(
    option("table", nargs="?", choices=TABLES), store_options, result_options
)
def tables(spark: SparkSession, args: Namespace) -> None:
    """List the serving tables, or show one table's rows sorted by key."""
    store = options.build_store(spark, args)
    if args.table is None:
        options.output_result(store_upkeep.describe_tables(store), args)
    else:
        options.output_result(
            store.read(TABLES[args.table]).orderBy(*TABLES[args.table].key), args
        )


@commands.taking(
    option("panel", choices=["series", "recent", "words", "users"]),
    option(
        "--now",
        type=datetime.fromisoformat,
        help="end of 'recent', as 2025-03-01T12:00Z (default: newest minute)",
    ),
    store_options,
    result_options,
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute a dashboard panel."""
    store = options.build_store(spark, args)
    match args.panel:
        case "series":
            panel = get_word_count_series(store.history(WORDCOUNT))
        case "recent":
            panel = get_recent_word_counts(
                store.latest_history(WORDCOUNT, RECENT_SPAN, args.now), args.now
            )
        case "words":
            panel = rank_words(store.history(WORDFREQ))
        case _:
            panel = rank_users(store.history(MSGPERUSER))
    options.output_result(panel, args)


@commands.taking(
    option(
        "name", choices=sorted(all_plans()), metavar="NAME", help="one of: %(choices)s"
    ),
    option("--data", required=True, help="folder of the tables"),
    result_options,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    options.output_result(all_plans()[args.name](spark, args.data), args)
