"""Commands for running streaming applications other than the speed layer and viewing their results."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from hubbub.cli import options
from hubbub.cli.options import CommandRegistry, option, result_options, stream_options
from hubbub.operators.messages import decode, preprocess, words
from hubbub.sources.archive import Archive
from hubbub.sources.tables import POLL_SCHEMA
from hubbub.streaming import filters
from hubbub.streaming.activity import SlidingActivity
from hubbub.streaming.engagement import ENGAGEMENT, archive_engagement
from hubbub.streaming.floods import FloodAlerts
from hubbub.streaming.sessions import SESSIONS, archive_sessions
from hubbub.streaming.top_words import HeavyHitters, Leaderboard

commands = CommandRegistry()

# Sink factory for each application, called with a Spark session and a directory.
_RESULTS = {
    "leaderboard": Leaderboard,
    "heavy-words": HeavyHitters,
    "activity": SlidingActivity,
    "floods": FloodAlerts,
    "sessions": partial(Archive, layout=SESSIONS),
    "dedup": partial(Archive, layout=filters.DISTINCT_MESSAGES),
    "allowlist": partial(Archive, layout=filters.WATCHED_MESSAGES),
    "dead-letters": partial(Archive, layout=filters.DEAD_LETTERS),
    "engagement": partial(Archive, layout=ENGAGEMENT),
}
_APPLICATION = option("application", choices=_RESULTS)


@commands.taking(
    _APPLICATION,
    stream_options,
    option("--out", required=True, help="folder of the application's tables"),
    option("--watched", help="for allowlist: Parquet table with a column 'user_name'"),
    option(
        "--polls",
        help="for engagement: folder to which Parquet files of polls are added",
    ),
    options.seconds(
        "--lateness",
        SlidingActivity.lateness,
        "for activity: how long windows wait for late messages",
    ),
)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming application on the topic, separately from the speed layer."""
    sink = _RESULTS[args.application](spark, args.out)
    run_options = options.build_run_options(args)
    records = options.build_topic(args).stream(spark, args.start, args.checkpoints)
    messages = preprocess(decode(records))
    match args.application:
        case "leaderboard" | "heavy-words":
            sink.run(words(messages, options.load_stop_words(spark, args)), run_options)
        case "activity":
            replace(sink, lateness=args.lateness).run(messages, run_options)
        case "floods":
            sink.run(messages, run_options)
        case "sessions":
            archive_sessions(messages, sink, run_options)
        case "dedup":
            filters.archive_distinct_messages(records, sink, run_options)
        case "allowlist":
            filters.archive_watched(
                records,
                spark.read.parquet(_require_arg(args, "watched")),
                sink,
                run_options,
            )
        case "dead-letters":
            filters.archive_dead_letters(records, sink, run_options)
        case "engagement":
            polls = spark.readStream.schema(POLL_SCHEMA).parquet(
                _require_arg(args, "polls")
            )
            archive_engagement(messages, polls, sink, run_options)


@commands.taking(
    _APPLICATION,
    option("--folder", required=True, help="the --out of 'watch'"),
    result_options,
)
def findings(spark: SparkSession, args: Namespace) -> None:
    """Show a streaming application's current results."""
    options.output_result(_RESULTS[args.application](spark, args.folder).read(), args)


def _require_arg(args: Namespace, name: str) -> str:
    if not getattr(args, name):
        raise SystemExit(f"hubbub watch {args.application} needs --{name}")
    return getattr(args, name)
