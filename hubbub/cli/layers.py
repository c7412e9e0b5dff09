"""Commands for the producer, the speed layer and the batch layer."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from hubbub.cli import options
from hubbub.cli.options import (
    ARCHIVES,
    MESSAGES,
    CommandRegistry,
    option,
    store_options,
    stream_options,
    topic_options,
)
from hubbub.jobs import batch_layer, producer
from hubbub.sources.archive import open_archives
from hubbub.sources.tables import MESSAGE_SCHEMA, POLL_SCHEMA
from hubbub.streaming.replay import replay_arrivals
from hubbub.streaming.runner import RunOptions
from hubbub.streaming.speed_layer import OUTPUTS, SpeedLayer

commands = CommandRegistry()

_OUTPUTS = option(
    "--outputs",
    nargs="+",
    choices=OUTPUTS,
    default=OUTPUTS,
    help="outputs to run (default: all)",
)
_LAYER = (
    stream_options,
    store_options,
    ARCHIVES,
    option(
        "--read-once",
        action="store_true",
        help="parse each record once, for all outputs; fixed by the first run",
    ),
    option(
        "--take-over",
        action="store_true",
        help="continue the counters of serving tables that have rows",
    ),
    options.seconds(
        "--minute-lateness",
        SpeedLayer.minute_lateness,
        "how long a minute waits for late messages",
    ),
    options.seconds(
        "--window-lateness",
        SpeedLayer.window_lateness,
        "how long five minutes wait for late messages",
    ),
    options.seconds(
        "--minute-refresh",
        SpeedLayer.minute_refresh,
        "time between batches of the per-minute outputs",
    ),
    options.seconds(
        "--refresh", SpeedLayer.refresh, "time between batches of the other outputs"
    ),
)


@commands.taking(
    store_options,
    option("--reset", action="store_true", help="drop the earlier tables first"),
)
def setup(spark: SparkSession, args: Namespace) -> None:
    """Create any missing serving tables."""
    options.build_store(spark, args).create(reset=args.reset)


@commands.taking(
    MESSAGES,
    topic_options,
    option("--polls", required=True, help="Parquet table of broadcast polls"),
    option(
        "--category",
        default=producer.ChannelSelection.category,
        help="'' for any (default: %(default)s)",
    ),
    option(
        "--language",
        default=producer.ChannelSelection.language,
        help="'' for any (default: %(default)s)",
    ),
    option("--channels", type=int, default=producer.ChannelSelection.channels),
    option(
        "--checkpoints",
        help="follow --messages as a growing folder, and keep the progress here",
    ),
    option(
        "--once",
        action="store_true",
        help="with --checkpoints: publish what is there and end",
    ),
)
def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish captured messages from the most-watched channels, optionally filtered by category and language."""
    polls = spark.read.schema(POLL_SCHEMA).parquet(args.polls)
    topic = options.build_topic(args)
    selection = producer.ChannelSelection(
        args.category or None, args.language or None, args.channels
    )
    if args.checkpoints:
        message_stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(args.messages)
        producer.publish_top_channels_stream(
            message_stream,
            polls,
            topic,
            RunOptions(args.checkpoints, live=not args.once),
            selection,
        )
    else:
        producer.publish_top_channels(
            options.open_messages(spark, args).read(), polls, topic, selection
        )


@commands.taking(MESSAGES, topic_options)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish all stored messages."""
    producer.republish(
        options.open_messages(spark, args).read(), options.build_topic(args)
    )


@commands.taking(*_LAYER, _OUTPUTS)
def speed(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the serving tables and the archives."""
    _build_speed_layer(spark, args).run(
        spark, options.build_run_options(args), args.outputs
    )


@commands.taking(
    ARCHIVES,
    store_options,
    option("--top-users", type=int, default=batch_layer.TOP_USERS),
    option("--top-words", type=int, default=batch_layer.TOP_WORDS),
)
def batch(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the archives into the batch serving tables."""
    archives = open_archives(spark, args.archives)
    batch_layer.run_batch_layer(
        archives, options.build_store(spark, args), args.top_users, args.top_words
    )


@commands.taking(*_LAYER)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic's closed windows, then run the batch layer."""
    batch_layer.run_both_layers(
        spark,
        _build_speed_layer(spark, args),
        replace(options.build_run_options(args), live=False),
    )


@commands.taking(*_LAYER, _OUTPUTS)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the topic through the speed layer in hourly batches by arrival time, dropping late records."""
    layer = _build_speed_layer(spark, args)
    replay_arrivals(
        layer.topic.read(spark), layer, options.build_run_options(args), args.outputs
    )


def _build_speed_layer(spark: SparkSession, args: Namespace) -> SpeedLayer:
    return SpeedLayer(
        topic=options.build_topic(args),
        store=options.build_store(spark, args),
        archives=open_archives(spark, args.archives),
        stop_words=options.load_stop_words(spark, args),
        start=args.start,
        read_once=args.read_once,
        take_over=args.take_over,
        minute_lateness=args.minute_lateness,
        window_lateness=args.window_lateness,
        minute_refresh=args.minute_refresh,
        refresh=args.refresh,
    )
