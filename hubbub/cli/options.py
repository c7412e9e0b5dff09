"""Shared CLI options and helpers that build objects from the parsed arguments."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hubbub.functions.stop_words import english_stop_words
from hubbub.sources.archive import RAW_MESSAGES, Archive
from hubbub.sources.store import CatalogStore, FolderStore, ServingStore
from hubbub.sources.topic import FolderTopic, KafkaTopic, Topic
from hubbub.streaming.runner import RunOptions

Option = Callable[[ArgumentParser], object]
Command = Callable[[SparkSession, Namespace], None]


class CommandRegistry:
    """Registry of a module's commands. Function names become command names, and docstrings become help text."""

    def __init__(self) -> None:
        self._options: dict[Command, tuple[Option, ...]] = {}

    def taking(self, *options: Option) -> Callable[[Command], Command]:
        """Register the decorated function as a command with the given options."""

        def register(command: Command) -> Command:
            self._options[command] = options
            return command

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each registered command."""
        for command, options in self._options.items():
            parser = subparsers.add_parser(
                command.__name__.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
            )
            parser.set_defaults(run=command)
            for add_option in options:
                add_option(parser)


def option(name: str, **kwargs) -> Option:
    """Define an option whose arguments are forwarded to `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(name, **kwargs)


def seconds(name: str, default: timedelta, description: str) -> Option:
    """Define an option that takes a duration in seconds."""
    help_text = f"{description} (default: {default.total_seconds():g} s)"
    return option(
        name,
        type=lambda text: timedelta(seconds=float(text)),
        default=default,
        help=help_text,
    )


ARCHIVES = option("--archives", required=True, help="folder that holds the archives")
MESSAGES = option(
    "--messages", required=True, help="Parquet table or archive of messages"
)
STOP_WORDS = option(
    "--stop-words", help="Parquet table with a column 'word' (default: English)"
)


def open_messages(spark: SparkSession, args: Namespace) -> Archive:
    """Open the table specified by the `MESSAGES` option."""
    return Archive(spark, args.messages, RAW_MESSAGES)


def load_stop_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the table specified by the `STOP_WORDS` option, falling back to the built-in list."""
    return (
        spark.read.parquet(args.stop_words)
        if args.stop_words
        else english_stop_words(spark)
    )


def store_options(parser: ArgumentParser) -> None:
    """Add the options that configure the serving store."""
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--store", help="folder of the serving store")
    location_group.add_argument(
        "--namespace", help="catalog namespace of the serving store"
    )
    parser.add_argument(
        "--provider",
        default="parquet",
        help="table format in the namespace, such as cassandra",
    )
    add_key_value_option(
        parser,
        "--namespace-property",
        "property of a new namespace, such as its replication",
    )
    add_key_value_option(
        parser, "--column", "a column and its name in the namespace, as author=user"
    )


def build_store(spark: SparkSession, args: Namespace) -> ServingStore:
    """Build the serving store from the `store_options` arguments."""
    if args.store:
        return FolderStore(spark, args.store)
    return CatalogStore(
        spark,
        args.namespace,
        args.provider,
        dict(args.namespace_property),
        dict(args.column),
    )


def topic_options(parser: ArgumentParser) -> None:
    """Add the options that configure the message topic."""
    parser.add_argument(
        "--topic",
        required=True,
        help="folder of records, or the topic's name with --kafka",
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    parser.add_argument(
        "--topic-format",
        choices=["text", "parquet"],
        default="text",
        help="format of a folder",
    )
    add_key_value_option(
        parser, "--topic-option", "option of the reader, such as maxOffsetsPerTrigger"
    )


def build_topic(args: Namespace) -> Topic:
    """Build the topic from the `topic_options` arguments."""
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.topic_option))
    return FolderTopic(args.topic, args.topic_format, dict(args.topic_option))


def stream_options(parser: ArgumentParser) -> None:
    """Add the source and run options for a streaming application."""
    topic_options(parser)
    STOP_WORDS(parser)
    parser.add_argument(
        "--checkpoints", required=True, help="shared folder for progress and state"
    )
    parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="earliest",
        help="where a first run begins",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that share the state; fixed by the first run",
    )
    parser.add_argument(
        "--once", action="store_true", help="take in what is there and end"
    )
    parser.add_argument(
        "--keep-versions",
        type=int,
        help="remove this run's own table versions beyond this many",
    )


def build_run_options(args: Namespace) -> RunOptions:
    """Build `RunOptions` from the `stream_options` arguments."""
    return RunOptions(
        args.checkpoints,
        not args.once,
        args.state_partitions,
        keep_versions=args.keep_versions,
    )


def result_options(parser: ArgumentParser) -> None:
    """Add the options that control result output."""
    parser.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=10, help="rows to print if there is no --out"
    )


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` to Parquet or print it, depending on the `result_options` arguments."""
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def add_key_value_option(parser: ArgumentParser, name: str, description: str) -> None:
    """Add a repeatable KEY=VALUE option."""
    parser.add_argument(
        name,
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=description,
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
