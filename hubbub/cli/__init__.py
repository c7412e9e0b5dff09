"""Command-line interface with one subcommand per job. Cluster settings come from ``spark-submit`` or Spark's defaults."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hubbub.cli import layers, reading, upkeep, watching
from hubbub.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="hubbub", description="Live-chat analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (layers, watching, upkeep, reading):
        module.commands.add_to(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hubbub").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"hubbub {args.command}"), args
    )
