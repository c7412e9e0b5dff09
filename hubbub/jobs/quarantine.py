"""Split exported topic records into valid messages and quarantined records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hubbub.operators.messages import MESSAGE_COLUMNS, validate
from hubbub.sources.tables import MESSAGE_SCHEMA
from hubbub.sources.versioned import Partitioning, VersionedTable


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating one export: accepted messages, and rejected records with their rejection reasons.

    Both are partitions of one table, written in a single pass and committed together, so every record is
    decoded once and appears in exactly one partition.
    """

    spark: SparkSession
    path: str

    def run(self, records: DataFrame) -> None:
        """Validate ``records`` and overwrite any previous result."""
        is_rejected = col("reason").isNotNull()
        validated = validate(records).select(
            "record_id",
            *[
                when(~is_rejected, col(column)).alias(column)
                for column in MESSAGE_COLUMNS
            ],
            "reason",
            when(is_rejected, col("payload")).alias("payload"),
        )
        self._table().snapshot().replace(validated)

    def accepted(self) -> DataFrame:
        """Return the parsed messages that have a timestamp, a channel and an author."""
        return (
            self._table()
            .snapshot()
            .read(["accepted"])
            .select("record_id", *MESSAGE_COLUMNS)
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected records with their rejection reason and raw payload."""
        return (
            self._table()
            .snapshot()
            .read(["quarantine"])
            .select("record_id", "reason", "payload")
        )

    def _table(self) -> VersionedTable:
        outcome = when(col("reason").isNull(), "accepted").otherwise("quarantine")
        schema = f"record_id bigint, {MESSAGE_SCHEMA}, reason string, payload binary"
        return VersionedTable(
            self.spark,
            self.path,
            schema,
            Partitioning("outcome", outcome, gather=False),
        )
