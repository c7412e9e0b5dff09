"""Read corpus tables and assign keys to their rows.

Operators accept any DataFrame with ``doc_id`` and ``text`` and read no other columns, so extra columns never conflict.
IDs may be null or duplicated, so results use a composite ``key`` of ID and text hash, which only duplicate rows share.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
)

from hubbub.scratch import broadcast_if_small, staged
from hubbub.sources.files import Location
from hubbub.sources.tables import table_path

_MIN_BYTES_PER_TASK = 2 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it is too small for the scan to use the available cores."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    num_partitions = Location(spark, path).size() // _MIN_BYTES_PER_TASK
    return (
        df.repartition(num_partitions)
        if 1 < num_partitions <= spark.sparkContext.defaultParallelism
        else df
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Return the document key: a struct of ID and text hash. Spark's comparison of struct fields is null-safe."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and full ``text`` of every row."""
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def join_results_to_docs(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results`` (one per ``key``) to ``docs``, returning one per document row with ``doc_id`` first."""
    return (
        select_keyed_texts(docs)
        .join(results, "key")
        .select("key.doc_id", *results.drop("key").columns)
    )


def exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``rejected``, preserving all columns."""
    rejected_keys = broadcast_if_small(staged(rejected.select("key")))
    return (
        _wrap_rows_with_key(docs)
        .join(rejected_keys, "key", "left_anti")
        .select("row.*")
    )


def select_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``key`` marked ``kept``. A decision's ``repeats`` is the row count for its key."""
    unique_docs = exclude_rejected(
        docs, decisions.filter(~col("kept") | (col("repeats") > 1))
    )
    duplicate_keys = decisions.filter(col("kept") & (col("repeats") > 1))
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = (
        _wrap_rows_with_key(docs)
        .join(duplicate_keys, "key", "left_semi")
        .groupBy("key")
    )
    return unique_docs.union(
        duplicates.agg(min_by("row", col("row").cast("string")).alias("row")).select(
            "row.*"
        )
    )


def expand_decisions(decisions: DataFrame) -> DataFrame:
    """Explode each decision into ``repeats`` rows, with ``doc_id`` first. Only a key's first row can be ``kept``."""
    exploded = decisions.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    exploded = exploded.withColumn("kept", col("kept") & (col("repeat") == 1))
    return exploded.select("key.doc_id", *decisions.drop("key", "repeats").columns)


def _wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), row_key().alias("key"))
