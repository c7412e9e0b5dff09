"""Helpers for building small test corpora. All text in this file is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hubbub.sources.tables import table_path
from tests.helpers import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row kept keep_id words word place name value size count data start length ids spans score toxic fingerprint "
    "set_id group shard piece labels a.b"
).split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo wü zé bar din gol hup".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, n_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Straße 😀 İstanbul 中文 é \x00 end"),
    (6, generate_text(120, 6)),
    (6, generate_text(120, 6)),
    (7, generate_text(90, 7)),
    (7, generate_text(90, 8)),
    (None, generate_text(90, 7)),
    (None, None),
    (-(2**63), generate_text(80, 9)),
    (2**63 - 1, generate_text(80, 9).upper()),
    (10, generate_text(40_000, 10)),
]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal column names."""
    docs_df = make_df(spark, rows, "doc_id bigint, text string")
    return docs_df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def read_stored_texts(data_dir: str) -> list[tuple[int, str | None]]:
    table = pq.read_table(table_path(data_dir, "documents"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_documents_table(spark: SparkSession, rows, data_dir) -> str:
    make_documents_df(spark, rows).write.parquet(table_path(str(data_dir), "documents"))
    return str(data_dir)
