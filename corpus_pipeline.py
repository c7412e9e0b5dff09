"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to shared storage and read back, so losing an
executor never requires recomputing more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from hubbub.llm.corpus import read_corpus_table, resolve_tokenizer_path
from hubbub.llm.exact_dedup import drop_exact_duplicates
from hubbub.llm.near_dedup import drop_near_duplicates
from hubbub.llm.packing import pack_documents
from hubbub.llm.queries import BYTE_BPE_FILE, load_training_labels
from hubbub.llm.secret_scan import mask_secrets
from hubbub.llm.toxicity import train_toxicity
from hubbub.scratch import staged, staging


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by models trained on the labels in ``sf_dir``."""
    return train_toxicity(docs, load_training_labels(spark, sf_dir)).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` from the masked text. No documents are dropped."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into sequences, with their token IDs and a CRC32 of those IDs."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's table remains in storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_transform) = STAGES
    with staging(spark, "corpus") as materialize:
        for _, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return staged(final_transform(spark, docs, sf_dir))
