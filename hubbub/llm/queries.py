"""Queries that run each operator on a full table in a data directory and summarise the result as counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from hubbub.llm.corpus import read_corpus_table, resolve_tokenizer_path
from hubbub.llm.exact_dedup import find_exact_duplicates
from hubbub.llm.license_scan import scan_licenses
from hubbub.llm.main_text import extract_main_text
from hubbub.llm.near_dedup import find_near_duplicates
from hubbub.llm.packing import pack_documents
from hubbub.llm.repeats import remove_repeated_substrings
from hubbub.llm.sentence_pieces import encode_pieces
from hubbub.llm.simhash import fingerprint_documents, with_neighbor_counts
from hubbub.llm.toxicity import THRESHOLD, train_toxicity
from hubbub.scratch import staged

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license phrase matches, their first and last position, and all matched templates."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        _read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_BPE_FILE)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, with a digest of the normalised text."""
    groups = find_exact_duplicates(
        _read_documents(spark, data_dir), describe=lambda text: sha2(text, 256)
    )
    return groups.withColumnRenamed("description", "text_sha256")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and a digest of the decoded text."""
    decoded = encode_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL_FILE),
        decoded=True,
    )
    digest = sha2("text", 256).alias("decoded_sha256")
    return decoded.select(
        "doc_id", size("ids").cast("long").alias("n_ids"), "ids", digest
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by long repeated substrings, with a digest of the remaining bytes."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained without the labels of the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    scores = train_toxicity(docs, load_training_labels(spark, data_dir)).score(docs)
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def fingerprint_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the number of other documents within a small Hamming distance."""
    return with_neighbor_counts(
        staged(fingerprint_documents(_read_documents(spark, data_dir)))
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the 25% held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


EXACT_DUPLICATES_SQL = r"""
WITH plain AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY plain) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(plain) AS text_sha256
FROM plain
WINDOW preferred AS (PARTITION BY plain ORDER BY n_chars DESC, doc_id NULLS LAST)
"""
