"""Topic modelling for chat, with daily topic distributions per channel.

Fits latent Dirichlet allocation (LDA) by expectation maximisation, treating each channel-day as a document.
Each iteration scans every term of every document. Terms are hashed into a fixed number of buckets (``slot``), which
bounds both the shared model and the largest document row regardless of vocabulary size. Between iterations the
model is persisted to shared storage, where tasks read it directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from hubbub.functions.clock import utc_day
from hubbub.functions.text import term
from hubbub.operators.messages import filter_not_null
from hubbub.operators.ranking import top_k
from hubbub.scratch import LoopState, written

NO_TOPIC = -1
NUM_HASH_BUCKETS = 2**19

_DOCUMENT_KEYS = ["channel", "day"]
# A document mixes a language's common words with subject-specific ones. A sparser prior pushes each document
# towards a single topic, so the topics end up capturing only the language.
_DOC_TOPIC_PRIOR = 0.5
_TOPIC_TERM_PRIOR = 0.01
_DOC_TOPIC_ITERATIONS = 12
_ENTRIES_PER_BATCH = 8_192
_TOP_WORDS = 10

# Loads the weight matrix: one row per active hash bucket, in sorted order, and one column per topic.
WeightsLoader = Callable[[], np.ndarray]


def compute_topic_distributions(
    words: DataFrame,
    topics: int = 20,
    passes: int = 12,
    num_buckets: int = NUM_HASH_BUCKETS,
    seed: int = 1,
) -> DataFrame:
    """Return one row per channel, UTC day and topic, with the topic's ``share`` of that day and its ``top_words``.

    Term frequencies are log-scaled so that spam cannot form its own topic. A day containing only
    mentions and links gets a single `NO_TOPIC` row with no top words.
    """
    term_weights = written(
        filter_not_null(words, "ts", "channel")
        .groupBy("channel", utc_day("ts").alias("day"), term("word").alias("term"))
        .agg((log2(count("*")) + 1).alias("weight"))
        .withColumn("slot", pmod(xxhash64("term"), lit(num_buckets)))
    )
    terms = filter_not_null(term_weights, "term")
    bucket_weights = terms.groupBy(*_DOCUMENT_KEYS, "slot").agg(
        F.sum("weight").alias("weight")
    )
    bag_of_words = sort_array(collect_list(struct("slot", "weight")))
    corpus = written(
        bucket_weights.groupBy(*_DOCUMENT_KEYS).agg(bag_of_words.alias("bag"))
    )
    empty_docs = (
        term_weights.groupBy(*_DOCUMENT_KEYS)
        .agg(count("term").alias("terms"))
        .filter(col("terms") == 0)
    )
    no_topic_columns = (
        lit(NO_TOPIC).alias("topic"),
        lit(1.0).alias("share"),
        lit("").alias("top_words"),
    )
    empty_docs = empty_docs.select(*_DOCUMENT_KEYS, *no_topic_columns)

    active_buckets = np.sort(terms.select("slot").distinct().toArrow()["slot"])
    if not len(active_buckets):
        return empty_docs

    def init_random_weights() -> np.ndarray:
        return np.random.default_rng(seed).gamma(10, size=(len(active_buckets), topics))

    weights_loader = init_random_weights
    state = LoopState(words.sparkSession, "topics")
    topic_sums = [
        (F.sum(col("credit")[topic]) + _TOPIC_TERM_PRIOR).alias(f"topic{topic}")
        for topic in range(topics)
    ]
    for _ in range(passes):
        model, _ = state.save(
            _infer_topics(corpus, active_buckets, weights_loader, per_slot=True)
            .groupBy("slot")
            .agg(*topic_sums),
            count("*"),
        )
        weights_loader = _load_weights(model)

    doc_topics = _infer_topics(
        corpus, active_buckets, weights_loader, per_slot=False
    ).select(*_DOCUMENT_KEYS, posexplode("mix").alias("topic", "share"))
    return doc_topics.withColumn(
        "top_words",
        lit(_label_topics(terms, active_buckets, weights_loader()))[col("topic")],
    ).union(empty_docs)


def _load_weights(model: DataFrame) -> WeightsLoader:
    """Return a loader that lets tasks read a model persisted by `written` directly from storage.

    Falls back to collecting the model to the driver if Arrow cannot open the storage.
    """
    files = model.inputFiles()
    topic_columns = model.drop("slot").columns
    try:
        pq.read_metadata(files[0])
        collected = []
    except (OSError, pa.ArrowException):
        collected = [model.toArrow()]

    def load() -> np.ndarray:
        table = pa.concat_tables(
            collected
            or [pq.ParquetFile(file).read(use_threads=False) for file in files]
        )
        order = np.argsort(table["slot"].to_numpy())
        weights = np.empty((len(table), len(topic_columns)))
        for topic, name in enumerate(topic_columns):
            weights[:, topic] = table[name].to_numpy()[order]
        return weights

    return load


def _infer_topics(
    corpus: DataFrame,
    active_buckets: np.ndarray,
    weights_loader: WeightsLoader,
    per_slot: bool,
) -> DataFrame:
    """Run the E-step and return each document's topic distribution (``mix``).

    If ``per_slot`` is set, return each partition's expected topic counts (``credit``) per hash bucket instead.
    The helpers are nested so that they are pickled by value and executors do not need this package installed.
    """

    def normalize_weights(weights: np.ndarray) -> np.ndarray:
        return np.divide(weights, weights.sum(axis=0), out=weights).astype(np.float32)

    def infer_batch(
        documents: pa.RecordBatch, term_probs: np.ndarray, expected_counts: np.ndarray
    ) -> np.ndarray:
        entries = documents["bag"].flatten()
        doc_sizes = documents["bag"].value_lengths().to_numpy()
        bucket_indices = np.searchsorted(active_buckets, entries.field("slot"))
        entry_weights = entries.field("weight").to_numpy()
        entry_probs = term_probs[bucket_indices].T.copy()
        entry_weights = entry_weights.astype(np.float32)
        doc_offsets = np.cumsum(doc_sizes) - doc_sizes
        doc_topics = np.ones((term_probs.shape[1], len(doc_sizes)), np.float32)
        for _ in range(_DOC_TOPIC_ITERATIONS):
            responsibilities = entry_probs * np.repeat(doc_topics, doc_sizes, axis=1)
            responsibilities *= entry_weights / responsibilities.sum(axis=0)
            doc_topics = (
                np.add.reduceat(responsibilities, doc_offsets, axis=1)
                + _DOC_TOPIC_PRIOR
            )
        for topic, topic_counts in enumerate(responsibilities):
            np.add.at(
                expected_counts[topic], bucket_indices, topic_counts.astype(np.float64)
            )
        return (doc_topics / doc_topics.sum(axis=0, dtype=np.float64)).T

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_probs = normalize_weights(weights_loader())
        expected_counts = np.zeros(term_probs.T.shape)
        for batch in batches:
            chunk_ids = np.cumsum(batch["bag"].value_lengths()) // _ENTRIES_PER_BATCH
            for offset, size in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
            ):
                documents = batch.slice(offset, size)
                doc_topics = infer_batch(documents, term_probs, expected_counts)
                if not per_slot:
                    yield documents.drop_columns("bag").append_column(
                        "mix", to_list_array(doc_topics)
                    )
        if per_slot:
            nonzero_mask = expected_counts.any(axis=0)
            yield pa.record_batch(
                {
                    "slot": active_buckets[nonzero_mask],
                    "credit": to_list_array(expected_counts.T[nonzero_mask]),
                }
            )

    schema = (
        "slot long, credit array<double>"
        if per_slot
        else "channel string, day date, mix array<double>"
    )
    return corpus.mapInArrow(infer_partition, schema)


def _label_topics(
    terms: DataFrame, active_buckets: np.ndarray, weights: np.ndarray
) -> list[str]:
    """Label each topic with the buckets that contribute most to its KL divergence from the corpus distribution.

    Each bucket is represented by its highest-weighted term.
    """
    term_probs = weights / weights.sum(axis=0)
    salience = term_probs * np.log(
        term_probs * weights.sum() / weights.sum(axis=1, keepdims=True)
    )
    top_buckets = active_buckets[
        np.argsort(-salience.round(9), axis=0, kind="stable")[:_TOP_WORDS]
    ]
    candidate_terms = (
        terms.filter(col("slot").isin(np.unique(top_buckets).tolist()))
        .groupBy("slot", "term")
        .sum("weight")
    )
    term_by_bucket = dict(
        top_k(candidate_terms, ["slot"], [desc("sum(weight)"), "term"], 1)
        .select("slot", "term")
        .collect()
    )
    return [
        " ".join(term_by_bucket[bucket] for bucket in topic_buckets)
        for topic_buckets in top_buckets.T.tolist()
    ]
