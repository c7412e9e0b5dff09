"""Explain slang and emotes by finding words used in similar contexts.

Each term is represented by a positive variant of its pointwise mutual information (PMI) with nearby terms. The
scores stay in a DataFrame covering all terms and are reduced to dense vectors by a hash-based random projection.
A second weighted aggregation over those vectors captures higher-order co-occurrence, as in Chen et al., 2019.
Nothing that scales with vocabulary size is collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    size,
    sqrt,
    stack,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hubbub.functions import text
from hubbub.operators.joins import skew_join
from hubbub.operators.messages import remove_stop_words
from hubbub.operators.neighbours import nearest_neighbours
from hubbub.scratch import written

DIMENSIONS = 64

# Context distribution smoothing exponent; reduces PMI's bias towards rare contexts.
_SMOOTHING = 0.75
# End-of-message token.
_BOUNDARY_TOKEN = ""


def find_similar_words(
    preprocessed: DataFrame, stop_words: DataFrame, count: int = 5, min_uses: int = 10
) -> DataFrame:
    """Return the ``count`` nearest neighbours by cosine ``similarity`` for each term from `build_word_vectors`.

    Recall is at least 90% at any vocabulary size; see `nearest_neighbours`.
    """
    vectors = written(build_word_vectors(preprocessed, stop_words, min_uses))
    return nearest_neighbours(vectors, count).select(
        col("name").alias("word"),
        "place",
        col("neighbour").alias("related"),
        "similarity",
    )


def build_word_vectors(
    preprocessed: DataFrame, stop_words: DataFrame, min_uses: int, window_size: int = 4
) -> DataFrame:
    """Return ``name`` and ``vector`` for each term that occurs at least ``min_uses`` times, excluding stop words.

    All terms are used as context regardless of frequency. So is the boundary token, which gives context to emotes
    that are always sent alone. Messages are deduplicated for co-occurrence counts so pasted text cannot dominate.
    """
    content_counts = preprocessed.groupBy("content").count()
    terms_with_boundary = array_append(
        array_compact(transform(text.split_on_spaces("content"), text.term)),
        _BOUNDARY_TOKEN,
    )
    sentences = written(
        content_counts.select(terms_with_boundary.alias("terms"), "count")
    )
    tokens = sentences.select(
        "terms", "count", posexplode("terms").alias("index", "word")
    )
    vocabulary = written(_build_vocabulary(tokens, stop_words, min_uses, window_size))

    associations = _score_associations(
        _count_cooccurrences(tokens, window_size), vocabulary
    )
    first_order_vectors = _aggregate_context_vectors(
        associations.withColumn("signs", xxhash64("context")),
        lambda dim: f"(getbit(signs, {dim}) * 2 - 1)",
    )
    target_associations = associations.filter("wanted").drop("wanted")
    # Force a sort-merge join: size estimates from the stored pairs miss the vectors, so broadcasting is unsafe.
    context_vectors = first_order_vectors.toDF("context", "vector").hint("merge")
    second_order_vectors = _aggregate_context_vectors(
        skew_join(target_associations, context_vectors, ["context"]),
        lambda dim: f"vector[{dim}]",
    )
    return second_order_vectors.toDF("name", "vector")


def _build_vocabulary(
    tokens: DataFrame, stop_words: DataFrame, min_uses: int, window_size: int
) -> DataFrame:
    """Return each ``word`` with its ``total`` co-occurrence count and a ``wanted`` flag marking the words to embed."""
    context_size = least("index", lit(window_size)) + least(
        size("terms") - 1 - col("index"), lit(window_size)
    )
    totals = written(
        tokens.groupBy("word").agg(
            F.sum(context_size).alias("total"), F.sum("count").alias("uses")
        )
    )
    frequent_words = totals.filter(
        (col("uses") >= min_uses) & (col("word") != _BOUNDARY_TOKEN)
    )
    target_words = remove_stop_words(frequent_words, stop_words).select(
        "word", lit(True).alias("wanted")
    )
    return totals.drop("uses").join(target_words, "word", "left")


def _count_cooccurrences(tokens: DataFrame, window_size: int) -> DataFrame:
    """Count unordered term pairs at most ``window_size`` positions apart; ``word`` is the term that sorts first."""
    pairs = tokens.select(
        "word", explode(F.slice("terms", col("index") + 2, window_size)).alias("next")
    )
    return pairs.groupBy(
        least("word", "next").alias("word"), greatest("word", "next").alias("context")
    ).count()


def _score_associations(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute each pair's ``strength`` as ``log1p(observed count / expected count)``.

    Each pair is counted, joined and persisted once before being expanded into both directions.
    """
    context_vocabulary = vocabulary.toDF("context", "as_context", "context_wanted")
    pair_stats = written(
        skew_join(
            skew_join(pairs, vocabulary, ["word"]), context_vocabulary, ["context"]
        )
    )
    forward_columns = ["word", "context", "total", "as_context", "wanted"]
    reverse_columns = ["context", "word", "as_context", "total", "context_wanted"]
    directed_pairs = pair_stats.select(
        "count",
        stack(lit(2), *forward_columns, lit(False), *reverse_columns, lit(True)).alias(
            *forward_columns, "turned"
        ),
    )
    is_self_pair = col("word") == col("context")
    observed_count = when(is_self_pair, 2 * col("count")).otherwise(col("count"))
    smoothed_total = vocabulary.select(F.sum(F.pow("total", _SMOOTHING))).scalar()
    expected_count = col("total") * F.pow("as_context", _SMOOTHING) / smoothed_total
    strength = log1p(observed_count / expected_count).alias("strength")
    return directed_pairs.filter(~(is_self_pair & col("turned"))).select(
        "word", "context", "wanted", strength
    )


def _aggregate_context_vectors(
    associations: DataFrame, coordinate_sql: Callable[[int], str]
) -> DataFrame:
    """Sum each word's context vectors, weighted by ``strength``, into an L2-normalised ``vector``."""
    weighted_sums = array(
        *[expr(f"sum(strength * {coordinate_sql(dim)})") for dim in range(DIMENSIONS)]
    )
    l2_norm = sqrt(
        aggregate("sums", lit(1e-24), lambda acc, value: acc + value * value)
    )
    unit_vector = zip_with(
        "sums",
        array_repeat(l2_norm, DIMENSIONS),
        lambda value, norm: (value / norm).cast("float"),
    )
    return (
        associations.groupBy("word")
        .agg(weighted_sums.alias("sums"))
        .select("word", unit_vector.alias("vector"))
    )
