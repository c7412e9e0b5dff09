"""Cluster channels by chat audience size and messaging behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    length,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from hubbub.models.training import sort_deterministically
from hubbub.operators.messages import filter_not_null
from hubbub.scratch import checkpoint

FEATURE_COLUMNS = ("chatters", "per_chatter", "mean_chars")
_CHANNELS_PER_TASK = 200_000


def compute_channel_features(messages: DataFrame, min_messages: int = 20) -> DataFrame:
    """Compute distinct authors, messages per author and mean message length for channels with at least ``min_messages``."""
    return (
        filter_not_null(messages, "channel", "author", "content")
        .groupBy("channel")
        .agg(
            count("*").alias("n"),
            count_distinct("author").alias("chatters"),
            F.sum(length("content")).alias("chars"),
        )
        .filter(F.col("n") >= min_messages)
        .select(
            "channel",
            "chatters",
            (F.col("n") / F.col("chatters")).alias("per_chatter"),
            (F.col("chars") / F.col("n")).alias("mean_chars"),
        )
    )


def channel_kinds(
    messages: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` to `compute_channel_features`, using k-means on the standardised log features."""
    features_df = checkpoint(compute_channel_features(messages))
    log_features = [log1p(column) for column in FEATURE_COLUMNS]
    num_channels, *feature_stats = features_df.agg(
        count("*"),
        *[
            struct(F.round(avg(col), 9), F.round(stddev_pop(col), 9))
            for col in log_features
        ],
    ).first()
    if not num_channels:
        return features_df.withColumn("cluster_id", lit(0))

    scaled_features = array(
        *[
            (col - mean) / std if std else lit(0.0)
            for col, (mean, std) in zip(log_features, feature_stats)
        ]
    )
    sorted_df = sort_deterministically(
        features_df, ["channel"], num_channels // _CHANNELS_PER_TASK + 2
    )
    train_df = sorted_df.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-2, predictionCol="cluster_id"
    ).fit(train_df)
    return model.transform(train_df).drop("features")
