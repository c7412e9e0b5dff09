"""Models trained on stored chat. Predictive models train on data before ``cutoff`` and are applied after it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hubbub.models.category import classify_hours
from hubbub.models.channel_kinds import channel_kinds
from hubbub.models.suggestions import suggest_channels
from hubbub.models.topics import compute_topic_distributions
from hubbub.models.volume import estimate_viewers, forecast_words
from hubbub.models.word_neighbours import find_similar_words
from hubbub.operators.messages import preprocess
from hubbub.plans.workspace import read_messages_and_polls, read_words
from hubbub.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 3, 9, tzinfo=UTC)


def predict_viewers_from_chat(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the viewer count predicted from chat and the polled count for each five-minute window.

    Predictions can be used to impute missing polls. A large residual indicates unusual engagement or inflated
    viewer counts.
    """
    return estimate_viewers(*read_messages_and_polls(spark, data_dir), cutoff)


def forecast_word_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return each channel's forecast and actual word count for the next five minutes.

    The model is a regression on recent channel activity. To avoid leakage, it uses no data past the window's end.
    """
    return forecast_words(read_table(spark, data_dir, "chat_messages"), cutoff)


def classify_broadcast_category(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and listed broadcast category per channel and hour.

    The prediction is a fallback for a missing or stale listing. Features come only from that hour's words, not
    the channel or its authors.
    """
    return classify_hours(*read_messages_and_polls(spark, data_dir), cutoff)


def recommend_channels(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five channels per chatter, excluding those they posted in before the cutoff.

    Channels are ranked by popularity among chatters with the same home channel, then by overall popularity.
    """
    return suggest_channels(
        read_table(spark, data_dir, "chat_messages").filter(col("ts") < lit(cutoff))
    )


def cluster_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into five clusters by chat size and style.

    Benchmarks are fairer within a cluster. The features are audience size, messages per chatter and message length.
    """
    return channel_kinds(read_table(spark, data_dir, "chat_messages"))


def chat_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic distribution per channel and day, with each topic's top terms.

    An unsupervised model fits twenty topics to all messages; they correspond to languages and subjects. A day with
    no terms is assigned the single topic -1.
    """
    return compute_topic_distributions(read_words(spark, data_dir))


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar terms for each word or emote.

    Similarity is based on shared context words, which helps map slang to familiar terms. A word must occur at
    least ten times.
    """
    messages = preprocess(read_table(spark, data_dir, "chat_messages"))
    return find_similar_words(messages, read_table(spark, data_dir, "stop_words"))
