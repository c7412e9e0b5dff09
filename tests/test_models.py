"""Tests that compare models with simple baselines on held-out days and check for data leakage.

All names and messages in this file are synthetic.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import batched, islice

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hubbub.models.category import classify_hours
from hubbub.models.channel_kinds import channel_kinds
from hubbub.models.suggestions import suggest_channels
from hubbub.models.topics import NO_TOPIC, compute_topic_distributions
from hubbub.models.volume import estimate_viewers, forecast_words
from hubbub.models.word_neighbours import find_similar_words, build_word_vectors
from hubbub.operators.messages import preprocess, words
from hubbub.operators.neighbours import nearest_neighbours
from hubbub.plans import learning
from hubbub.plans.learning import TRAINING_CUTOFF as CUTOFF
from hubbub.plans.workspace import read_messages_and_polls
from hubbub.scratch import written
from hubbub.sources.tables import read_table
from tests.helpers import (
    at,
    floor_time,
    make_df,
    tokenize,
    collect_records,
    collect_rows,
    read_stored_records,
)


def chat_by_window(data_dir: str, minutes: int) -> dict[tuple, list]:
    windows = defaultdict(list)
    for row in read_stored_records(data_dir, "chat_messages"):
        if row.ts is not None and row.channel is not None:
            windows[row.channel, floor_time(row.ts, minutes)].append(row.content)
    return dict(windows)


def polls_by_window(data_dir: str, minutes: int, field: str) -> dict[tuple, set]:
    windows = defaultdict(set)
    for poll in read_stored_records(data_dir, "broadcast_polls"):
        windows[poll.user_name.lower(), floor_time(poll.polled_at, minutes)].add(
            getattr(poll, field)
        )
    return {key: values - {None, ""} for key, values in windows.items()}


def test_viewer_estimates_beat_training_median_baseline(spark, data_dir):
    window_messages = chat_by_window(data_dir, 5)
    viewers = {
        key: max(counts, default=-1)
        for key, counts in polls_by_window(data_dir, 5, "viewer_count").items()
    }
    examples = sorted(
        (*key, len(window_messages[key]), count)
        for key, count in viewers.items()
        if key in window_messages and count >= 0
    )
    actual = collect_rows(learning.predict_viewers_from_chat(spark, data_dir))
    assert [row[:4] for row in actual] == [row for row in examples if row[1] >= CUTOFF]

    y_true, y_pred = np.log1p([row[3:] for row in actual]).T
    assert np.isfinite(y_pred).all() and y_pred.min() >= 0
    if len(actual) >= 500:
        median = np.median([row[3] for row in examples if row[1] < CUTOFF])
        assert (
            np.abs(y_pred - y_true).mean()
            < 0.8 * np.abs(np.log1p(median) - y_true).mean()
        )


def test_viewer_estimates_ignore_held_out_polls_and_row_order(spark, sample_dir):
    messages_df, polls_df = read_messages_and_polls(spark, sample_dir)
    multiplier = when(col("polled_at") < lit(CUTOFF), 1).otherwise(9)
    inflated_polls_df = polls_df.withColumn(
        "viewer_count", col("viewer_count") * multiplier
    )
    assert collect_rows(
        estimate_viewers(messages_df, polls_df, CUTOFF).drop("viewers")
    ) == collect_rows(
        estimate_viewers(messages_df.repartition(5), inflated_polls_df, CUTOFF).drop(
            "viewers"
        )
    )


def test_forecast_beats_persistence_baseline(spark, data_dir):
    word_counts = {
        key: sum(
            max(len(tokenize(content)), 1)
            for content in contents
            if content is not None
        )
        for key, contents in chat_by_window(data_dir, 5).items()
    }
    actual = collect_rows(learning.forecast_word_volume(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (
            channel,
            start,
            total,
            word_counts.get((channel, start + timedelta(minutes=5)), 0),
        )
        for (channel, start), total in word_counts.items()
        if start >= CUTOFF
    )
    y_baseline, y_true, y_pred = np.log1p([row[2:] for row in actual]).T
    assert np.isfinite(y_pred).all() and y_pred.min() >= 0
    assert np.mean((y_pred - y_true) ** 2) < np.mean((y_baseline - y_true) ** 2)


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    messages_df, _ = read_messages_and_polls(spark, sample_dir)
    now = lit(CUTOFF + timedelta(hours=20))
    with_future_df = forecast_words(messages_df, CUTOFF).filter(
        col("window_start") < now
    )
    without_future_df = forecast_words(messages_df.filter(col("ts") < now), CUTOFF)
    assert (
        collect_rows(with_future_df.drop("next_wordcount"))
        == collect_rows(without_future_df.drop("next_wordcount"))
        != []
    )


def test_category_classifier_beats_majority_class_baseline(spark, data_dir):
    message_counts = {
        key: sum(content is not None for content in contents)
        for key, contents in chat_by_window(data_dir, 60).items()
    }
    labels = polls_by_window(data_dir, 60, "game_id")
    examples = sorted(
        (*key, count, *labels[key])
        for key, count in message_counts.items()
        if count >= 5 and len(labels.get(key, ())) == 1
    )
    train_label_counts = Counter(row[3] for row in examples if row[1] < CUTOFF)
    actual = collect_rows(learning.classify_broadcast_category(spark, data_dir))
    assert (
        [row[:4] for row in actual]
        == [row for row in examples if row[1] >= CUTOFF]
        != []
    )
    assert {row[4] for row in actual} <= (set(train_label_counts) or {None})
    if len(actual) >= 50:
        majority_label = max(train_label_counts, key=train_label_counts.get)
        assert sum(row[3] != row[4] for row in actual) <= 0.75 * sum(
            row[3] != majority_label for row in actual
        )


def test_category_is_predicted_from_words_only(spark):
    examples = [
        (0, "a", "chess", "knight rook"),
        (0, "b", "chess", "rook pawn"),
        (0, "c", "cooking", "onion pan"),
        (1, "a", "chess", "ONION pan"),
        (1, "b", "racing", "never seen"),
        (1, "c", "cooking", ""),
    ]
    messages_df = make_df(
        spark,
        [
            (at(days=day), channel, "ann", content)
            for day, channel, _, content in examples
        ]
        * 5,
    )
    poll_rows = [(at(days=day), channel, game) for day, channel, game, _ in examples]
    polls_df = make_df(
        spark, poll_rows, "polled_at timestamp, user_name string, game_id string"
    )
    assert [
        row[4]
        for row in collect_rows(classify_hours(messages_df, polls_df, at(days=1)))
    ] == ["cooking", "chess", "chess"]
    assert [
        row[4]
        for row in collect_rows(classify_hours(messages_df, polls_df, at(days=0)))
    ] == [None] * 6


def test_channel_clusters_are_compact_and_deterministic(spark, sample_dir):
    messages_by_channel = defaultdict(list)
    for row in read_stored_records(sample_dir, "chat_messages"):
        if None not in (row.channel, row.author, row.content):
            messages_by_channel[row.channel].append(row)
    actual = collect_rows(learning.cluster_channels(spark, sample_dir))
    chatter_counts = {
        channel: len({row.author for row in rows})
        for channel, rows in messages_by_channel.items()
    }
    assert [row[:4] for row in actual] == sorted(
        (
            channel,
            chatter_counts[channel],
            len(rows) / chatter_counts[channel],
            sum(len(row.content) for row in rows) / len(rows),
        )
        for channel, rows in messages_by_channel.items()
        if len(rows) >= 20
    )

    features, labels = np.log1p([row[1:4] for row in actual]), np.array(
        [row[4] for row in actual]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    distances = np.array(
        [
            ((features - features[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert distances[labels, range(len(labels))].sum() <= 0.55 * (features**2).sum()
    assert (
        collect_rows(
            channel_kinds(read_messages_and_polls(spark, sample_dir)[0].repartition(5))
        )
        == actual
    )


def test_identical_channels_form_one_cluster(spark):
    messages_df = make_df(
        spark, [(None, channel, "ann", "hi") for channel in "abc"] * 20
    )
    assert collect_rows(channel_kinds(messages_df)) == [
        (channel, 1, 20.0, 2.0, 0) for channel in "abc"
    ]


def test_recommendations_exclude_seen_channels_and_beat_popularity_baseline(
    spark, data_dir
):
    train_channels = defaultdict(set)
    test_channels = defaultdict(set)
    for row in read_stored_records(data_dir, "chat_messages"):
        if None not in (row.ts, row.channel, row.author):
            (train_channels if row.ts < CUTOFF else test_channels)[row.author].add(
                row.channel
            )
    audience_sizes = Counter(
        channel for channels in train_channels.values() for channel in channels
    )
    recommended = defaultdict(set)
    for author, rank, channel in collect_rows(
        learning.recommend_channels(spark, data_dir)
    ):
        recommended[author].add(channel)
        assert rank == len(recommended[author]) and author in train_channels
        assert channel in audience_sizes and channel not in train_channels[author]
    assert all(
        len(recommended[author]) == min(5, len(audience_sizes) - len(seen))
        for author, seen in train_channels.items()
    )

    if len(train_channels) >= 1_000:
        by_popularity = sorted(
            audience_sizes, key=lambda channel: (-audience_sizes[channel], channel)
        )
        baseline = {
            author: set(islice((c for c in by_popularity if c not in seen), 5))
            for author, seen in train_channels.items()
        }
        hits, baseline_hits = (
            sum(
                bool(predictions[author] & test_channels[author])
                for author in train_channels
            )
            for predictions in (recommended, baseline)
        )
        assert hits > 1.5 * baseline_hits


def test_recommends_the_only_unseen_channel(spark):
    messages = [(None, f"room{number}", "bot", "") for number in range(30)] + [
        (None, "hidden", "ann", "")
    ]
    assert collect_rows(
        suggest_channels(make_df(spark, messages)).filter("author = 'bot'")
    ) == [("bot", 1, "hidden")]


@pytest.fixture
def themed_chat(spark):
    """Return synthetic chat in which each channel uses one of three themed vocabularies plus a few shared words."""
    rng, rows = random.Random(4), []
    for channel_index in range(90):
        theme = "abc"[channel_index % 3]
        vocabulary = [f"{theme}{index}" for index in range(12)] + ["gg", "LOL!", "@ann"]
        rows += [
            (
                at(),
                f"{theme}_room{channel_index}",
                "ann",
                " ".join(rng.choices(vocabulary, k=6)),
            )
            for _ in range(15)
        ]
    return preprocess(
        make_df(spark, [*rows, (None,) * 4, (at(), "mute", "ann", "@ann")])
    )


def test_topic_model_recovers_themes(themed_chat):
    distributions = defaultdict(list)
    for row in collect_records(
        compute_topic_distributions(words(themed_chat, None), topics=3)
    ):
        distributions[row.channel].append(row)
    assert all(
        sum(row.share for row in distribution) == pytest.approx(1)
        for distribution in distributions.values()
    )
    assert [(row.topic, row.top_words) for row in distributions.pop("mute")] == [
        (NO_TOPIC, "")
    ]
    for channel, distribution in distributions.items():
        dominant_topic = max(distribution, key=lambda row: row.share)
        assert dominant_topic.share > 0.7 and {
            word[0] for word in dominant_topic.top_words.split()
        } == {channel[0]}


def test_topic_model_is_collected_to_driver_only_when_tasks_cannot_read_storage(
    themed_chat, monkeypatch
):
    collected_columns = []
    original_to_arrow = type(themed_chat).toArrow
    monkeypatch.setattr(
        type(themed_chat),
        "toArrow",
        lambda df: collected_columns.append(df.columns) or original_to_arrow(df),
    )
    distributions_df = compute_topic_distributions(
        words(themed_chat, None), topics=3, passes=2
    )
    assert collected_columns == [["slot"]]

    def fail_read_metadata(path: str) -> None:
        raise OSError(f"no file system for {path}")

    monkeypatch.setattr("pyarrow.parquet.read_metadata", fail_read_metadata)
    fallback_df = compute_topic_distributions(
        words(themed_chat, None), topics=3, passes=2
    )
    assert len(collected_columns) == 4
    assert collect_rows(fallback_df) == [
        pytest.approx(row) for row in collect_rows(distributions_df)
    ]


def test_word_vectors_match_reference_and_each_pair_is_stored_once(spark, monkeypatch):
    lines = ["a b a c d e f g", "g g b", "c", "h a"]
    written_row_counts = []
    pair_counts, word_totals = Counter(), Counter()
    for terms in ([*line.split(), ""] for line in lines):
        for position, word in enumerate(terms):
            for context in terms[position + 1 : position + 5]:
                pair_counts.update([(word, context), (context, word)])
                word_totals.update([word, context])
    smoothed_total = sum(total**0.75 for total in word_totals.values())

    def aggregate_context_vectors(vectors: dict) -> dict:
        sums = defaultdict(float)
        for (word, context), count in pair_counts.items():
            sums[word] += (
                np.log1p(
                    count
                    * smoothed_total
                    / word_totals[word]
                    / word_totals[context] ** 0.75
                )
                * vectors[context]
            )
        return {word: vector / np.linalg.norm(vector) for word, vector in sums.items()}

    hashes = collect_rows(
        make_df(spark, zip(word_totals), "word string").selectExpr(
            "word", "xxhash64(word)"
        )
    )
    expected = aggregate_context_vectors(
        aggregate_context_vectors(
            {word: (bits >> np.arange(64) & 1) * 2 - 1 for word, bits in hashes}
        )
    )
    monkeypatch.setattr(
        "hubbub.models.word_neighbours.written",
        lambda df: written_row_counts.append(df.count()) or written(df),
    )
    messages_df = preprocess(
        make_df(spark, [(at(), "room", "ann", line) for line in lines])
    )
    actual = dict(
        collect_rows(
            build_word_vectors(
                messages_df, make_df(spark, [("b",)], "word string"), min_uses=2
            )
        )
    )
    assert actual == {
        word: pytest.approx(expected[word].tolist(), abs=1e-6) for word in "acg"
    }
    assert [
        num_rows for num_rows in written_row_counts if num_rows > len(word_totals)
    ] == [len(set(map(frozenset, pair_counts)))]


def test_similar_words_share_a_theme(spark, themed_chat):
    stop_words_df = make_df(spark, [("gg",)], "word string")
    actual = collect_records(find_similar_words(themed_chat, stop_words_df, count=3))
    assert Counter(row.word for row in actual) == {
        "lol": 3,
        **{f"{theme}{n}": 3 for theme in "abc" for n in range(12)},
    }
    assert all(
        row.word != row.related and row.word[0] == row.related[0]
        for row in actual
        if row.word != "lol"
    )


def test_small_community_with_rare_words_gets_own_topic_and_similar_words(spark):
    rng, rows = random.Random(5), []
    for theme in "abc":
        tokens = rng.sample([f"{theme}{n}" for n in range(1_800)] * 20, 36_000)
        rows += [
            (at(), f"{theme}{n % 20}", "ann", " ".join(chunk))
            for n, chunk in enumerate(batched(tokens, 6))
        ]
    rare_words = [f"z{n}" for n in range(12)]
    lines = [
        " ".join(chunk)
        for _ in range(5)
        for chunk in batched(rng.sample(rare_words, 12), 4)
    ]
    messages_df = preprocess(
        make_df(
            spark,
            rows
            + [
                (at(), channel, "ann", line)
                for channel in ("z1", "z2")
                for line in lines
            ],
        )
    )

    distribution = collect_records(
        compute_topic_distributions(words(messages_df, None)).filter("channel = 'z1'")
    )
    assert set(max(distribution, key=lambda row: row.share).top_words.split()) <= set(
        rare_words
    )
    similar_words = collect_records(
        find_similar_words(messages_df, make_df(spark, [], "word string"))
    )
    assert len({row.word for row in similar_words}) == 3 * 1_800 + len(rare_words)
    assert {row.related for row in similar_words if row.word in rare_words} <= set(
        rare_words
    )


def test_nearest_neighbours_reach_90_percent_recall_on_real_words(spark, sample_dir):
    messages_df = preprocess(read_table(spark, sample_dir, "chat_messages"))
    vectors_df = written(
        build_word_vectors(
            messages_df, read_table(spark, sample_dir, "stop_words"), min_uses=10
        )
    )
    vocabulary, matrix = zip(*collect_rows(vectors_df))
    nearest_indices = np.argsort(-np.array(matrix) @ np.array(matrix).T)[:, 1:6]
    exact_pairs = {
        (word, vocabulary[index])
        for word, indices in zip(vocabulary, nearest_indices)
        for index in indices
    }
    actual = collect_rows(
        nearest_neighbours(vectors_df, 5, block_size=128).select("name", "neighbour")
    )
    assert len(exact_pairs & set(actual)) >= 0.9 * len(exact_pairs) > 4_000


@pytest.mark.parametrize(
    "plan", [learning.chat_topics, learning.related_words, learning.cluster_channels]
)
def test_unsupervised_models_return_finite_values_on_edge_case_data(
    spark, awkward_dir, plan
):
    values = [value for row in collect_rows(plan(spark, awkward_dir)) for value in row]
    assert values and None not in values
    assert np.isfinite([value for value in values if isinstance(value, float)]).all()
