"""Tests for sketch-based estimates against exact values."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, timestamp_seconds, unix_seconds

from hubbub.analytics.sketches import ChatterSketches, compute_lag_quantiles
from hubbub.operators.messages import decode, filter_not_null
from hubbub.plans import audits, people
from hubbub.sources.tables import read_table
from tests.helpers import (
    at,
    floor_time,
    collect_records,
    collect_rows,
    read_stored_records,
)


def test_approx_distinct_chatters_is_within_tolerance_at_every_level(spark, data_dir):
    groups = defaultdict(list)
    for row in read_stored_records(data_dir, "chat_messages"):
        if None not in (row.ts, row.channel, row.author):
            day = row.ts.date().isoformat()
            rollup_keys = [
                ("channel", row.channel, "*"),
                ("day", "*", day),
                ("all", "*", "*"),
            ]
            for key in [("channel_day", row.channel, day), *rollup_keys]:
                groups[key].append(row.author)
    actual = collect_rows(people.approx_distinct_chatters(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*key, len(authors)) for key, authors in groups.items()
    )
    for row in actual:
        exact_count = len(set(groups[row[:3]]))
        assert abs(row[4] - exact_count) <= max(1, 0.05 * exact_count)


def test_sketch_size_is_bounded_and_reprocessing_overwrites_day(spark, tmp_path):
    def make_messages(day: int, start: int, end: int):
        author = col("id").cast("string").alias("author")
        return spark.range(start, end).select(
            lit(at(days=day)).alias("ts"), lit("room").alias("channel"), author
        )

    sketches = ChatterSketches(spark, str(tmp_path))
    for df in (
        make_messages(0, 0, 200_000),
        make_messages(1, 900_000, 990_000),
        make_messages(1, 100_000, 300_000),
    ):
        sketches.update(df)
    overall = sketches.estimates().filter("level = 'all'").first()
    assert overall.msgcount == 400_000
    assert abs(overall.chatters - 300_000) < 9_000
    assert sketches.table().read().agg(F.max(length("sketch"))).first()[0] < 2**14 + 100


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    lags = defaultdict(list)
    for row in collect_records(
        filter_not_null(decode(read_table(spark, data_dir, "chat_wire")), "ts")
    ):
        lags[floor_time(row.arrived_at, 5)].append(
            (row.arrived_at - row.ts).total_seconds()
        )
    actual = collect_rows(audits.approx_ingest_lag_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (start, len(values), max(values)) for start, values in lags.items()
    )
    for start, n, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, lag in enumerate(sorted(lags[start]), start=1)
                if lag == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_lag_quantiles_stay_accurate_when_window_exceeds_sketch_size(spark):
    arrival = lit(at())
    records_df = spark.range(1, 400_001).select(
        arrival.alias("arrived_at"),
        timestamp_seconds(unix_seconds(arrival) - col("id")).alias("ts"),
    )
    actual = compute_lag_quantiles(records_df).first()
    assert (
        max(
            abs(actual.p50 - 200_000),
            abs(actual.p90 - 360_000),
            abs(actual.p99 - 396_000),
        )
        <= 800
    )
