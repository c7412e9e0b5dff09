"""Fault tolerance tests: results must not change when an executor and its shuffle files are lost."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from hubbub.plans import layers, learning, live, people, serving, upkeep
from hubbub.session import configured
from tests.helpers import collect_rows


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle output, backing off exponentially so that jobs can still finish."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        delay_seconds = 0.1
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.3

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "plan",
    [
        layers.stream_archive_word_windows,
        layers.stream_serve_word_freq,
        live.stream_dedup_messages,
        upkeep.merge_late_minutes,
        serving.dashboard_word_frequencies,
        people.community_core,
        learning.recommend_channels,
    ],
)
def test_result_is_unchanged_after_shuffle_file_loss(spark, awkward_dir, plan):
    expected = collect_rows(plan(spark, awkward_dir))
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), losing_shuffle_files(spark):
        assert collect_rows(plan(spark, awkward_dir)) == expected != []
