"""Replay exported topic records in arrival order.

When the records are read as a single backlog, none of them is late. Replaying them batch by batch makes a
stream close windows and drop late messages as it would have originally.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from hubbub.functions.clock import HOUR, window_index
from hubbub.sources.files import Location
from hubbub.sources.topic import FolderTopic
from hubbub.streaming.runner import RunOptions
from hubbub.streaming.speed_layer import OUTPUTS, SpeedLayer


def replay_arrivals(
    records: DataFrame,
    layer: SpeedLayer,
    options: RunOptions,
    outputs: Collection[str] = OUTPUTS,
    period: timedelta = HOUR,
) -> None:
    """Run ``layer`` on ``records`` instead of its topic, with one batch per ``period`` of arrival time.

    Batches are staged under the checkpoint directory and moved to a topic directory one at a time, so an
    interrupted replay resumes with the next one. Each output uses a single streaming query for all batches.
    """
    spark = records.sparkSession
    root = Location(spark, f"{options.checkpoints}/deliveries")

    def stage_batches() -> dict:
        folder = f"waiting-{uuid.uuid4().hex}"
        batched = records.withColumn(
            "delivery", window_index("arrived_at", period)
        ).hint("rebalance", "delivery")
        batched.write.partitionBy("delivery").parquet((root / folder).path)
        return {"folder": folder}

    staging_dir = root / (root / "waiting.json").settle(stage_batches)["folder"]
    topic_dir = root / "delivered"
    topic_dir.make_folder()
    topic = FolderTopic(topic_dir.path, "parquet")
    zero_interval = timedelta()
    layer = replace(
        layer,
        topic=topic,
        start="earliest",
        minute_refresh=zero_interval,
        refresh=zero_interval,
    )
    batch_numbers = sorted(
        int(name.partition("=")[2]) for name in staging_dir.names() if "=" in name
    )

    with layer.running(
        spark, replace(options, live=True, flush=True), outputs
    ) as streams:
        streams.catch_up()
        for batch_number in batch_numbers:
            (staging_dir / f"delivery={batch_number}").move_to(
                topic_dir / str(batch_number)
            )
            streams.catch_up()
        streams.stop()
