"""Remove long repeated substrings from a corpus by merging per-shard Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need one shuffle per merge pass. Instead, Spark co-locates the shards that can
share a substring. Each sliding window has an *anchor* (its minimizer, the substring with the smallest hash), and
consecutive windows with the same anchor form a *segment*. Equal windows have equal anchors, so segments are partitioned
by anchor, and those whose anchor occurs only once need not be shuffled. Each task merges its shards and finds the
repeats from the intervals of the merged BWT. Anchors only determine partitioning: a hash collision adds work but cannot
change the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    zeroifnull,
)

from hubbub.llm.batches import (
    Batches,
    flatten_strings,
    map_groups,
    split_batches,
    find_run_boundaries,
)
from hubbub.llm.bwt import find_repeat_starts
from hubbub.llm.corpus import select_keyed_texts
from hubbub.operators.joins import skew_join
from hubbub.scratch import Stage, broadcast_if_small, staged, staging

MIN_BYTES = 400
HOT_ANCHOR_THRESHOLD = 4096

_NUM_SHARDS = 8
_MERGE_BATCH_BYTES = 2**16
_WINDOWS_PER_BATCH = 2**14
_KEPT_SPANS_PER_BATCH = 256


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere, in this or another text.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start`` and exclusive ``end``) and the ``kept``
    bytes, which may begin or end inside a UTF-8 character. All occurrences are removed, and matches never cross
    document boundaries. Null text is treated as empty, and duplicate rows count as repeats. An anchor with more than
    ``hot_threshold`` distinct segments is split using longer anchors, which does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    strings = select_keyed_texts(docs).select(
        "key", col("text").cast("binary").alias("data"), lit(1).alias("copies")
    )
    with staging(docs.sparkSession, "repeats") as stage:
        spans = _find_repeated_spans(
            strings, min_bytes, min_bytes * 5 // 6, hot_threshold, stage
        )
        merged_spans = broadcast_if_small(staged(_merge_overlapping_spans(spans)))
    joined = skew_join(strings, merged_spans, ["key"], "left").withColumn(
        "removed", coalesce("removed", array())
    )
    kept = _remove_spans(col("data"), col("removed"))
    return joined.select(
        "key.doc_id",
        length("data").cast("long").alias("n_bytes"),
        "removed",
        kept.alias("kept"),
    )


def _find_repeated_spans(
    strings: DataFrame, window: int, slack: int, hot_threshold: int, stage: Stage
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of spans that cover the repeated windows in the ``data`` column.

    Each row counts as ``copies`` occurrences of its string. Anchors are ``slack`` bytes shorter than a window.
    """
    with staging(strings.sparkSession, "segments") as temp_stage:
        segments = temp_stage(_split_into_segments(strings, window, slack))
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("hits").alias("hits"))
            .filter(col("hits") > 1)
        )
        segments = stage(
            skew_join(
                segments, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
            )
        )

    # Deduplicate identical segments (e.g. from a passage shared by many texts) so each is shuffled once, with a count.
    deduplicated = segments.groupBy("anchor", "digest", "length").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("key", "start")).alias("at"),
    )
    slices_by_key = deduplicated.groupBy("at.key").agg(
        collect_list(struct("anchor", "digest", "copies", "at.start", "length")).alias(
            "cuts"
        )
    )
    slices = skew_join(strings, slices_by_key, ["key"]).select("data", inline("cuts"))
    candidates = stage(
        slices.select(
            "anchor",
            "digest",
            "copies",
            substring("data", col("start") + 1, "length").alias("data"),
        )
    )

    hot_counts = (
        candidates.groupBy("anchor")
        .count()
        .filter((col("count") > hot_threshold) & lit(slack > 0))
    )
    hot_anchors = broadcast_if_small(stage(hot_counts.select("anchor")))
    cold_segments = skew_join(candidates, hot_anchors, ["anchor"], "left_anti")
    spans = map_groups(
        cold_segments,
        "anchor",
        lambda batch: _find_spans_in_batch(batch, window),
        "digest binary, lo long, hi long",
    )
    if not hot_anchors.isEmpty():
        hot_segments = (
            skew_join(candidates, hot_anchors, ["anchor"], "left_semi")
            .drop("anchor")
            .withColumnRenamed("digest", "key")
        )
        spans = spans.union(
            _find_repeated_spans(
                stage(hot_segments.distinct()), window, slack // 8, hot_threshold, stage
            )
        )
    joined = skew_join(
        segments.select("key", "start", "digest"), stage(spans), ["digest"]
    )
    start = col("start")
    return joined.select(
        "key", (start + col("lo")).alias("start"), (start + col("hi")).alias("end")
    )


def _split_into_segments(strings: DataFrame, window: int, slack: int) -> DataFrame:
    """Return each segment's ``start``, ``length``, ``anchor``, ``digest`` and anchor occurrence count (``hits``)."""

    def segment_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "data"):
            data, offsets = flatten_strings(batch["data"])
            starts, n_windows, anchors, hits = _find_anchor_runs(
                data, offsets, window, slack
            )
            rows = np.searchsorted(offsets, starts, side="right") - 1
            lengths, copies, view = (
                n_windows + window - 1,
                batch["copies"].take(rows),
                memoryview(data),
            )
            contents = (
                view[start:end]
                for start, end in zip(starts.tolist(), (starts + lengths).tolist())
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "copies": copies,
                    "start": starts - offsets[rows],
                    "length": lengths,
                    "anchor": anchors.view(np.int64),
                    "hits": hits * copies.to_numpy(),
                    "digest": pa.array(
                        (hashlib.blake2b(c, digest_size=16).digest() for c in contents),
                        pa.binary(),
                    ),
                }
            )

    passthrough_ddl = strings.select("key", "copies").schema.toDDL()
    schema = f"{passthrough_ddl}, start long, length long, anchor long, hits long, digest binary"
    return strings.filter(length("data") >= window).mapInArrow(segment_batches, schema)


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, slack: int
) -> list[np.ndarray]:
    """Return the start, window count, anchor and anchor occurrence count of each same-anchor run within a string."""
    # Windows that start between a string's two boundary offsets extend into the next string.
    borders = np.column_stack([offsets[1:] - window + 1, offsets[1:]]).ravel()
    runs = []
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        chunk = data[start : start + _WINDOWS_PER_BATCH + window - 1].astype(np.uint64)
        hashes = _sliding_reduce(chunk, window - slack, _combine_hashes)
        anchors = _sliding_reduce(
            hashes, slack + 1, lambda left, right, _: np.minimum(left, right)
        )
        chunk_borders = (
            borders[slice(*np.searchsorted(borders, [start, start + len(anchors)]))]
            - start
        )
        bounds = np.union1d(find_run_boundaries(anchors), chunk_borders)
        # If the anchor slides out of the window and the minimum is unchanged, the anchor has another occurrence.
        repeats = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[1:]) & (anchors[:-1] == anchors[1:])
        )
        columns = (
            start + bounds[:-1],
            np.diff(bounds),
            anchors[bounds[:-1]],
            1 + np.diff(np.searchsorted(repeats, bounds)),
        )
        within_string = np.searchsorted(borders, columns[0], side="right") % 2 == 0
        runs.append([column[within_string] for column in columns])
    return [np.concatenate(column) for column in zip(*runs)]


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The last step may combine overlapping halves."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    combined = left * np.uint64(pow(0x9E3779B97F4A7C15, span, 2**64))
    combined += right
    return combined


def _find_spans_in_batch(
    batch: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Merge segment BWTs a few anchors at a time, and yield the spans of each segment covered by repeated windows."""
    group_bounds = find_run_boundaries(batch["anchor"].to_numpy())
    group_offsets = flatten_strings(batch["data"])[1][group_bounds[:-1]]
    copies, spans = batch["copies"].to_numpy(), []
    for start, end in pairwise(
        group_bounds[find_run_boundaries(group_offsets // _MERGE_BATCH_BYTES)]
    ):
        # Adjacent segments are similar, so sharding them round-robin defers their comparison to the merge.
        shard_rows = [
            np.arange(row, end, _NUM_SHARDS)
            for row in range(start, min(start + _NUM_SHARDS, end))
        ]
        shards, shard_offsets = zip(
            *[flatten_strings(batch["data"].take(rows)) for rows in shard_rows]
        )
        weights = [
            _compute_window_weights(np.diff(offsets), copies[rows], window)
            for rows, offsets in zip(shard_rows, shard_offsets)
        ]
        for rows, offsets, is_repeat in zip(
            shard_rows, shard_offsets, find_repeat_starts(shards, weights, window)
        ):
            bounds = np.union1d(find_run_boundaries(is_repeat), offsets)
            starts = bounds[:-1][is_repeat[bounds[:-1]]]
            ends = bounds[1:][is_repeat[bounds[:-1]]]
            segment_idx = np.searchsorted(offsets, starts, side="right") - 1
            spans.append(
                (
                    rows[segment_idx],
                    starts - offsets[segment_idx],
                    ends - offsets[segment_idx] + window - 1,
                )
            )
    rows, starts, ends = map(np.concatenate, zip(*spans))
    yield pa.record_batch(
        {"digest": batch["digest"].take(rows), "lo": starts, "hi": ends}
    )


def _compute_window_weights(
    lengths: np.ndarray, copies: np.ndarray, window: int
) -> np.ndarray:
    """Weight each byte of the concatenated segments: its segment's copy count if a full window starts there, else 0."""
    weights = np.column_stack([copies, np.zeros_like(copies)]).ravel()
    return np.repeat(
        weights,
        np.column_stack(
            [lengths - window + 1, np.full_like(lengths, window - 1)]
        ).ravel(),
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent spans and collect the results into a sorted ``removed`` array."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn("opens", col("start") > prev_max_end)
    grouped = flagged.withColumn("run", count_if("opens").over(window_spec)).groupBy(
        "key", "run"
    )
    merged = grouped.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("key").agg(sort_array(collect_list("span")).alias("removed"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Concatenation has two levels, because each append copies the accumulator."""

    def get_gap(index: Column) -> Column:
        start = zeroifnull(get(spans, index - 1)["end"])
        end = coalesce(get(spans, index)["start"], length(data))
        return substring(data, (start + 1).cast("int"), (end - start).cast("int"))

    def concat_parts(indices: Column, get_part: Callable[[Column], Column]) -> Column:
        return aggregate(
            indices, lit(b""), lambda acc, index: concat(acc, get_part(index))
        )

    def concat_gap_batch(first: Column) -> Column:
        return concat_parts(
            sequence(first, least(first + _KEPT_SPANS_PER_BATCH - 1, size(spans))),
            get_gap,
        )

    return concat_parts(
        sequence(lit(0), size(spans), lit(_KEPT_SPANS_PER_BATCH)), concat_gap_batch
    )
