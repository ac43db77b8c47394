"""Exact substring deduplication: find and remove long byte strings repeated across a corpus.

Shuffling every suffix would move many times the corpus size, so the suffix array is partitioned:

1. Each window of ``min_bytes`` has an anchor (minimizer), the minimum hash of its short substrings.
   Identical windows have the same anchor. Consecutive windows with the same anchor form a segment.
2. A segment with a unique anchor contains no repeat. This covers most segments, and their text is
   never shuffled. Identical segments are deduplicated by digest, so each is sorted only once.
3. The distinct segments of an anchor are shuffled to one task, which builds their suffix array and
   scans its LCP interval tree for maximal repeats.
4. A skewed anchor, with too many distinct segments for one task, is split by window content.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillbook.llm.batches import PackedTexts, map_slices, splitmix64, concat_ranges
from tillbook.llm.corpus import (
    join_duplicate_stats,
    evaluate_once,
    deduplicate_by_id,
    materialise,
    select_texts,
)
from tillbook.llm.suffix_array import find_maximal_repeats
from tillbook.operators.joins import count_and_salt_join, salted_join

MIN_BYTES = 100
MAX_ANCHOR_SEGMENTS = 8192

_SEGMENTS_PER_ARRAY = 512
_SLICE_BYTES = 1 << 16
_SEGMENT = ["anchor", "digest"]
_PLACE = ["doc_id", "start"]
_SEGMENT_SCHEMA = (
    "anchor long, digest long, doc_id long, start long, length long, periodic boolean"
)
_OCCURRENCE_SCHEMA = "group_id long, anchor long, digest long, offset long, length long"
_SPAN_SCHEMA = "doc_id long, start long, length long"


class _Candidates(NamedTuple):
    """Repeat candidates. ``sortable`` and ``windows`` cover only each segment's first occurrence.

    Attributes:
        segments: All segments whose anchor occurs more than once.
        copies: Segments with exact duplicates, with the position of the ``first`` occurrence.
        sortable: The distinct segments of each anchor, grouped into one bucket per suffix array.
        windows: The duplicate windows of the skewed anchors that were split.
    """

    segments: DataFrame
    copies: DataFrame
    sortable: GroupedData
    windows: DataFrame


def find_repeat_groups(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find all occurrences of each maximal repeat of at least ``min_bytes`` UTF-8 bytes.

    Repeats are maximal within a segment, so a long one is returned as a chain of overlapping
    groups. For a skewed anchor that was split, each group in the chain is a single window. Null
    texts, null ids and duplicate ids are handled as in ``remove_repeats``.

    Returns:
        ``group_id``, ``doc_id``, ``start`` (zero-based byte offset) and ``length``.
    """
    candidates = _find_candidates(select_texts(deduplicate_by_id(docs)), min_bytes)
    occurrences = candidates.sortable.applyInArrow(
        lambda table: _find_repeat_occurrences(table, min_bytes), _OCCURRENCE_SCHEMA
    )
    occurrences = occurrences.union(candidates.windows.select(occurrences.columns))
    spans = count_and_salt_join(
        candidates.segments.drop("length"), occurrences, _SEGMENT, spread_by=_PLACE
    )
    spans = spans.selectExpr("group_id", "doc_id", "start + offset AS start", "length")
    return spans.union(
        candidates.copies.select("digest", "doc_id", "start", "length")
    ).distinct()


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove all but the first occurrence of each repeat of at least ``min_bytes`` UTF-8 bytes.

    Occurrences are ordered by ``doc_id``, then start. Repeats are detected on the original input,
    may overlap themselves and never span documents. Null text is treated as empty. Rows with a null
    id are dropped, and for duplicate ids the lexicographically greatest text is used.

    Returns:
        One row per document: ``doc_id``, ``n_bytes``, the merged ``removed`` spans (``start`` and
        exclusive ``end``) and the ``kept`` bytes, as binary since removal may split a character.
    """
    texts = select_texts(deduplicate_by_id(docs))
    candidates = _find_candidates(texts, min_bytes)
    duplicates = candidates.sortable.applyInArrow(
        lambda table: _find_duplicate_spans(table, min_bytes), _SPAN_SCHEMA
    )
    for matches in (candidates.copies, candidates.windows):
        duplicates = duplicates.union(
            matches.filter("(doc_id, start) > first").select(duplicates.columns)
        )
    merged_spans = materialise(_merge_spans(duplicates))
    removed = F.coalesce("removed", F.array())

    def remove_spans(data: Column) -> Column:
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], F.length(data))
        kept_parts = F.zip_with(
            starts, ends, lambda start, end: _slice_bytes(data, start, end - start)
        )
        return F.array_join(kept_parts.cast("array<string>"), "").cast("binary")

    return texts.join(merged_spans, "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        evaluate_once(F.col("text").cast("binary"), remove_spans).alias("kept"),
    )


def _find_candidates(texts: DataFrame, min_bytes: int) -> _Candidates:
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    all_segments = map_slices(
        texts,
        partial(_extract_segments, min_bytes=min_bytes),
        _SEGMENT_SCHEMA,
        _SLICE_BYTES,
    )
    segments = materialise(
        _filter_repeated_anchors(materialise(all_segments)).drop("size")
    )

    distinct_segments = segments.groupBy(*_SEGMENT, "length", "periodic")
    distinct_segments = materialise(
        distinct_segments.agg(_first_occurrence(), F.count("*").alias("size"))
    )
    duplicated = distinct_segments.filter("size > 1").select(*_SEGMENT, "first", "size")
    candidates = _filter_repeated_anchors(
        distinct_segments.select(*_SEGMENT, "first.*", "length", "periodic")
    )
    candidates = materialise(_with_bytes(candidates, texts))

    sortable = candidates.filter(F.col("size") <= MAX_ANCHOR_SEGMENTS)
    n_buckets = sortable.count() // _SEGMENTS_PER_ARRAY + 1
    return _Candidates(
        segments,
        salted_join(segments, duplicated, _SEGMENT, weight="size", spread_by=_PLACE),
        sortable.groupBy(F.pmod("anchor", F.lit(n_buckets))),
        _find_duplicate_windows(
            candidates.filter(F.col("size") > MAX_ANCHOR_SEGMENTS), min_bytes
        ),
    )


def _filter_repeated_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor recurs within or across segments, adding its count as ``size``."""
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + F.col("periodic").cast("int")).alias("size")
    )
    repeated_anchors = materialise(anchor_counts.filter("size > 1"))
    return salted_join(
        segments, repeated_anchors, ["anchor"], weight="size", spread_by=_PLACE
    )


def _with_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )

    def attach_bytes(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda s: s.withField("bytes", _slice_bytes(data, s["start"], s["length"])),
        )

    return texts.join(segments_by_doc, "doc_id").select(
        F.inline(evaluate_once(F.col("text").cast("binary"), attach_bytes))
    )


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), length.cast("int"))


def _find_duplicate_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - min_bytes))
    windows = segments.withColumn("offset", offsets).withColumn(
        "length", F.lit(min_bytes)
    )
    content_hash = F.xxhash64(
        _slice_bytes(F.col("bytes"), F.col("offset"), F.col("length"))
    )
    window_columns = {
        "group_id": content_hash,
        "start": F.col("start") + F.col("offset"),
    }
    windows = windows.withColumns(window_columns).drop("bytes", "size")
    return join_duplicate_stats(windows, ["anchor", "group_id"], _first_occurrence())


def _first_occurrence() -> Column:
    return F.min(F.struct(*_PLACE)).alias("first")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a ``removed`` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _extract_segments(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Split a batch into segments. A segment is ``periodic`` if its anchor recurs within it."""
    texts = PackedTexts.of(batch["text"])
    anchor_bytes = 8 * max(min_bytes // 24, 1)
    hashes_per_window = min_bytes - anchor_bytes + 1
    hashes = _rolling_hashes(np.pad(texts.data, (0, min_bytes)), anchor_bytes)
    anchors = _sliding_minima(hashes, hashes_per_window)

    window_start_limits = np.maximum(
        texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1]
    )
    is_boundary = anchors != np.roll(anchors, 1)
    is_boundary[texts.offsets] = is_boundary[window_start_limits] = True
    # Split runs of one anchor longer than hashes_per_window, which only occur in periodic text.
    bounds = np.flatnonzero(is_boundary)
    n_splits = (np.diff(bounds) - 1) // hashes_per_window
    is_boundary[
        np.repeat(bounds[:-1], n_splits)
        + hashes_per_window * concat_ranges(np.ones_like(n_splits), n_splits)
    ] = True
    bounds = np.flatnonzero(is_boundary)

    is_periodic = np.zeros(len(bounds) - 1, bool)
    recurring_positions = np.flatnonzero(
        (hashes[: len(anchors)] == anchors)[:-1] & ~is_boundary[1:]
    )
    is_periodic[np.searchsorted(bounds, recurring_positions, "right") - 1] = True

    row_indices = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < window_start_limits[row_indices]
    starts = bounds[:-1][is_valid]
    lengths = np.diff(bounds)[is_valid] + min_bytes - 1
    row_indices = row_indices[is_valid]
    return pa.record_batch(
        {
            "anchor": anchors[starts].view(np.int64),
            "digest": _compute_digests(texts.data, starts, lengths),
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts - texts.offsets[row_indices],
            "length": lengths,
            "periodic": is_periodic[is_valid],
        }
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    block_hashes = splitmix64(np.ndarray(len(data) - 7, "<u8", data, strides=1).copy())
    n_hashes = len(data) - width + 1
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in range(0, width, 8):
        hashes += block_hashes[offset : offset + n_hashes]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    text = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    digests = [xxh3_64_intdigest(text[start:end]) for start, end in bounds]
    return np.array(digests, np.uint64).view(np.int64)


def _find_repeat_occurrences(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return one row per occurrence of each maximal repeat in ``segments``."""
    texts = PackedTexts.of(segments["bytes"])
    occurrences = [np.empty((3, 0), np.int64)]
    for repeats in find_maximal_repeats(texts, min_bytes):
        groups = [
            _compute_digests(texts.data, repeats.earliest, repeats.lengths),
            repeats.lengths,
        ]
        occurrences.append(
            np.vstack([np.repeat(groups, repeats.counts, axis=1), repeats.positions])
        )
    group_ids, lengths, positions = np.hstack(occurrences)
    row_indices = np.searchsorted(texts.offsets, positions, "right") - 1
    return pa.table(
        {
            "group_id": group_ids,
            **{name: segments[name].take(row_indices) for name in _SEGMENT},
            "offset": positions - texts.offsets[row_indices],
            "length": lengths,
        }
    )


def _find_duplicate_spans(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return all but the first occurrence of each maximal repeat, excluding nested spans."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = PackedTexts.of(segments["bytes"])
    max_lengths = np.zeros(len(texts.data), np.int64)
    for repeats in find_maximal_repeats(texts, min_bytes):
        is_duplicate = repeats.positions > np.repeat(repeats.earliest, repeats.counts)
        lengths = np.repeat(repeats.lengths, repeats.counts)
        np.maximum.at(max_lengths, repeats.positions, lengths * is_duplicate)

    positions = np.flatnonzero(max_lengths)
    running_max_end = np.maximum.accumulate(positions + max_lengths[positions])
    positions = positions[np.diff(running_max_end, prepend=0) > 0]
    row_indices = np.searchsorted(texts.offsets, positions, "right") - 1
    return pa.table(
        {
            "doc_id": segments["doc_id"].take(row_indices),
            "start": segments["start"].to_numpy()[row_indices]
            + positions
            - texts.offsets[row_indices],
            "length": max_lengths[positions],
        }
    )
