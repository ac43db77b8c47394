"""Maximal repeat detection over one partition's byte strings, using an enhanced suffix array.

Suffixes that share a prefix form an interval of the suffix array, and these intervals nest like the
nodes of a suffix tree (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval's longest common prefix
(LCP) cannot be extended to the right. It is a maximal repeat if the interval is also left-diverse,
meaning its suffixes are not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.batches import (
    PackedTexts,
    lengths_to_offsets,
    concat_ranges,
    iter_run_bounds,
)

_START = -1
_ROW_BATCH_SIZE = 4096
_OCCURRENCE_BATCH_SIZE = 1 << 16


class Repeats(NamedTuple):
    """A batch of repeats: their lengths, occurrence counts and flattened occurrence positions."""

    lengths: np.ndarray
    counts: np.ndarray
    positions: np.ndarray

    @property
    def earliest(self) -> np.ndarray:
        return np.minimum.reduceat(self.positions, lengths_to_offsets(self.counts)[:-1])


def find_maximal_repeats(texts: PackedTexts, min_length: int) -> Iterator[Repeats]:
    """Yield all maximal repeats and their positions in ``texts.data``, in bounded batches.

    Repeats never cross string boundaries. Memory usage is proportional to the longest string's
    length times the number of suffixes, so this is intended for many short strings.
    """
    suffixes, lcp, prev_bytes = _build_enhanced_suffix_array(texts, min_length)
    left_differs = (lcp > 0) & (
        (prev_bytes != np.roll(prev_bytes, 1)) | (prev_bytes == _START)
    )

    # Skip trees whose suffixes all have the same preceding byte: they lie inside a longer repeat.
    tree_ids = np.cumsum(lcp == 0)
    scan_mask = np.bincount(tree_ids, left_differs)[tree_ids] > 0
    intervals = _iter_left_diverse_intervals(
        lcp[scan_mask].tolist(), np.cumsum(left_differs[scan_mask]).tolist()
    )
    lengths, starts, ends = np.array(list(intervals), np.int64).reshape(-1, 3).T
    suffixes = suffixes[scan_mask]
    counts = ends - starts
    for batch in starmap(
        slice, iter_run_bounds(np.cumsum(counts) // _OCCURRENCE_BATCH_SIZE)
    ):
        yield Repeats(
            lengths[batch],
            counts[batch],
            suffixes[concat_ranges(starts[batch], counts[batch])],
        )


def _iter_left_diverse_intervals(
    lcp: list[int], change_counts: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Walk the interval tree bottom-up, yielding the depth and bounds of left-diverse intervals.

    ``change_counts`` is the cumulative number of changes in the preceding byte, up to each suffix.
    """
    stack = [(0, 0)]
    for end, depth in enumerate([*lcp[1:], 0], start=1):
        start = end - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            if change_counts[end - 1] > change_counts[start]:
                yield length, start, end
        if depth > stack[-1][0]:
            stack.append((depth, start))


def _build_enhanced_suffix_array(
    texts: PackedTexts, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array, LCP array and preceding bytes for suffixes >= ``min_length`` bytes.

    Each LCP value is relative to the previous suffix, and is set to 0 if below ``min_length``.
    """
    width = int(texts.lengths.max())
    padded = np.zeros((len(texts), 2 * width + 4), np.uint8)
    padded[np.arange(padded.shape[1]) < texts.lengths[:, None]] = texts.data
    counts = np.maximum(texts.lengths - min_length + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    offsets = concat_ranges(np.zeros_like(counts), counts)
    suffix_lengths = texts.lengths[text_indices] - offsets

    # Append the length as a tie-breaker, so a suffix sorts before the same bytes followed by zeros.
    sort_keys = sliding_window_view(padded, width + 4, axis=1)[text_indices, offsets]
    sort_keys[:, width:] = suffix_lengths.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(sort_keys.view(f"V{width + 4}")[:, 0])

    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _ROW_BATCH_SIZE):
        batch_indices = order[start - 1 : start + _ROW_BATCH_SIZE]
        batch_keys = sort_keys[batch_indices]
        mismatches = batch_keys[1:] != batch_keys[:-1]
        mismatches[:, width] = True
        max_lcp = np.minimum(
            suffix_lengths[batch_indices[1:]], suffix_lengths[batch_indices[:-1]]
        )
        lcp[start : start + _ROW_BATCH_SIZE] = np.minimum(
            mismatches.argmax(axis=1), max_lcp
        )
    lcp[lcp < min_length] = 0

    suffixes = (texts.offsets[text_indices] + offsets)[order]
    prev_bytes = np.where(
        offsets[order] > 0, texts.data[suffixes - 1].astype(np.int16), _START
    )
    return suffixes, lcp, prev_bytes
