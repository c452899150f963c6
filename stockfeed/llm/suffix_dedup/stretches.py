"""Split texts into overlapping segments so that segments with equal windows share an anchor.

A *window* is any ``width``-byte substring of a text. Its *anchor* (minimizer) is the minimum hash
over its substrings of about two thirds that length, so it depends only on the window; see Schleimer
et al., "Winnowing" (SIGMOD 2003). A *segment* covers consecutive windows with the same anchor.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from stockfeed.llm.batches import (
    SLICE_BYTES,
    split_by_size,
    flat_bytes,
    sizes_to_offsets,
)

# Hashing this many windows at a time keeps the arrays in the CPU cache.
_WINDOWS_PER_STEP = 15_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def max_segment_windows(width: int) -> int:
    """Return the maximum number of windows in a segment."""
    return width // 3 + 1


def segment_dtype(width: int) -> np.dtype:
    """Return the dtype of a fixed-size segment record. ``bytes`` is zero-padded past ``size``."""
    location_fields = [
        ("doc_id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
    ]
    max_bytes = width + max_segment_windows(width) - 1
    return np.dtype(
        [("anchor", "<u8"), *location_fields, ("bytes", "u1", (max_bytes,))]
    )


class SegmentBatch(NamedTuple):
    """A batch of ``texts`` with each segment's row, start in that row, window count and anchor."""

    texts: pa.RecordBatch
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def stretches(self, width: int) -> np.ndarray:
        """Return the segments as records, with their bytes and document-relative ``start``."""
        data, offsets = flat_bytes(self.texts["bytes"])
        positions = offsets[self.rows] + self.starts
        records = np.empty(len(self.rows), segment_dtype(width))
        records["anchor"] = self.anchors
        records["doc_id"] = self.texts["doc_id"].to_numpy()[self.rows]
        records["text_hash"] = self.texts["text_hash"].to_numpy()[self.rows]
        records["start"] = self.texts["offset"].to_numpy()[self.rows] + self.starts
        records["size"] = self.windows + width - 1
        records["bytes"] = segment_bytes(
            _pad_bytes(data, width), positions, self.windows, width
        )
        return records


def segment_texts(
    batches: Iterator[pa.RecordBatch], width: int, shard: int = 0, num_shards: int = 1
) -> Iterator[SegmentBatch]:
    """Yield the segments whose anchors belong to ``shard``, one of ``num_shards`` disjoint shards.

    Input rows must have non-null ``doc_id``, ``text_hash``, ``offset`` and ``bytes``, which holds
    the document's content starting at that offset.
    """
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["bytes"]).to_numpy(), SLICE_BYTES
        ):
            yield _segment_slice(batch[row_slice], width, shard, num_shards)


def segment_bytes(
    padded: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return zero-padded ``bytes`` for segments with the given ``starts`` and ``window_counts``."""
    max_windows = max_segment_windows(width)
    max_bytes = width + max_windows - 1
    content = sliding_window_view(padded, max_bytes)[starts]
    content *= np.tri(max_windows, max_bytes, width - 1, np.uint8).take(
        window_counts - 1, axis=0
    )
    return content


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position. Requires seven trailing bytes of padding."""
    word_bytes = min(length, 8)
    # The shift drops a word's excess bytes from the product.
    factor = _MULTIPLIER << np.uint64(64 - 8 * word_bytes)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    words *= factor
    words ^= words >> np.uint64(32)
    return _extend_span(words, word_bytes, length, _combine_hashes)


def _pad_bytes(data: np.ndarray, width: int) -> np.ndarray:
    return np.pad(data, (0, width + max_segment_windows(width) + 7))


def _segment_slice(
    texts: pa.RecordBatch, width: int, shard: int, num_shards: int
) -> SegmentBatch:
    data, offsets = flat_bytes(texts["bytes"])
    max_windows = max_segment_windows(width)
    padded = _pad_bytes(data, width)

    window_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    starts, anchors = _anchor_runs(padded, np.append(offsets, window_limits), width)
    selected = np.flatnonzero(_assign_shards(anchors, num_shards) == shard)
    ends = np.append(starts, len(data))[selected + 1]
    starts = starts[selected]
    anchors = anchors[selected]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))

    # Only periodic text has runs over max_windows. Split them so the segments can be deduplicated.
    counts = np.where(
        starts < window_limits[rows], -((starts - ends) // max_windows), 0
    )
    runs = np.repeat(np.arange(len(counts)), counts)
    starts = starts[runs] + max_windows * (
        np.arange(len(runs)) - sizes_to_offsets(counts)[runs]
    )
    rows = rows[runs]
    window_counts = np.minimum(ends[runs] - starts, max_windows)
    return SegmentBatch(
        texts, rows, starts - offsets[rows], window_counts, anchors[runs]
    )


def _assign_shards(anchors: np.ndarray, num_shards: int) -> np.ndarray:
    """Map anchors to shards by their low 32 bits, which stay uniform in a minimum of hashes."""
    scaled = anchors & np.uint64(0xFFFFFFFF)
    scaled *= np.uint64(num_shards)
    scaled >>= np.uint64(32)
    return scaled


def _anchor_runs(
    padded: np.ndarray, boundaries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows that share an anchor.

    Runs are also split at ``boundaries``, and the scan stops at the highest boundary.
    """
    count = boundaries.max()
    is_run_start = np.zeros(count + 1, bool)
    is_run_start[boundaries] = True
    run_starts = [np.empty(0, np.intp)]
    run_anchors = [np.empty(0, np.uint64)]
    for start in range(0, count, _WINDOWS_PER_STEP):
        end = min(start + _WINDOWS_PER_STEP, count)
        anchors = _anchors(padded[start : end + width + 7], width)[: end - start + 1]
        is_run_start[start + 1 : end + 1] |= anchors[1:] != anchors[:-1]
        local_starts = np.flatnonzero(is_run_start[start:end])
        run_starts.append(start + local_starts)
        run_anchors.append(anchors.take(local_starts))
    return np.concatenate(run_starts), np.concatenate(run_anchors)


def _anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor of every window. Requires seven trailing bytes of padding."""
    hashes = substring_hashes(data, width - max_segment_windows(width) + 1)
    return _extend_span(
        hashes,
        1,
        max_segment_windows(width),
        lambda left, right, _: np.minimum(left, right),
    )


def _extend_span(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Extend rolling aggregates over ``span`` positions to ``target_span`` by repeated doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:], span)
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    """Combine two hashes. Words are already mixed, so a one-bit shift per word encodes order."""
    combined = left << np.uint64(span // 8)
    combined += right
    return combined
