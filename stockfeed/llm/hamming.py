"""Exact Hamming-distance matching of 64-bit fingerprints using multi-index hashing.

See Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012). Fingerprints
within the distance threshold are within a smaller radius in at least one segment. Each segment is
indexed by value and probed with a small Hamming ball, then candidates are verified on all 64 bits.

Segments are wide, so few unrelated fingerprints collide even among billions. To keep the balls
small, the index and probe sides each enumerate half of the radius (meet in the middle).
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    count,
    expr,
    posexplode,
    shiftrightunsigned,
)

from stockfeed.llm.batches import split_by_size
from stockfeed.operators.skew import join_summary
from stockfeed.storage.workspace import checkpoint, ship_package

BLOCK_SIZE = 256

# Block pairs that need more comparisons than this skip the prefilter in the join task.
_PAIRS_SCREENED = 256
_PAIRS_PER_STEP = 1 << 20
_MAX_BUFFERED_EDGES = 1 << 20
_BUCKET_KEYS = ["segment", "value"]


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int


def plan_segments(max_distance: int, num_segments: int) -> list[Segment]:
    """Split 64 bits so any pair within ``max_distance`` is within at least one segment's radius."""
    if not 2 <= num_segments <= 64:
        raise ValueError("there must be from 2 to 64 segments")
    bounds = pairwise(64 * i // num_segments for i in range(num_segments + 1))
    return [
        Segment(low, high - low, (max_distance - i) // num_segments)
        for i, (low, high) in enumerate(bounds)
        if i <= max_distance
    ]


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all pairs within ``max_distance``.

    ``fingerprints_df`` is a single column of distinct values. Large buckets are split into blocks of
    about ``block_size``, and block pairs are rebalanced across tasks. Each task returns a spanning
    forest of the close pairs it finds, so a dense component does not produce one row per pair.
    """
    ship_package(fingerprints_df.sparkSession)
    segments = plan_segments(max_distance, num_segments)
    blocks_df = checkpoint(
        _build_blocks(fingerprints_df.toDF("fingerprint"), segments, block_size)
    )
    index_df = _replicate_to_neighbours(
        blocks_df, [_hamming_ball_masks(seg.width, seg.radius // 2) for seg in segments]
    )
    probes_df = _replicate_to_neighbours(
        blocks_df,
        [_hamming_ball_masks(seg.width, (seg.radius + 1) // 2) for seg in segments],
    )
    # To avoid duplicate matches, the larger value probes and flips the higher of the differing bits.
    join_condition = expr(
        "a.segment = b.segment AND a.meeting = b.meeting AND a.flips & b.flips = 0 "
        "AND (a.flips > b.flips OR a.flips = b.flips AND a.block <= b.block)"
    )
    matches_df = (
        probes_df.where("meeting <= value")
        .alias("a")
        .join(index_df.alias("b"), join_condition)
    )
    within_distance = f"bit_count(x ^ y) BETWEEN 1 AND {max_distance}"
    prefilter = (
        f"size(a.members) * size(b.members) > {_PAIRS_SCREENED} "
        f"OR exists(a.members, x -> exists(b.members, y -> {within_distance}))"
    )
    candidates_df = matches_df.where(prefilter).selectExpr(
        "a.members AS a", "b.members AS b"
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return candidates_df.hint("rebalance").mapInArrow(verify, "a bigint, b bigint")


def _build_blocks(
    fingerprints_df: DataFrame, segments: list[Segment], block_size: int
) -> DataFrame:
    segment_values = [
        shiftrightunsigned("fingerprint", seg.shift).bitwiseAND((1 << seg.width) - 1)
        for seg in segments
    ]
    entries_df = fingerprints_df.select(
        "fingerprint", posexplode(array(*segment_values)).alias(*_BUCKET_KEYS)
    )
    block_counts_df = entries_df.groupBy(_BUCKET_KEYS).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return (
        join_summary(
            entries_df, block_counts_df.where("blocks > 1"), _BUCKET_KEYS, "left"
        )
        .groupBy(
            *_BUCKET_KEYS,
            expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS block"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )


def _hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bits = [1 << position for position in range(width)]
    return [
        sum(set_bits)
        for size in range(radius + 1)
        for set_bits in combinations(bits, size)
    ]


def _replicate_to_neighbours(
    blocks_df: DataFrame, segment_masks: list[list[int]]
) -> DataFrame:
    """Replicate each block to every value in its segment's Hamming ball."""
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in segment_masks
    )
    exploded_df = blocks_df.withColumn(
        "flips", expr(f"explode(array({masks_sql})[segment])")
    )
    return exploded_df.withColumn("meeting", expr("value ^ flips"))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    forest = np.empty((2, 0), np.int64)
    for batch in batches:
        left_sizes, right_sizes = (
            blocks.value_lengths().to_numpy() for blocks in batch.columns
        )
        for chunk in split_by_size(left_sizes * right_sizes, _PAIRS_PER_STEP):
            close_pairs = _find_close_pairs(*batch[chunk].columns, max_distance)
            forest = _spanning_forest(np.hstack([forest, close_pairs]))
            if forest.shape[1] > _MAX_BUFFERED_EDGES:
                yield pa.record_batch(list(forest), names=["a", "b"])
                forest = forest[:, :0]
    yield pa.record_batch(list(forest), names=["a", "b"])


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> np.ndarray:
    candidates = right.take(left.value_parent_indices())
    a = np.repeat(left.flatten().to_numpy(), candidates.value_lengths().to_numpy())
    b = candidates.flatten().to_numpy()
    is_close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    return np.stack([a[is_close], b[is_close]])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
