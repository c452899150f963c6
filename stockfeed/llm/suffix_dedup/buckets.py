"""Partition records into buckets by anchor.

There are many small records, so they are packed into one binary block per *bucket* for the shuffle.
The number of buckets scales with the corpus size, so that each bucket fits in a task's memory.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from stockfeed.llm.batches import binary_array, flat_bytes
from stockfeed.llm.suffix_dedup.stretches import SegmentBatch, segment_texts
from stockfeed.session import get_shuffle_partitions
from stockfeed.storage.workspace import checkpoint, ship_package

SEGMENTS_PER_BUCKET = 100_000

# Sampling only affects load balancing, never the results.
_BALANCING_SAMPLE = 0.05
_HOT_ANCHOR_MIN_COUNT = 50
_MAX_HOT_ANCHORS = 1_000_000

_PACKED_BYTES = 16 << 20

# Parallel arrays of records and their bucket ids.
BucketedRecords = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BucketPlan:
    """Assigns anchors to ``count`` buckets, salting hot anchors to reduce skew.

    ``crowded`` holds the sorted hot anchors, and ``pieces`` the number of salt values for each.
    """

    count: int
    crowded: np.ndarray
    pieces: np.ndarray

    def pieces_of(self, anchors: np.ndarray) -> np.ndarray:
        if not self.crowded.size:
            return np.ones_like(anchors)
        indices = np.searchsorted(self.crowded[:-1], anchors)
        return np.where(self.crowded[indices] == anchors, self.pieces[indices], 1)

    def of(self, segments: SegmentBatch) -> np.ndarray:
        # Use the smallest dtype, since NumPy sorts short integers in linear time.
        return (self.salted(segments) % self.count).astype(
            np.min_scalar_type(self.count)
        )

    def salted(self, segments: SegmentBatch) -> np.ndarray:
        """Return the segments' anchors, with a salt added to each hot anchor."""
        anchors = segments.anchors.copy()
        salt_counts = self.pieces_of(anchors)
        hot_indices = np.flatnonzero(salt_counts > 1)
        # Adding the partition id spreads even identical rows, and is stable across task retries.
        doc_ids = segments.texts["doc_id"].to_numpy()[segments.rows[hot_indices]]
        salt_seeds = (
            doc_ids + segments.starts[hot_indices] + TaskContext.get().partitionId()
        )
        anchors[hot_indices] += salt_seeds.view(np.uint64) % salt_counts[hot_indices]
        return anchors


def plan_buckets(texts: DataFrame, width: int, shares: int) -> BucketPlan:
    """Choose the bucket count per shard, and find hot anchors that would exceed half a bucket."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in segment_texts(batches, width):
            yield pa.record_batch({"anchor": segments.anchors.view(np.int64)})

    ship_package(texts.sparkSession)
    sample = texts.sample(_BALANCING_SAMPLE, seed=0).mapInArrow(
        extract_anchors, "anchor bigint"
    )
    # Anchors that are too rare to be hot are aggregated under a null key.
    frequent_anchor = when(col("count") > _HOT_ANCHOR_MIN_COUNT, col("anchor")).alias(
        "anchor"
    )
    anchor_counts = sample.groupBy("anchor").count()
    counts = checkpoint(
        anchor_counts.groupBy(frequent_anchor).agg(F.sum("count").alias("count"))
    )
    samples_per_shard = (counts.agg(F.sum("count")).first()[0] or 0) / shares
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * max(
        math.ceil(
            samples_per_shard / _BALANCING_SAMPLE / SEGMENTS_PER_BUCKET / n_partitions
        ),
        1,
    )
    split_size = max(samples_per_shard / n_buckets / 2, _HOT_ANCHOR_MIN_COUNT)
    hot_counts = counts.dropna().where(col("count") > split_size)
    top_counts = hot_counts.orderBy(desc("count")).limit(_MAX_HOT_ANCHORS)
    hot_anchors, sizes = (
        column.to_numpy().view(np.uint64) for column in top_counts.toArrow().columns
    )
    order = np.argsort(hot_anchors)
    return BucketPlan(
        n_buckets,
        hot_anchors[order],
        np.ceil(sizes[order] / split_size).astype(np.uint64),
    )


def map_buckets(
    texts: DataFrame,
    assign_buckets: Callable[[Iterator[pa.RecordBatch]], Iterator[BucketedRecords]],
    process_bucket: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle records from ``assign_buckets`` and run ``process_bucket`` on each bucket's bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_pack_blocks, _buffer_parts(assign_buckets(batches)))

    def unpack_and_process(blocks: pa.Table) -> pa.Table:
        return process_bucket(flat_bytes(blocks["block"].combine_chunks())[0])

    blocks = texts.mapInArrow(pack, "bucket int, block binary")
    partitioned = blocks.repartitionById(
        get_shuffle_partitions(texts.sparkSession), "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(unpack_and_process, schema)


def has_rivals(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose key occurs in more than one document."""
    encoded_keys = pa.array(keys).dictionary_encode()
    indices = encoded_keys.indices.to_numpy()
    return (
        np.bincount(indices, doc_ids > min_per_key(encoded_keys, doc_ids))[indices] > 0
    )


def min_per_key(keys: pa.Array, values: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum value among rows with the same key."""
    encoded_keys = keys.dictionary_encode()
    min_values = np.full(len(encoded_keys.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(
        min_values, encoded_keys.indices.to_numpy(), np.ascontiguousarray(values)
    )
    return min_values[encoded_keys.indices.to_numpy()]


def _buffer_parts(parts: Iterator[BucketedRecords]) -> Iterator[list[BucketedRecords]]:
    buffer, buffered_bytes = [], 0
    for records, bucket_ids in parts:
        buffer.append((records, bucket_ids))
        buffered_bytes += records.nbytes
        if buffered_bytes >= _PACKED_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _pack_blocks(parts: list[BucketedRecords]) -> pa.RecordBatch:
    # View records as raw bytes so that NumPy copies them whole instead of field by field.
    records = np.concatenate([part.view(f"V{part.itemsize}") for part, _ in parts])
    bucket_ids = np.concatenate([ids for _, ids in parts])
    order = np.argsort(bucket_ids, kind="stable")
    sorted_ids = bucket_ids[order].astype(np.int32)
    bucket_starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    offsets = np.append(bucket_starts, len(order)) * records.itemsize
    blocks = binary_array(records.take(order).view(np.uint8), offsets)
    return pa.record_batch({"bucket": sorted_ids[bucket_starts], "block": blocks})
