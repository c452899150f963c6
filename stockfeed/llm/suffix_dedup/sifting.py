"""Rank whole segments to find duplicates, then trim the rest to their candidate windows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockfeed.llm.batches import (
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from stockfeed.llm.suffix_dedup import prefix_doubling
from stockfeed.llm.suffix_dedup.buckets import BucketPlan, has_rivals
from stockfeed.llm.suffix_dedup.stretches import (
    segment_texts,
    segment_bytes,
    segment_dtype,
    substring_hashes,
)
from stockfeed.session import get_shuffle_partitions
from stockfeed.storage.workspace import materialize

_LOCATION_COLUMNS = ("doc_id", "text_hash", "start", "size")
_SEGMENT_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, size int, anchor bigint, bytes binary"
)


def extract_segments(
    texts: DataFrame, width: int, bucket_plan: BucketPlan, shard: int, num_shards: int
) -> DataFrame:
    """Return one row per segment in ``shard``, with its ``salted`` anchor and ``bucket``."""
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(bucket_plan)

    def emit_segment_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in segment_texts(batches, width, shard, num_shards):
            salted = broadcast_plan.value.salted(segments)
            bucket = (salted % broadcast_plan.value.count).astype(np.int32)
            is_hot = broadcast_plan.value.pieces_of(segments.anchors) > 1
            bucket_columns = {
                "salted": salted.view(np.int64),
                "bucket": bucket,
                "is_crowded": is_hot,
            }
            yield pa.record_batch(
                _records_to_columns(segments.stretches(width)) | bucket_columns
            )

    return texts.mapInArrow(
        emit_segment_rows,
        f"{_SEGMENT_SCHEMA}, salted bigint, bucket int, is_crowded boolean",
    )


def classify_segments(
    segments: DataFrame, width: int, seed_bytes: int, bucket_plan: BucketPlan, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of duplicate segments, and the rest trimmed to candidate windows.

    A window is a candidate if another document has a window with the same anchor and the same
    initial ranks at both ends.
    """
    spark = segments.sparkSession
    broadcast_plan = spark.sparkContext.broadcast(bucket_plan)
    rank_bytes = prefix_doubling.prefix_lengths(width, seed_bytes)[0]

    def trim_to_candidates(bucket: pa.Table) -> pa.Table:
        # Deduplicate, since duplicate input rows produce identical segments.
        distinct = bucket.group_by(bucket.column_names, use_threads=False).aggregate([])
        records = _table_to_records(distinct, width)
        # Hot anchors are salted across buckets, so assume they have a match in another bucket.
        is_hot = broadcast_plan.value.pieces_of(records["anchor"]) > 1
        trimmed = _trim_unique_windows(records.compress(~is_hot), width, rank_bytes)
        return pa.table(
            _records_to_columns(np.concatenate([trimmed, records.compress(is_hot)]))
        )

    ranked = prefix_doubling.repeated_stretches(segments, width, seed_bytes)
    payload_exprs = (
        f"if(is_copy, NULL, {name}) AS {name}" for name in ("anchor", "bytes", "bucket")
    )
    materialized = materialize(
        ranked.selectExpr(*_LOCATION_COLUMNS, *payload_exprs), path
    )
    remaining = materialized.where("bucket IS NOT NULL").repartitionById(
        get_shuffle_partitions(spark), "bucket"
    )
    duplicates = materialized.where("bucket IS NULL").select(*_LOCATION_COLUMNS)
    return duplicates, remaining.groupBy("bucket").applyInArrow(
        trim_to_candidates, _SEGMENT_SCHEMA
    )


def _trim_unique_windows(
    segments: np.ndarray, width: int, rank_bytes: int
) -> np.ndarray:
    """Trim each segment's leading and trailing windows that an initial rank proves unique."""
    max_bytes = segments["bytes"].shape[1]
    padded = np.pad(segments["bytes"].ravel(), (0, max_bytes + 8))
    initial_ranks = substring_hashes(padded, rank_bytes)
    windows = concat_ranges(
        np.arange(len(segments)) * max_bytes, segments["size"] - width + 1
    )
    for offset in (0, width - rank_bytes):
        rows = windows // max_bytes
        ranks = initial_ranks[windows + offset] + segments["anchor"][rows]
        windows = windows[has_rivals(ranks, segments["doc_id"][rows])]

    rows, first_indices, counts = np.unique(
        windows // max_bytes, return_index=True, return_counts=True
    )
    low = windows[first_indices]
    high = windows[first_indices + counts - 1]
    trimmed = segments.take(rows)
    trimmed["start"] += low % max_bytes
    trimmed["size"] = high - low + width
    trimmed["bytes"] = segment_bytes(padded, low, high - low + 1, width)
    return trimmed


def _records_to_columns(segments: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    data = segments["bytes"][_content_mask(segments)]
    content = binary_array(data, sizes_to_offsets(segments["size"]))
    locations = {name: segments[name].copy() for name in _LOCATION_COLUMNS}
    return locations | {"anchor": segments["anchor"].astype(np.int64), "bytes": content}


def _table_to_records(table: pa.Table, width: int) -> np.ndarray:
    segments = np.zeros(table.num_rows, segment_dtype(width))
    for name in (*_LOCATION_COLUMNS, "anchor"):
        segments[name] = table[name].to_numpy()
    segments["bytes"][_content_mask(segments)] = flat_bytes(
        table["bytes"].combine_chunks()
    )[0]
    return segments


def _content_mask(segments: np.ndarray) -> np.ndarray:
    return (
        np.arange(segments["bytes"].shape[1], dtype=np.int32)
        < segments["size"][:, None]
    )
