"""Prefilter texts to the parts that may be duplicated in another text, without shuffling the bytes.

Equal windows have equal anchors, so a segment whose anchor appears in no other text cannot contain
a duplicate. To find such segments, each one emits a 16-byte tag record to its anchor's bucket. A
record stores only half of the anchor and an approximate position, which can cause false positives
but never false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, struct, substring, zip_with

from stockfeed.llm.suffix_dedup.buckets import (
    BucketedRecords,
    BucketPlan,
    map_buckets,
    has_rivals,
)
from stockfeed.llm.suffix_dedup.stretches import segment_texts, max_segment_windows
from stockfeed.operators.evaluation import let
from stockfeed.storage.workspace import materialize

# A record stores the *cell* where its segment starts. A cell spans ``max_segment_windows`` windows.
_TAG_RECORD_DTYPE = np.dtype([("owner", "<i8"), ("tag", "<u4"), ("cell", "<i4")])
# Hot anchors are salted across buckets and cannot be compared locally, so their tag always passes.
_HOT_TAG = 0


def find_candidate_parts(
    texts: DataFrame, width: int, bucket_plan: BucketPlan, path: str
) -> DataFrame:
    """Return parts of the full ``texts``, in the same schema, covering each duplicate window once.

    Their positions are materialized at ``path``, which frees the tag shuffle before the text join.
    """
    runs = materialize(
        _merge_cell_runs(_find_candidate_cells(texts, width, bucket_plan)), path
    )
    cell_size = max_segment_windows(width)
    overlap = cell_size + width - 2

    def extract_parts(content: Column) -> Column:
        def extract_part(first: Column, last: Column) -> Column:
            part_bytes = substring(
                content, first * cell_size + 1, (last - first + 1) * cell_size + overlap
            )
            return struct(
                (first * cell_size).alias("offset"), part_bytes.alias("bytes")
            )

        return zip_with("firsts", "lasts", extract_part)

    return (
        texts.withColumn("owner", expr("doc_id ^ text_hash"))
        .join(runs, "owner")
        .select("doc_id", "text_hash", inline(let(col("bytes"), extract_parts)))
    )


def _find_candidate_cells(
    texts: DataFrame, width: int, bucket_plan: BucketPlan
) -> DataFrame:
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(bucket_plan)

    def emit_tag_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[BucketedRecords]:
        for segments in segment_texts(batches, width):
            owners = (
                segments.texts["doc_id"].to_numpy()
                ^ segments.texts["text_hash"].to_numpy()
            )
            records = np.empty(len(segments.anchors), _TAG_RECORD_DTYPE)
            records["owner"] = owners[segments.rows]
            # The low bits select the bucket, and the high bits of a minimum hash are mostly zero.
            records["tag"] = segments.anchors >> np.uint64(16)
            records["tag"][
                broadcast_plan.value.pieces_of(segments.anchors) > 1
            ] = _HOT_TAG
            records["cell"] = segments.starts // max_segment_windows(width)
            yield records, broadcast_plan.value.of(segments)

    return map_buckets(
        texts, emit_tag_records, _filter_shared_tags, "owner bigint, cell int"
    )


def _filter_shared_tags(packed: np.ndarray) -> pa.Table:
    records = packed.view(_TAG_RECORD_DTYPE)
    records = records.compress(
        _is_duplicated(records["tag"]) | (records["tag"] == _HOT_TAG)
    )
    records = records.compress(
        has_rivals(records["tag"], records["owner"]) | (records["tag"] == _HOT_TAG)
    )
    return pa.table({name: records[name].copy() for name in ("owner", "cell")})


def _is_duplicated(tags: np.ndarray) -> np.ndarray:
    """Flag duplicate tags. Most are unique, so sorting with indices is faster than hashing."""
    indexed = np.column_stack([np.arange(len(tags), dtype="<u4"), tags])
    indexed.view("<u8").sort(axis=0)
    indices, sorted_tags = indexed.T
    pairs = np.flatnonzero(sorted_tags[1:] == sorted_tags[:-1])
    is_duplicate = np.zeros(len(tags), bool)
    is_duplicate[indices[pairs]] = is_duplicate[indices[pairs + 1]] = True
    return is_duplicate


def _merge_cell_runs(cells: DataFrame) -> DataFrame:
    """Merge each owner's consecutive cells into runs bounded by ``firsts`` and ``lasts``.

    Cells are packed into 64-bit bitmaps for the shuffle.
    """
    bitmaps = cells.groupBy("owner", expr("cell & -64 AS base")).agg(
        expr("bit_or(shiftleft(1L, cell & 63)) AS bits")
    )
    unpacked = (
        "filter(sequence(base, base + 63), cell -> getbit(bits, cell - base) = 1)"
    )
    sorted_cells = expr(f"sort_array(flatten(collect_list({unpacked}))) AS cells")
    return (
        bitmaps.groupBy("owner")
        .agg(sorted_cells)
        .selectExpr(
            "owner",
            "filter(cells, (cell, at) -> get(cells, at - 1) IS DISTINCT FROM cell - 1) AS firsts",
            "filter(cells, (cell, at) -> get(cells, at + 1) IS DISTINCT FROM cell + 1) AS lasts",
        )
    )
