"""Find and remove the duplicate spans in each document."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lead,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from stockfeed.llm.corpus import raw_text_bytes, unique_column_name
from stockfeed.llm.suffix_dedup.buckets import plan_buckets
from stockfeed.llm.suffix_dedup.prefix_doubling import SEED_BYTES, repeated_windows
from stockfeed.llm.suffix_dedup.screening import find_candidate_parts
from stockfeed.llm.suffix_dedup.sifting import classify_segments, extract_segments
from stockfeed.operators.evaluation import let
from stockfeed.storage.files import FileSystem
from stockfeed.storage.workspace import materialize, get_shared_folder

MIN_BYTES = 50
PASSES = 5

_NO_SPANS = "CAST(array() AS array<struct<start: int, end: int>>)"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    passes: int = PASSES,
    seed_bytes: int = SEED_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matching uses the input's UTF-8 bytes and never crosses documents. Adds ``removed_spans``, the
    maximal removed byte ranges from ``start`` to ``end`` (exclusive); ``kept_bytes``, the remaining
    bytes; and ``kept_text``, those bytes decoded with U+FFFD wherever a span split a character.

    Nothing is removed from null, empty or short text. Rows that share an id are not deduplicated
    against each other, and rows with a null id are never matched. Invalid UTF-8 is matched as is.

    Segments are several times larger than the text they cover, so they are shuffled one shard at a
    time. There are ``passes`` shards if all text is a duplicate candidate, and proportionally fewer
    otherwise. More passes use less disk but read more. ``seed_bytes`` is the maximum prefix length
    of an initial rank. Neither setting affects the result.
    """
    if min(min_bytes, passes) < 1:
        raise ValueError("min_bytes and passes must be at least 1")
    key_cols = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
    content = raw_text_bytes()
    text_cols = [lit(0).alias("offset"), content.alias("bytes")]
    texts = docs.where("doc_id IS NOT NULL").select(*key_cols, *text_cols)
    shared_folder = get_shared_folder(docs.sparkSession)
    with FileSystem(docs.sparkSession, shared_folder).scratch(shared_folder) as folder:
        repeats = _find_repeats(texts, min_bytes, passes, seed_bytes, folder)
        spans = materialize(_merge_spans(repeats, min_bytes))

    join_key = unique_column_name(docs, "row_key")
    spans_col = unique_column_name(docs, "spans")
    keyed_spans = spans.select(
        struct("doc_id", "text_hash").alias(join_key), col("spans").alias(spans_col)
    )
    return (
        docs.withColumn(join_key, struct(*key_cols))
        .join(keyed_spans, join_key, "left")
        .withColumn("removed_spans", coalesce(spans_col, expr(_NO_SPANS)))
        .withColumn("kept_bytes", let(content, _remove_spans))
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
        .drop(join_key, spans_col)
    )


def _find_repeats(
    texts: DataFrame, width: int, passes: int, seed_bytes: int, folder: str
) -> DataFrame:
    """Return the ``start`` and ``size`` of the duplicate span in each segment that has one."""
    bucket_plan = plan_buckets(texts, width, passes)
    candidates = materialize(
        find_candidate_parts(texts, width, bucket_plan, folder), folder
    )
    n_shards = min(
        math.ceil(passes * (_total_bytes(candidates) + 1) / (_total_bytes(texts) + 1)),
        passes,
    )
    shards = (
        extract_segments(candidates, width, bucket_plan, i, n_shards)
        for i in range(n_shards)
    )
    classified = [
        classify_segments(shard, width, seed_bytes, bucket_plan, folder)
        for shard in shards
    ]
    duplicates, unresolved = (
        reduce(DataFrame.union, dfs) for dfs in zip(*classified, strict=True)
    )
    return duplicates.unionByName(
        repeated_windows(unresolved, width, folder, seed_bytes)
    )


def _total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(length("bytes"))).first()[0] or 0


def _merge_spans(repeats: DataFrame, width: int) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Spans are never nested, so sorting by start also sorts by end.
    """
    # Spans that start in the same ``width``-byte bin overlap, so they can be merged without a sort.
    merged = (
        repeats.repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash", expr(f"start div {width} AS cell"))
        .agg(F.min("start").alias("start"), expr("max(start + size) AS end"))
    )
    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    start, end = col("start"), col("end")
    boundaries = merged.select(
        "doc_id",
        "text_hash",
        when(start <= lag(end).over(doc_window), None).otherwise(start).alias("start"),
        when(end >= lead(start).over(doc_window), None).otherwise(end).alias("end"),
    )
    return (
        boundaries.dropna(how="all", subset=["start", "end"])
        .groupBy("doc_id", "text_hash")
        .agg(*(sort_array(collect_list(name)).alias(name) for name in ("start", "end")))
        .select("doc_id", "text_hash", arrays_zip("start", "end").alias("spans"))
    )


def _remove_spans(content: Column) -> Column:
    starts = array_prepend("removed_spans.end", 0)
    ends = array_append("removed_spans.start", length(content))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(content, start + 1, end - start)
    )
    # array_join only accepts strings. Casting to string and back preserves every byte.
    return array_join(gaps.cast("array<string>"), "").cast("binary")
