"""Rank suffixes by distributed prefix doubling with discarding.

See Manber and Myers, "Suffix Arrays" (SODA 1990), and Dementiev et al., "Better External Memory
Suffix Array Construction" (JEA 2008). A suffix's initial rank is its first few bytes. In each step
Spark sorts positions by the pair of their own rank and the rank at a fixed offset ahead. Runs of
equal pairs become the new ranks, for prefixes twice as long. Positions with a unique rank are
discarded. Iteration stops when none remain, or when the prefix length reaches the window width.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    expr,
    monotonically_increasing_id,
    substring,
)

from stockfeed.llm.sorted_runs import mark_runs
from stockfeed.llm.suffix_dedup.stretches import max_segment_windows
from stockfeed.session import get_shuffle_partitions
from stockfeed.storage.workspace import materialize

SEED_BYTES = 17

_CARRIED_COLUMNS = ["doc_id", "position"]


def prefix_lengths(width: int, seed_bytes: int = SEED_BYTES) -> list[int]:
    """Return the prefix lengths to rank, e.g. 13, 25 and 50, each at most twice the previous."""
    lengths = [-(-width // 2), width]
    while lengths[0] > max(seed_bytes, 1):
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def repeated_stretches(
    segments: DataFrame, width: int, seed_bytes: int = SEED_BYTES
) -> DataFrame:
    """Add ``is_copy``, true if a whole segment has the same rank as one in an earlier document.

    Only the first suffix is ranked. It needs just the ranks at multiples of each prefix length, so
    these are stored as columns. Ranks are only compared within a ``salted`` anchor, and all sorts
    share a single shuffle. An anchor's non-duplicate segments are dropped if they all come from one
    document, unless the anchor is hot (``is_crowded``) and so split across several salt values.
    """
    max_size = width + max_segment_windows(width) - 1
    length = prefix_lengths(max_size, seed_bytes)[1]
    sort_keys = [
        [substring("bytes", offset + 1, length)]
        for offset in range(0, max_size, length)
    ]
    ranked = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "salted"
    )
    while len(sort_keys) > 1:
        window_specs = enumerate(
            Window.partitionBy("salted").orderBy(key) for key in sort_keys
        )
        ranks = {
            f"rank_{length}_{i}": dense_rank().over(spec) for i, spec in window_specs
        }
        ranked, length = ranked.withColumns(ranks), 2 * length
        sort_keys = [list(ranks)[i : i + 2] for i in range(0, len(ranks), 2)]
    min_doc_id = F.min("doc_id").over(
        Window.partitionBy("salted", *sort_keys[0], "size")
    )
    over_non_duplicates = "(if(is_copy, NULL, doc_id)) OVER (PARTITION BY salted)"
    return (
        ranked.select(*segments.columns, (col("doc_id") > min_doc_id).alias("is_copy"))
        .selectExpr(
            "*", f"min{over_non_duplicates} < max{over_non_duplicates} AS has_rivals"
        )
        .where("is_copy OR has_rivals OR is_crowded")
    )


def repeated_windows(
    segments: DataFrame, width: int, folder: str, seed_bytes: int = SEED_BYTES
) -> DataFrame:
    """Find the span of each segment covered by windows that also occur in an earlier document.

    Returns ``doc_id``, ``text_hash``, ``start`` and ``size``. Ranks are materialized in ``folder``.
    """
    lengths = prefix_lengths(width, seed_bytes)
    steps = [next_length - length for length, next_length in pairwise(lengths)]
    # Give the segments global positions, each starting at a unique multiple of twice the width.
    origin = monotonically_increasing_id() * (2 * width)
    indexed_segments = materialize(segments.withColumn("origin", origin), folder)

    ranked = _rerank(_seed_pairs(indexed_segments, width, lengths[0], steps), folder)
    while (steps := steps[1:]) and not ranked.isEmpty():
        ranked = _rerank(_rank_pairs(ranked, width, steps), folder)

    duplicates = ranked.where("doc_id > head").selectExpr(
        f"int(position % {2 * width}) AS offset", "position - offset AS origin"
    )
    # All windows of a segment overlap, so the first and last duplicate windows cover the others.
    bounds = duplicates.groupBy("origin").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high")
    )
    return bounds.join(indexed_segments, "origin").selectExpr(
        "doc_id", "text_hash", "start + low AS start", f"high - low + {width} AS size"
    )


def _rerank(pairs: DataFrame, folder: str) -> DataFrame:
    key = [name for name in pairs.columns if name not in _CARRIED_COLUMNS]
    sorted_pairs = pairs.repartitionByRange(*key, "doc_id").sortWithinPartitions(
        *key, "doc_id"
    )
    return mark_runs(
        sorted_pairs, key, _CARRIED_COLUMNS, discard_unique=True, folder=folder
    )


def _seed_pairs(
    segments: DataFrame, width: int, length: int, steps: Sequence[int]
) -> DataFrame:
    """Build the first step's sort keys, where a pair of initial ranks is just a longer prefix.

    Ranks are only compared within an anchor. Sorting first by 32 bits of the anchor keeps a
    segment's rows together, which improves shuffle compression. The other 32 bits of ``lead`` come
    from the prefix hash, so Spark can order nearly all rows by a single long.
    """
    last_offset = f"size - {width} + {sum(steps[1:])}"
    return (
        segments.withColumn("offset", expr(f"explode(sequence(0, {last_offset}))"))
        .where(_is_needed("offset", f"size - {width} + 1", steps[1:]))
        .withColumn(
            "prefix", expr(f"substring(bytes, offset + 1, {length + steps[0]})")
        )
        .selectExpr(
            "doc_id",
            "origin + offset AS position",
            "shiftleft(anchor, 32) | shiftrightunsigned(xxhash64(prefix), 32) AS lead",
            "prefix",
        )
    )


def _rank_pairs(ranked: DataFrame, width: int, steps: Sequence[int]) -> DataFrame:
    """Pair each position's rank with the rank one step ahead, dropping incomplete pairs.

    Both ranks were sorted under the same anchor, so most pairs are combined before the shuffle.
    """
    offset = f"position % {2 * width} - distance"
    return (
        ranked.withColumn("distance", expr(f"explode(array(0, {steps[0]}))"))
        .where(_is_needed(offset, max_segment_windows(width), steps[1:]))
        .groupBy("doc_id", expr("position - distance AS position"))
        .agg(
            expr("max(if(distance = 0, run, NULL)) AS own_rank"),
            expr("max(if(distance > 0, run, NULL)) AS next_rank"),
        )
        .dropna()
    )


def _is_needed(
    offset: str, n_windows: int | str, remaining_steps: Sequence[int]
) -> str:
    """Build a SQL predicate for whether any window needs the rank at ``offset`` in later steps."""
    shifts = {0}
    for step in remaining_steps:
        shifts |= {shift + step for shift in shifts}
    return " OR ".join(
        f"{offset} - {shift} BETWEEN 0 AND {n_windows} - 1" for shift in sorted(shifts)
    )
