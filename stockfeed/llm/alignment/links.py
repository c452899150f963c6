"""Count token links across a corpus and use the counts to compute per-text alignment metrics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    concat,
    inline,
    lit,
    octet_length,
    posexplode,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from stockfeed.llm.alignment.groups import AlignedTexts, TokenizerPair
from stockfeed.llm.batches import (
    list_array,
    sizes_to_offsets,
    lookup_indices,
    make_sliced_udf,
    iter_slices,
)
from stockfeed.llm.corpus import unique_column_name, sanitized_text
from stockfeed.storage.workspace import checkpoint, ship_package

_METRICS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_LINK_COUNTS_SCHEMA = "identical array<bigint>, irregular array<struct<a_id: int, b_id: int, links: bigint>>"
_PAIR_COUNTS = pa.schema({"a_id": pa.int32(), "b_id": pa.int32(), "links": pa.int64()})


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the ``links`` per ``a_id`` and ``b_id`` across all texts, including duplicate rows.

    ``is_best`` is true if no other A id has more links to that B id. Most groups consist of one
    byte-identical token on each side. Each task counts those in a dense vector indexed by A id, so
    only the remaining (irregular) groups are shuffled as pairs.

    When two tokens end at the same offset, one is a suffix of the other. The row count is therefore
    roughly bounded by the total byte size of both vocabularies, regardless of the corpus.
    """
    ship_package(docs.sparkSession)
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)
    texts = docs.select(_space_prefixed_text())
    partial_counts = checkpoint(
        texts.mapInArrow(
            lambda batches: _count_links(batches, tokenizers_bc.value),
            _LINK_COUNTS_SCHEMA,
        )
    )

    irregular = (
        partial_counts.select(inline("irregular"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("links").alias("links"))
    )
    identity_lookup = pa.table(
        {"a_id": np.arange(len(tokenizers.identity)), "b_id": tokenizers.identity}
    )
    identical = (
        partial_counts.select(posexplode("identical").alias("a_id", "links"))
        .where("links > 0")
        .groupBy("a_id")
        .agg(F.sum("links").alias("links"))
        .join(broadcast(docs.sparkSession.createDataFrame(identity_lookup)), "a_id")
        .selectExpr("a_id", "int(b_id) AS b_id", "links")
    )
    is_best_expr = "links = max(links) OVER (PARTITION BY b_id) AS is_best"
    return identical.union(irregular).selectExpr("*", is_best_expr)


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, counts: DataFrame | None = None
) -> DataFrame:
    """Add each text's alignment ``groups`` and metrics, without shuffling texts or tokens.

    The text is prefixed with a space for A, to match the one B adds itself. Special token strings
    are treated as plain text. Groups are serialized as ``a1,a2|b1;a3|b2,b3`` and can be parsed with
    ``groups_as_lists``. The metrics are the token counts ``n_a`` and ``n_b``; ``n_groups`` and
    ``n_links``, which are equal; ``n_best``, the number of links that are the most frequent for
    their B id, including ties; and ``count_sum``, the sum of the links' counts.

    ``counts`` is the output of ``count_links``, computed from ``docs`` by default; missing pairs
    count as 0. A text that is null, empty or does not round-trip through B has no tokens: its
    metrics are 0 and its groups are empty. Every row is aligned regardless of its id.
    """
    spark = docs.sparkSession
    if counts is None:
        counts = count_links(docs, tokenizers)
    state_bc = spark.sparkContext.broadcast(
        (tokenizers, _LinkCounts(counts.toArrow(), tokenizers.identity))
    )

    def align_slice(texts: pa.Array) -> pa.StructArray:
        aligner, link_counts = state_bc.value
        return _summarize_alignment(aligner.align(texts), link_counts)

    schema = ", ".join(["groups string", *(f"{name} bigint" for name in _METRICS)])
    alignment_col = unique_column_name(docs, "alignment")
    return (
        docs.withColumn(
            alignment_col,
            make_sliced_udf(spark, align_slice, schema)(_space_prefixed_text()),
        )
        .withColumns({name: col(alignment_col)[name] for name in ("groups", *_METRICS)})
        .drop(alignment_col)
    )


def groups_as_lists(groups: Column | str) -> Column:
    """Parse serialized groups into an array of structs with ``a_ids`` and ``b_ids`` fields."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",") for side in (1, -1)
        )
        return struct(a_ids, b_ids).cast("struct<a_ids: array<int>, b_ids: array<int>>")

    return transform(array_remove(split(groups, ";"), ""), parse_group)


class _LinkCounts:
    """Link count lookup that indexes byte-identical pairs by A id and hashes all other pairs."""

    def __init__(self, counts: pa.Table, identity: np.ndarray) -> None:
        a_ids = counts["a_id"].to_numpy()
        b_ids = counts["b_id"].to_numpy()
        is_identical = identity[a_ids] == b_ids
        self._identity = identity
        self._identical_rows = np.full(len(identity), -1)
        self._identical_rows[a_ids[is_identical]] = np.flatnonzero(is_identical)
        self._pairs = _pack_id_pairs(a_ids, b_ids)
        # Append a sentinel row so that index -1 gives the defaults for unseen pairs.
        self.links = np.append(counts["links"].to_numpy(), 0)
        self.is_best = np.append(counts["is_best"].to_numpy(), False)

    def rows(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        rows = self._identical_rows[a_ids]
        irregular = np.flatnonzero(self._identity[a_ids] != b_ids)
        rows[irregular] = lookup_indices(
            _pack_id_pairs(a_ids[irregular], b_ids[irregular]), self._pairs
        )
        return rows


def _space_prefixed_text() -> Column:
    return when(octet_length("text") > 0, concat(lit(" "), sanitized_text())).otherwise(
        ""
    )


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> pa.Array:
    return pa.array(a_ids.astype(np.int64) << 32 | b_ids)


def _count_links(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[pa.RecordBatch]:
    """Aggregate the link counts of a partition into a single row."""
    identical = np.zeros(len(tokenizers.identity), np.int64)
    irregular = _PAIR_COUNTS.empty_table()
    for texts in (chunk for batch in batches for chunk in iter_slices(batch.column(0))):
        aligned = tokenizers.align(texts)
        a_ids, b_ids, links_per_piece = aligned.links()
        counts = np.repeat(
            np.bincount(aligned.occurrences, minlength=len(links_per_piece)),
            links_per_piece,
        )
        # Byte-identical tokens with the same end offset also share a start, so they form a full group.
        is_identical = tokenizers.identity[a_ids] == b_ids
        np.add.at(identical, a_ids[is_identical], counts[is_identical])
        pairs = pa.table([a_ids, b_ids, counts], schema=_PAIR_COUNTS)
        new_irregular = pairs.filter(~is_identical & (counts > 0))
        by_pair = pa.concat_tables([irregular, new_irregular]).group_by(
            ["a_id", "b_id"], use_threads=False
        )
        irregular = by_pair.aggregate([("links", "sum")]).rename_columns(
            {"links_sum": "links"}
        )
    columns = {
        "identical": identical,
        "irregular": irregular.to_struct_array().combine_chunks(),
    }
    yield pa.record_batch(
        {
            name: list_array(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }
    )


def _summarize_alignment(aligned: AlignedTexts, counts: _LinkCounts) -> pa.StructArray:
    a_ids, b_ids, links_per_piece = aligned.links()
    rows = counts.rows(a_ids, b_ids)
    link_offsets = sizes_to_offsets(links_per_piece)

    def sum_over_links(values: np.ndarray) -> np.ndarray:
        return aligned.sums(np.diff(sizes_to_offsets(values[rows])[link_offsets]))

    n_a, n_b = (
        aligned.sums(aligned.pieces[name].to_numpy()) for name in ("n_a", "n_b")
    )
    n_groups = aligned.sums(links_per_piece)
    metrics = [
        n_a,
        n_b,
        n_groups,
        n_groups,
        sum_over_links(counts.is_best),
        sum_over_links(counts.links),
    ]
    return pa.StructArray.from_arrays(
        [aligned.groups(), *metrics], ["groups", *_METRICS]
    )
