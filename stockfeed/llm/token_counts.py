"""Compute exact token counts map-side with a two-tier lookup of pre-token lengths.

The first tier is a broadcast hash table of frequent pre-tokens. Misses fall back to a cache in each
Python worker, and only cache misses are encoded. The tiers affect performance but never the result.
The texts are read once, and nothing is shuffled.
"""

import re
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from stockfeed.llm.batches import list_array, sizes_to_offsets, make_sliced_udf
from stockfeed.llm.corpus import sanitized_text
from stockfeed.llm.length_table import MAX_KEY_BYTES, LengthTable
from stockfeed.llm.pretokens import pretokenize
from stockfeed.llm.vocabulary import Vocabulary

TABLE_ENTRIES = 1 << 16
CACHE_ENTRIES = 1 << 19

_MAX_CACHED_LENGTH = 64


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    table: LengthTable | None = None,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens``, which matches the tokenizers library.

    No special tokens are added, and a special token string inside a text counts as one token. Null
    or empty texts count as 0, and every row is counted regardless of its id. ``table`` comes from
    ``build_length_table`` and is built without examples by default.
    """
    spark = docs.sparkSession
    if table is None:
        table = build_length_table(vocabulary)
    broadcast_counter = spark.sparkContext.broadcast(
        TokenCounter(vocabulary, table, cache_entries)
    )
    count_udf = make_sliced_udf(
        spark, lambda texts: broadcast_counter.value.count(texts), "bigint"
    )
    n_bytes = octet_length(sanitized_text()).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_udf(sanitized_text())}
    )


def build_length_table(
    vocabulary: Vocabulary, examples: Sequence[str] = (), entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Build a lookup table of frequent pre-tokens (2.2 MB by default) without scanning the corpus.

    Pre-tokens from ``examples`` come first, ordered by frequency. Vocabulary tokens fill the rest,
    since they were selected as the most frequent strings in a large corpus.
    """
    example_pretokens, _ = pretokenize(pa.array(examples, pa.string()))
    by_frequency = example_pretokens.dictionary.take(
        np.argsort(-np.bincount(example_pretokens.indices.to_numpy()))
    )
    candidates = dict.fromkeys(
        [*by_frequency.to_pylist(), *vocabulary.token_bytes.to_pylist()]
    )
    valid_keys = (
        x
        for x in candidates
        if x and x[:MAX_KEY_BYTES].decode(errors="ignore").encode() == x
    )
    pretokens = pa.array(islice(valid_keys, entries), pa.binary())
    return LengthTable(
        pretokens, vocabulary.encode_pieces(pretokens).value_lengths().to_numpy()
    )


class TokenCounter:
    """Two-tier token counter. Workers reuse broadcast values, so the cache lasts across tasks."""

    def __init__(
        self, vocabulary: Vocabulary, table: LengthTable, cache_entries: int
    ) -> None:
        self._vocabulary = vocabulary
        self._table = table
        self._cache_entries = cache_entries
        self._cache: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        segments = self._between_special_strings(texts)
        pretokens, pretoken_offsets = pretokenize(segments.values)
        lengths = self._table.lookup(pretokens.dictionary)
        table_misses = np.flatnonzero(lengths == 0)
        lengths[table_misses] = self._rare_lengths(
            pretokens.dictionary.take(table_misses)
        )
        segment_offsets = segments.offsets.to_numpy()
        cumulative_counts = sizes_to_offsets(lengths[pretokens.indices.to_numpy()])[
            pretoken_offsets[segment_offsets]
        ]
        return pa.array(np.diff(cumulative_counts) + np.diff(segment_offsets) - 1)

    def _between_special_strings(self, texts: pa.Array) -> pa.ListArray:
        special_tokens = sorted(
            self._vocabulary.special_strings.values(), key=len, reverse=True
        )
        if not special_tokens:
            return list_array(texts, np.arange(len(texts) + 1))
        return pc.split_pattern_regex(texts, "|".join(map(re.escape, special_tokens)))

    def _rare_lengths(self, pretokens: pa.Array) -> np.ndarray:
        keys = pretokens.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(
            (self._cache.get(key, 0) for key in keys), np.int64, len(keys)
        )
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._vocabulary.encode_pieces(
            pretokens.take(misses)
        ).value_lengths()
        cacheable = misses[
            pc.binary_length(pretokens).to_numpy()[misses] <= _MAX_CACHED_LENGTH
        ]
        self._cache.update(
            zip(keys[cacheable], lengths[cacheable].tolist(), strict=True)
        )
        if len(self._cache) > self._cache_entries:
            self._cache.clear()
        return lengths
