"""Byte-level BPE encoding and decoding over Arrow batches, without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from stockfeed.llm.batches import (
    flat_bytes,
    list_array,
    sizes_to_offsets,
    make_sliced_udf,
)
from stockfeed.llm.corpus import unique_column_name, sanitized_text
from stockfeed.llm.pretokens import pretokenize
from stockfeed.llm.vocabulary import Vocabulary

_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()


def encode(docs: DataFrame, vocabulary: Vocabulary, offsets: bool = True) -> DataFrame:
    """Add ``token_ids`` and, if ``offsets`` is true, ``token_starts`` and ``token_ends``.

    Offsets are zero-based, end-exclusive code point positions. When a character is split across
    tokens, each token spans the whole character. Special tokens are never added, and their strings
    are treated as plain text. Null or empty text has no tokens. Every row is encoded regardless of
    its id.
    """
    spark = docs.sparkSession
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    columns = ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]

    def encode_slice(texts: pa.Array) -> pa.StructArray:
        ids = _token_ids(texts, vocabulary_bc.value)
        spans = _character_spans(ids, vocabulary_bc.value) if offsets else []
        return pa.StructArray.from_arrays([ids, *spans], columns)

    encode_udf = make_sliced_udf(
        spark, encode_slice, ", ".join(f"{name} array<int>" for name in columns)
    )
    tokens_col = unique_column_name(docs, "tokens")
    return (
        docs.withColumn(tokens_col, encode_udf(sanitized_text()))
        .withColumns({name: col(tokens_col)[name] for name in columns})
        .drop(tokens_col)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded_bytes`` and ``decoded_text`` columns.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. If
    a list starts or ends mid-character, the bytes are preserved and the text has U+FFFD there.
    Null or unknown ids decode to U+FFFD, and null or empty lists decode to empty values.
    """
    spark = df.sparkSession
    token_bytes_bc = spark.sparkContext.broadcast(vocabulary.token_bytes)
    decode_udf = make_sliced_udf(
        spark, lambda ids: _decode_to_bytes(ids, token_bytes_bc.value), "binary"
    )
    decoded = df.withColumn("decoded_bytes", decode_udf(coalesce("token_ids", array())))
    text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return decoded.withColumn("decoded_text", text)


def _token_ids(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pieces, text_offsets = pretokenize(texts)
    ids_per_piece = vocabulary.encode_pieces(pieces.dictionary).take(pieces.indices)
    return list_array(
        ids_per_piece.values, ids_per_piece.offsets.to_numpy()[text_offsets]
    )


def _character_spans(ids: pa.ListArray, vocabulary: Vocabulary) -> list[pa.ListArray]:
    """Compute token spans from a running count of the characters that start in each token.

    A token that starts mid-character also spans that character.
    """
    data, token_offsets = flat_bytes(vocabulary.token_bytes)
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    char_counts = np.diff(sizes_to_offsets(~is_continuation)[token_offsets]).astype(
        np.int32
    )
    span_lengths = char_counts + is_continuation[token_offsets[:-1]]
    flat_ids = ids.values.to_numpy()
    id_offsets = ids.offsets.to_numpy()
    char_offsets = np.insert(np.cumsum(char_counts[flat_ids], dtype=np.int32), 0, 0)
    ends = char_offsets[1:] - np.repeat(
        char_offsets[id_offsets[:-1]], np.diff(id_offsets)
    )
    return [
        list_array(positions, id_offsets)
        for positions in (ends - span_lengths[flat_ids], ends)
    ]


def _decode_to_bytes(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes))
    )
    tokens = token_bytes.take(masked_ids).fill_null(_UNKNOWN)
    offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
    return pc.binary_join(list_array(tokens, offsets), b"")
