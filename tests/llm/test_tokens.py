"""Test token encoding, decoding and counting against tiktoken and tokenizers run on each full text."""

import base64
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from stockfeed.llm import bpe, queries
from stockfeed.llm.length_table import LengthTable
from stockfeed.llm.token_counts import TokenCounter, count_tokens, build_length_table
from stockfeed.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, spark_hash
from tests.support.plans import explain_plan
from tests.support.tables import collect_rows, read_table_rows, collect_tuple_counts

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def generate_boundary_texts(count: int) -> list[str]:
    """Generate random texts that exercise the boundary cases of the pre-tokenization regex."""
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000a1é'.²字🙂",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def build_tiktoken_encoding(name: str = queries.RANKS_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))


def reference_token_count(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.from_ranks(get_tokenizer_path(name))
    encoding = build_tiktoken_encoding(name)
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(generate_boundary_texts(5000))]
    rows = collect_rows(
        bpe.decode(
            bpe.encode(make_documents_df(spark, documents), vocabulary), vocabulary
        )
    )

    assert len(rows) == len(documents)
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == encoding.encode_ordinary(text)
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())


def test_offsets_match_tokenizers_library(odd_docs, ranked_vocabulary):
    for row in collect_rows(bpe.encode(odd_docs, ranked_vocabulary)):
        spans = list(zip(row["token_starts"], row["token_ends"], strict=True))
        assert spans == ranked_vocabulary.tokenizer.encode(row["text"] or "").offsets


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, saved_vocabulary
):
    encoding = build_tiktoken_encoding()
    truncated_ids = encoding.encode_ordinary("a🦩")[:-1]
    id_lists = [truncated_ids, [64, None, -1, 10**6, 50256], [], None]
    tokens_df = spark.createDataFrame(
        pa.table({"token_ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )

    assert collect_tuple_counts(
        bpe.decode(tokens_df, saved_vocabulary).drop("token_ids")
    ) == {
        (encoding.decode_bytes(truncated_ids), "a\ufffd"): 1,
        (
            "a\ufffd\ufffd\ufffd<|endoftext|>".encode(),
            "a\ufffd\ufffd\ufffd<|endoftext|>",
        ): 1,
        (b"", ""): 2,
    }


def test_invalid_utf8_is_encoded_as_replacement_character(spark, ranked_vocabulary):
    # The input is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    (row,) = collect_rows(bpe.encode(docs_df, ranked_vocabulary).select("token_ids"))
    assert row["token_ids"] == build_tiktoken_encoding().encode_ordinary("a\ufffd")


def test_round_trip_query_hashes_ids_bytes_and_offsets_without_shuffle(
    spark, sample_dir, ranked_vocabulary
):
    encoding = build_tiktoken_encoding()
    expected = Counter()
    for row in read_table_rows(sample_dir, "documents"):
        ids = encoding.encode_ordinary(row["text"])
        digests = (
            sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), row["text"])
        )
        starts, ends = zip(
            *ranked_vocabulary.tokenizer.encode(row["text"]).offsets, strict=True
        )
        offsets_hash = spark_hash(
            *(offset.to_bytes(4, "little") for offset in starts + ends)
        )
        expected[row["doc_id"], len(ids), *digests, f"{offsets_hash:016x}"] += 1
    result_df = queries.bpe_round_trip(spark, sample_dir)

    assert "Exchange" not in explain_plan(result_df)
    assert collect_tuple_counts(result_df) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(get_tokenizer_path("word_bpe_49k.json"))


def test_length_table_returns_stored_lengths_and_zero_for_missing_keys():
    stored_keys = [b"%d" % i for i in range(4096)] + [b"\0", b"a" * 15]
    missing_keys = [b"", b"\0\0", b"1\0", b"a" * 14, b"a" * 16, b"a" * 271, b"4096"]
    lengths = np.arange(len(stored_keys)) % 15 + 1
    table = LengthTable(pa.array(stored_keys), lengths)

    assert len(table) == len(stored_keys)
    assert table.lookup(pa.array(stored_keys + missing_keys)).tolist() == [
        *lengths,
        *[0] * len(missing_keys),
    ]


@pytest.mark.parametrize("cache_entries", [0, 10**6])
def test_cache_size_does_not_affect_token_counts(
    saved_vocabulary, tokenizer, cache_entries
):
    table = LengthTable(pa.array([b" a", b"\n"]), np.array([1, 1]))
    counter = TokenCounter(saved_vocabulary, table, cache_entries)
    texts = generate_boundary_texts(5000)
    expected = [reference_token_count(tokenizer, text) for text in texts]

    for _ in range(2):
        assert counter.count(pa.array(texts)).to_pylist() == expected
    assert counter.count(pa.array(["", ""])).to_pylist() == [0, 0]


def test_length_table_prioritizes_frequent_pieces_and_falls_back_to_vocabulary(
    saved_vocabulary,
):
    texts = [f"rare{i} kalomi kalomi." for i in range(90)]
    table = build_length_table(saved_vocabulary, texts, entries=2)

    assert len(table) == 2
    assert table.lookup(pa.array([b" kalomi", b"."])).all()
    default_table = build_length_table(saved_vocabulary)
    assert default_table.lookup(pa.array([b" the", b" kalomi"])).tolist() == [1, 0]


def test_token_counts_match_reference_on_edge_cases(
    odd_docs, saved_vocabulary, tokenizer
):
    assert collect_tuple_counts(
        count_tokens(odd_docs, saved_vocabulary).drop("text")
    ) == Counter(
        (doc_id, len((text or "").encode()), reference_token_count(tokenizer, text))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_token_counts_query_matches_reference_without_shuffle(
    spark, sample_dir, tokenizer
):
    expected = Counter()
    for row in read_table_rows(sample_dir, "documents"):
        count = reference_token_count(tokenizer, row["text"])
        expected[row["doc_id"], len(row["text"].encode()), count, count > 512] += 1
    result_df = queries.token_counts(spark, sample_dir)

    assert "Exchange" not in explain_plan(result_df)
    assert collect_tuple_counts(result_df) == expected
