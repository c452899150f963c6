"""Test token alignment against a reference that runs both tokenizers on each full text."""

import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockfeed.llm import queries
from stockfeed.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    groups_as_lists,
    links,
)
from stockfeed.llm.vocabulary import BYTE_CHARACTERS, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.llm.test_tokens import generate_boundary_texts
from tests.support.plans import explain_plan
from tests.support.tables import collect_rows, read_table_rows, collect_tuple_counts

Groups = list[tuple[list[int], list[int]]]


@cache
def load_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(get_tokenizer_path(queries.PIECES_FILE))
    )


@cache
def token_bytes_a(number: int) -> bytes:
    return bytes(map(BYTE_CHARACTERS.index, load_tokenizers()[0].id_to_token(number)))


@cache
def token_bytes_b(number: int) -> bytes:
    piece = load_tokenizers()[1].id_to_piece(number)
    return (
        bytes.fromhex(piece[3:5])
        if piece[:3] == "<0x"
        else piece.replace("▁", " ").encode()
    )


def reference_groups(text: str | None) -> Groups:
    if not text:
        return []
    tokenizer_a, tokenizer_b = load_tokenizers()
    token_ids = [
        tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
        tokenizer_b.encode(text),
    ]
    token_bytes = [
        list(map(token_bytes_a, token_ids[0])),
        list(map(token_bytes_b, token_ids[1])),
    ]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side in (0, 1):
        group_index = 0
        for token_id, end in zip(token_ids[side], end_offsets[side], strict=True):
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


def reference_counts(corpus: list[Groups]) -> dict[tuple[int, int], tuple[int, bool]]:
    counts = Counter((a[-1], b[-1]) for groups in corpus for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }


def reference_metrics(groups: Groups, counts: dict) -> tuple:
    link_stats = [counts.get((a[-1], b[-1]), (0, False)) for a, b in groups]
    token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
    num_best = sum(is_best for _, is_best in link_stats)
    total = sum(count for count, _ in link_stats)
    return *token_counts, len(groups), len(link_stats), num_best, total


def serialize_groups(groups: Groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def test_alignments_and_link_counts_match_reference_on_edge_cases(
    spark, tokenizer_pair
):
    rng = random.Random(2)
    fragments = [*" \r\n;.)'\0▁é字", "   ", "<s>", "<0x41>", "the", "ing", "12", "\x01"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2000)
    ]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(generate_boundary_texts(2000) + random_texts),
    ]
    corpus = [reference_groups(text) for _, text in documents]
    counts = reference_counts(corpus)
    docs_df = make_documents_df(spark, documents)

    link_counts_df = count_links(docs_df, tokenizer_pair)
    assert collect_tuple_counts(link_counts_df) == Counter(
        (*pair, *stats) for pair, stats in counts.items()
    )
    assert collect_tuple_counts(
        align_tokens(docs_df, tokenizer_pair, link_counts_df)
    ) == Counter(
        (*row, serialize_groups(groups), *reference_metrics(groups, counts))
        for row, groups in zip(documents, corpus, strict=True)
    )


def test_task_emits_id_pairs_only_for_irregular_groups(tokenizer_pair):
    text = f"the cat and the {generate_text(1, 50)}\n"
    (counts_batch,) = links._count_links(
        [pa.record_batch({"text": [f" {text}"]})], tokenizer_pair
    )
    (row,) = counts_batch.to_pylist()

    identical, irregular = Counter(), Counter()
    for a, b in reference_groups(text):
        (identical if len(a) == len(b) == 1 else irregular)[a[-1], b[-1]] += 1
    assert len(row["identical"]) == load_tokenizers()[0].get_vocab_size()
    assert {a: n for a, n in enumerate(row["identical"]) if n} == {
        a: identical[a, b] for a, b in identical
    }
    assert (
        {(x["a_id"], x["b_id"]): x["links"] for x in row["irregular"]}
        == irregular
        != {}
    )


@pytest.mark.parametrize("cache_bytes", [0, 20_000])
def test_cache_size_does_not_affect_groups(tokenizer_pair, cache_bytes):
    pair = TokenizerPair(tokenizer_pair.a, tokenizer_pair.b, cache_bytes)
    for text in [*(generate_text(seed % 4, 300) for seed in range(8)), "a▁b"]:
        assert pair.align(pa.array([f" {text}"])).groups()[
            0
        ].as_py() == serialize_groups(reference_groups(text))


def test_accepts_counts_from_another_corpus_and_converts_groups_to_lists(
    spark, tokenizer_pair
):
    link_counts_df = count_links(
        make_documents_df(spark, [(1, "the cat")]), tokenizer_pair
    )
    counts = reference_counts([reference_groups("the cat")])
    texts = ["the 1234 naïve cats", ""]
    aligned_df = align_tokens(
        make_documents_df(spark, enumerate(texts)), tokenizer_pair, link_counts_df
    )

    for row in collect_rows(aligned_df.withColumn("groups", groups_as_lists("groups"))):
        _, text, groups, *metrics = row.values()
        assert [
            (group["a_ids"], group["b_ids"]) for group in groups
        ] == reference_groups(text)
        assert tuple(metrics) == reference_metrics(reference_groups(text), counts)


def test_alignment_query_matches_reference_without_shuffling_texts(spark, sample_dir):
    def hash_groups(groups: list) -> str:
        return sha256(serialize_groups(groups).encode()).hexdigest() if groups else ""

    corpus = {
        row["doc_id"]: reference_groups(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    counts = reference_counts(list(corpus.values()))
    result_df = queries.tokenizer_alignment(spark, sample_dir)

    assert "Exchange" not in explain_plan(result_df)
    assert collect_tuple_counts(result_df) == Counter(
        (doc_id, *reference_metrics(groups, counts), hash_groups(groups))
        for doc_id, groups in corpus.items()
    )


def test_text_without_tokens_has_empty_digest(spark, tmp_path):
    make_documents_df(spark, enumerate([None, "", "a▁b"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.tokenizer_alignment(spark, str(tmp_path)).drop("doc_id")
    assert collect_tuple_counts(result_df) == {(0, 0, 0, 0, 0, 0, ""): 3}
