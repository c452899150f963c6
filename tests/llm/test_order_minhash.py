"""Test Order MinHash similarity against the exact collision probability over all k-mer pairs."""

import re
from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql.functions import col

from stockfeed.llm.edit_likeness import compare_edits, with_next_document
from stockfeed.llm.order_minhash import (
    CHARACTER_PATTERN,
    OrderMinHash,
    add_fingerprints,
    signature_similarity,
)
from tests.llm.corpora import make_documents_df, generate_text, spark_hash
from tests.support.plans import explain_plan
from tests.support.tables import collect_rows


def numbered_kmers(symbols: list[str], k: int) -> dict[tuple, int]:
    padded = [""] * (k - 1) + symbols + [""] * (k - 1)
    occurrences = Counter()
    positions = {}
    for position in range(len(padded) - k + 1):
        kmer = tuple(padded[position : position + k])
        occurrences[kmer] += 1
        positions[kmer, occurrences[kmer]] = position
    return positions


def collision_probability(left: list[str], right: list[str], k: int) -> float:
    a = numbered_kmers(left, k)
    b = numbered_kmers(right, k)
    concordant_pairs = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b, 2)
    )
    return concordant_pairs / comb(len(a.keys() | b), 2)


def measure_similarities(
    spark, pairs: list[tuple[str, str]], minhash: OrderMinHash
) -> list[float]:
    signatures = (minhash.signature(col(name)) for name in "ab")
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        signature_similarity(*signatures)
    )
    return [value for (value,) in similarity_df.collect()]


@pytest.mark.parametrize(
    ("length", "entries", "repeats"), [(12, 256, 8), (300, 32, 64)]
)
def test_similarity_estimates_collision_probability(spark, length, entries, repeats):
    edits = [
        lambda words: words[: length // 2] + ["new"] + words[length // 2 + 1 :],
        lambda words: words[length // 2 :] + words[: length // 2],
        lambda words: words + words,
        lambda words: words[: 2 * length // 3],
    ]
    texts = [generate_text(seed, length).split() for seed in range(repeats)]
    pairs = [(words, edit(words)) for edit in edits for words in texts]
    text_pairs = [(" ".join(a), " ".join(b)) for a, b in pairs]
    similarities = measure_similarities(
        spark, text_pairs, OrderMinHash(k=2, entries=entries)
    )

    for start in range(0, len(pairs), repeats):
        expected = sum(
            collision_probability(a, b, 2) for a, b in pairs[start : start + repeats]
        )
        assert sum(similarities[start : start + repeats]) == pytest.approx(
            expected, abs=0.04 * repeats
        )


def test_order_and_frequency_affect_similarity_of_equal_kmer_sets(spark):
    pairs = [("a" * 50 + "b" * 50, other) for other in ("b" * 50 + "a" * 50, "ab")]
    swapped, shortened = measure_similarities(
        spark, pairs, OrderMinHash(1, 2, 512, CHARACTER_PATTERN)
    )

    assert swapped == pytest.approx(0.5, abs=0.1)
    assert shortened < 0.02


def test_fingerprints_match_iff_word_sequences_match(odd_docs):
    result_df = add_fingerprints(odd_docs)
    rows = collect_rows(result_df)

    assert not re.search("Python|Pandas|Arrow", explain_plan(result_df))
    for row, other in combinations(rows, 2):
        same_words = (row["text"] or "").split() == (other["text"] or "").split()
        if same_words or row["doc_id"] not in (13, 15):
            assert (row["fingerprint"] == other["fingerprint"]) == same_words
    for row in rows:
        assert row["fingerprint"] == "".join(
            f"{entry:08x}" for entry in row["signature"]
        )
        assert len(row["signature"]) == 32


def test_signatures_support_fewer_kmers_than_tuple_size(spark):
    pairs = [("", ""), ("a", "a"), ("", "a"), ("a b", "b a")]
    assert measure_similarities(spark, pairs, OrderMinHash(k=1, tuple_size=3)) == [
        1,
        1,
        0,
        0,
    ]


def reference_signature(text: str) -> list[int]:
    """Compute each entry by ranking all numbered k-mers and hashing the lowest two in text order."""

    def hash32(*values) -> int:
        return spark_hash(*values) >> 32

    kmers = [
        (hash32(hash32(bytes(4), *kmer), occurrence.to_bytes(4, "little")), position)
        for (kmer, occurrence), position in numbered_kmers(text.split(), 5).items()
    ]
    signature = []
    for entry in range(32):
        ranks = {x: -1 if x >> 27 == entry else spark_hash(x, entry) for x, _ in kmers}
        min_kmers = sorted(kmers, key=lambda kmer, ranks=ranks: (ranks[kmer[0]], kmer))[
            :2
        ]
        signature.append(
            hash32(*(x for x, _ in sorted(min_kmers, key=lambda kmer: kmer[1])))
        )
    return signature


def test_signatures_and_similarities_match_python_reference(spark):
    def reference_similarity(left: str, right: str) -> float:
        return (
            sum(map(int.__eq__, reference_signature(left), reference_signature(right)))
            / 32
        )

    texts = [
        "",
        "one",
        "of " * 50,
        generate_text(1, 300),
        generate_text(1, 280),
        *(generate_text(n, n) for n in range(30)),
    ]
    paired_df = with_next_document(make_documents_df(spark, enumerate(texts)))
    rows = collect_rows(
        compare_edits(paired_df.selectExpr("*", "text || ' more' AS edited_text"))
    )

    assert len(rows) == len(texts)
    for row in rows:
        text, paired_text = texts[row["doc_id"]], texts[row["doc_id"] - 1]
        assert row["fingerprint"] == "".join(
            f"{entry:08x}" for entry in reference_signature(text)
        )
        assert row["near_edited"] == reference_similarity(text, f"{text} more")
        assert row["near_next"] == reference_similarity(text, paired_text)
