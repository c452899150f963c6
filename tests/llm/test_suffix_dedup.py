"""Test substring deduplication against a reference that indexes every byte window in a dictionary."""

import random
import re
import string
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from stockfeed.llm import queries
from stockfeed.llm.suffix_dedup import (
    buckets,
    prefix_doubling,
    removal,
    remove_repeats,
    sifting,
)
from stockfeed.llm.suffix_dedup.prefix_doubling import prefix_lengths
from stockfeed.llm.suffix_dedup.screening import find_candidate_parts
from stockfeed.llm.suffix_dedup.stretches import segment_texts
from tests.llm.corpora import (
    HUGE_TEXT,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    Document,
    make_documents_df,
    generate_text,
)
from tests.support.tables import assert_same_rows, read_table_rows, collect_tuple_counts


def reference_removal(rows: list[Document], width: int) -> list[dict]:
    texts = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, _, data in texts:
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            window = data[start : start + width]
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    results = []
    for doc_id, text, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if min_doc_ids[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"\1" * width
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        kept_fields = {
            "kept_bytes": kept_bytes,
            "kept_text": kept_bytes.decode(errors="replace"),
        }
        results.append(
            {"doc_id": doc_id, "text": text, "removed_spans": spans} | kept_fields
        )
    return results


def collect_spans(texts: dict[int, bytes], shares: int = 1) -> np.ndarray:
    zeros = [0] * len(texts)
    columns = {
        "doc_id": [*texts],
        "text_hash": zeros,
        "offset": zeros,
        "bytes": [*texts.values()],
    }
    shards = (
        segment_texts([pa.record_batch(columns)], 50, shard_index, shares)
        for shard_index in range(shares)
    )
    return np.concatenate([batch.stretches(50) for shard in shards for batch in shard])


def test_removal_matches_reference_on_edge_cases_and_match_boundaries(spark):
    shared, other = (
        generate_text(seed, 60).encode("ascii", "ignore").decode() for seed in (30, 31)
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (30, f"<{shared}>{other}"),
        (31, f"[{shared[:49]}]"),
        (32, f"({shared[:50]})"),
        (33, other[:50] + shared[100:150]),
        (34, generate_text(32, 30) * 3),
        (35, "à" + "=" * 60 + "é"),
        (36, "Š" + "=" * 60 + "è"),
        (37, "of " * 40),
    ]
    assert_same_rows(
        remove_repeats(make_documents_df(spark, rows), passes=2),
        reference_removal(rows, 50),
    )


@pytest.mark.parametrize(("width", "seed_bytes"), [(11, 2), (1, 16)])
def test_handles_dense_repeats_many_doubling_rounds_and_skewed_anchors(
    spark, monkeypatch, width, seed_bytes
):
    monkeypatch.setattr(buckets, "_BALANCING_SAMPLE", 1.0)
    rng = random.Random(width)
    random_texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    skewed_texts = [
        rng.choice("bcd") + "a" * rng.randrange(90) + "e" for _ in range(60)
    ]
    rows = [(rng.randrange(100), text) for text in random_texts + skewed_texts]

    result_df = remove_repeats(
        make_documents_df(spark, rows), width, passes=1, seed_bytes=seed_bytes
    )
    assert_same_rows(result_df, reference_removal(rows, width))


def test_finds_duplicate_passages_at_any_offset_in_unique_text(spark):
    rng = random.Random(3)

    def random_text(length: int) -> str:
        return "".join(rng.choices(string.ascii_letters, k=length))

    rows = []
    for gap in range(160):
        first = random_text(50 + gap % 3)
        second = random_text(50 + gap % 70)
        rows.append((gap, random_text(200) + second + random_text(300 - gap) + first))
        rows.append(
            (
                1000 + gap,
                random_text(gap % 53)
                + first
                + random_text(gap)
                + second
                + random_text(gap % 7),
            )
        )
    assert_same_rows(
        remove_repeats(make_documents_df(spark, rows)), reference_removal(rows, 50)
    )


@pytest.mark.parametrize("is_ranked", [True, False])
def test_large_exact_duplicate_is_removed_only_by_suffix_ranking(
    spark, monkeypatch, is_ranked
):
    text = HUGE_TEXT if is_ranked else LONG_TEXT
    if not is_ranked:
        span_columns = "doc_id", "text_hash", "start", "size"
        monkeypatch.setattr(
            removal,
            "repeated_windows",
            lambda df, *_: df.select(*span_columns).limit(0),
        )
        monkeypatch.setattr(
            prefix_doubling,
            "repeated_stretches",
            lambda df, *_: df.selectExpr("*", "false is_copy"),
        )
    result_df = remove_repeats(
        make_documents_df(spark, [(1, text), (2, text)]), passes=1
    ).select("kept_text")
    assert collect_tuple_counts(result_df) == Counter(
        [(text,), ("" if is_ranked else text,)]
    )


def test_screening_narrows_candidates_to_region_around_shared_passage(spark, tmp_path):
    rng = random.Random(4)
    passage = rng.randbytes(200)
    data = [
        rng.randbytes(3000) + passage * (n < 2) + rng.randbytes(3000) for n in range(3)
    ]
    schema = "doc_id long, text_hash long, offset int, bytes binary"
    texts_df = spark.createDataFrame(
        [(n, 0, 0, text) for n, text in enumerate(data)], schema
    )

    parts = find_candidate_parts(
        texts_df, 50, buckets.plan_buckets(texts_df, 50, 1), str(tmp_path)
    ).collect()
    assert sorted(part.doc_id for part in parts) == [0, 1]
    for part in parts:
        assert passage in part.bytes and len(part.bytes) < 400
        assert data[part.doc_id].startswith(part.bytes, part.offset)


def test_invalid_utf8_is_matched_and_preserved_as_raw_bytes(spark):
    # Synthetic texts containing deliberately invalid UTF-8.
    data = [(1, b"\xff" * 60), (2, b"\xfe" * 60), (3, b"\xfd" + b"\xff" * 50)]
    docs_df = spark.createDataFrame(data, "doc_id bigint, data binary")
    result_df = remove_repeats(
        docs_df.selectExpr("doc_id", "string(data) AS text"), passes=1
    )
    assert collect_tuple_counts(result_df.select("doc_id", "kept_bytes")) == Counter(
        [*data[:2], (3, b"\xfd")]
    )


def test_repeated_passages_query_matches_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = Counter()
    for row in reference_removal(rows, 50):
        num_bytes = len(row["text"].encode())
        kept_bytes = row["kept_bytes"]
        num_spans = len(row["removed_spans"])
        expected[
            row["doc_id"],
            num_bytes,
            num_bytes - len(kept_bytes),
            num_spans,
            sha256(kept_bytes).hexdigest(),
        ] += 1
    assert (
        collect_tuple_counts(queries.repeated_passages(spark, sample_dir)) == expected
    )


def test_spans_cover_each_window_once_with_shift_invariant_anchors():
    data = LONG_TEXT.encode()
    spans = collect_spans({0: data, 7: data[7:]}, shares=3)
    spans.sort(order=["doc_id", "start"])

    anchors = np.repeat(spans["anchor"], spans["size"] - 49)
    original, shifted = np.split(anchors, [len(data) - 49])
    assert original[7:].tolist() == shifted.tolist()
    assert len(anchors) > 8 * len(spans)


def test_prefix_lengths_double_up_to_the_threshold():
    assert prefix_lengths(50) == [13, 25, 50]
    assert prefix_lengths(11, seed_bytes=1) == [1, 2, 3, 6, 11]


def test_trimming_drops_windows_with_unique_initial_rank_and_keeps_duplicates():
    passage = generate_text(40, 40).encode()[:120]
    data = [
        generate_text(n, 30).encode() + bytes([n]) + passage + bytes([n]) * 30
        for n in (1, 2)
    ]
    spans = collect_spans(dict(enumerate(data)))

    trimmed = sifting._trim_unique_windows(spans, width=50, rank_bytes=13)
    for doc_id, text in enumerate(data):
        doc_spans = trimmed[trimmed["doc_id"] == doc_id]
        starts = [
            offset
            for row in doc_spans
            for offset in range(row["start"], row["start"] + row["size"] - 49)
        ]
        assert starts == list(range(text.index(passage), text.index(passage) + 71))
        for row in doc_spans:
            assert (
                row["bytes"].tobytes().rstrip(b"\0")
                == text[row["start"] :][: row["size"]]
            )
