"""Test secret scanning against a brute-force sliding-window reference. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from stockfeed.llm import queries
from stockfeed.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    CharacterClass,
    find_secrets,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support.plans import explain_plan
from tests.support.tables import collect_rows, read_table_rows, collect_tuple_counts

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_SIGNATURES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def reference_secrets(
    text: str | None, classes=CHARACTER_CLASSES, allow_list=ALLOW_LIST
) -> list:
    text = text or ""
    secrets = [
        (kind, *match.span(), None)
        for kind, pattern, group, min_length in REFERENCE_SIGNATURES
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    for char_class in classes:
        for run in re.finditer(
            f"[{re.escape(char_class.symbols)}]{{{char_class.window},}}", text
        ):
            if any(
                re.search(pattern.replace(r"\z", r"\Z"), run[0])
                for pattern in allow_list
            ):
                continue
            starts = range(run.start(), run.end() - char_class.window + 1)
            entropies = {
                start: entropy(text[start : start + char_class.window])
                for start in starts
            }
            if flagged_starts := [
                start for start in starts if entropies[start] >= char_class.least_bits
            ]:
                max_entropy = pytest.approx(max(entropies.values()))
                secrets.append(
                    (
                        char_class.kind,
                        flagged_starts[0],
                        flagged_starts[-1] + char_class.window,
                        max_entropy,
                    )
                )
    return sorted(secrets, key=lambda secret: secret[1])


def run_secret_scan(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = collect_rows(
        find_secrets(make_documents_df(spark, enumerate(texts)), **options).orderBy(
            "doc_id"
        )
    )
    return [[tuple(secret.values()) for secret in row["secrets"]] for row in rows]


def random_key(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def test_spans_match_reference_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"  \n=:\"'é🙂",
        "token",
        "API_Key",
        "paſſword",
        "AKIA",
        "x" * 30,
        "SAMPLE",
        "/lib",
    ]

    def generate_fragment() -> str:
        alphabet = rng.choice(
            [
                "0123456789abcdef",
                *(char_class.symbols for char_class in CHARACTER_CLASSES),
            ]
        )
        return (
            random_key(rng, alphabet, rng.randrange(45))
            if rng.random() < 0.2
            else rng.choice(fragments)
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(40)))
        for _ in range(600)
    ]
    texts += [text for _, text in EDGE_CASE_DOCUMENTS] + [" ".join(texts)]
    findings = run_secret_scan(spark, texts)

    assert findings == [reference_secrets(text) for text in texts]
    assert len({secret[0] for secret in findings[-1]}) == 6


def test_signature_offsets_use_code_points_and_short_matches_consume_input(spark):
    texts = [
        "🙂é TOKEN = 'abcdef'",
        "token: token: abcdef",
        f"AKIA{'A' * 15} AKIA{'A' * 16}",
    ]
    assert run_secret_scan(spark, texts) == [
        [("assign", 3, 18, None)],
        [],
        [("access", 20, 40, None)],
    ]


def test_detects_embedded_random_keys_and_ignores_allow_listed_strings(spark):
    rng = random.Random(2)
    keys = [
        random_key(rng, string.ascii_letters + string.digits, 32) for _ in range(200)
    ]
    non_secrets = [
        "6f1c9a3e-72b4-4d08-85ae-0c3f9b71d246",
        string.ascii_letters,
        "org/project/library/2019/quick-brown-fox_jumps",
        "JumpyVixenBlowsFrozenQuartz",
        f"{keys[0]}EXAMPLE",
    ]
    findings = run_secret_scan(
        spark, [f"{'_' * 100}{secret}{'_' * 100}" for secret in keys] + non_secrets
    )

    detected = [spans[0] for spans in findings[: len(keys)] if spans]
    assert len(detected) >= 0.99 * len(keys)
    assert all(90 < start < end < 142 for _, start, end, _ in detected)
    assert not any(findings[len(keys) :])
    assert all(run_secret_scan(spark, non_secrets[1:], allow_list=[]))


def test_scans_long_and_numerous_candidates_without_truncation(spark):
    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits
    texts = [
        "0" * 60_000 + random_key(rng, alphabet, 40),
        random_key(rng, alphabet, 60_000),
        "/someFolder" * 20_000,
        " ".join(f"🙂 token={random_key(rng, alphabet, 8)}" for _ in range(10_000)),
    ]
    findings = run_secret_scan(spark, texts)

    assert findings == [reference_secrets(text) for text in texts]
    assert max(end for _, _, end, _ in findings[0]) > 60_030
    assert (len(findings[2]), len(findings[3])) == (0, 10_000)


def test_custom_character_class_uses_and_validates_window_size(spark):
    rng = random.Random(3)
    classes = [CharacterClass("marks", "]^-é", 5, 1.5)]
    texts = [random_key(rng, "]]^^--é ", 60) for _ in range(100)]
    expected = [reference_secrets(text, classes, []) for text in texts]
    assert run_secret_scan(spark, texts, classes=classes, allow_list=[]) == expected
    with pytest.raises(ValueError, match="window"):
        CharacterClass("wide", "01", 128, 0.9)


def test_secret_spans_query_matches_reference_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    expected = Counter()
    for row in read_table_rows(medium_dir, "documents"):
        secrets = reference_secrets(row["text"])
        spans = {
            f"{kind}:{start}:{end}": entropy_bits
            for kind, start, end, entropy_bits in secrets
        }
        signature_spans = ",".join(
            span for span, entropy_bits in spans.items() if entropy_bits is None
        )
        counts = [
            sum(secret[0] == kind for secret in secrets)
            for kind in ("assign", "access", "hex")
        ]
        expected[
            row["doc_id"],
            *counts,
            sha256(signature_spans.encode()).hexdigest(),
            ",".join(spans),
        ] += 1
    result_df = queries.secret_spans(spark, medium_dir)

    assert not re.search("Python|Pandas|Arrow|Exchange", explain_plan(result_df))
    assert collect_tuple_counts(result_df) == expected
