"""Tests for the toxicity label model, term mining and classifier."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from stockfeed.llm import queries
from stockfeed.llm.toxicity import drop_toxic, learn_toxicity, score_toxicity
from stockfeed.llm.toxicity.label_model import fit_label_model, fit_from_vote_counts
from stockfeed.llm.toxicity.linear import (
    Features,
    cross_validated_penalty,
    fit_logistic,
    sigmoid,
)
from stockfeed.llm.toxicity.mining import (
    CANDIDATE_RULES,
    TermThresholds,
    mine_terms,
    select_predictive_terms,
)
from stockfeed.llm.toxicity.voters import DEFAULT_VOTERS
from stockfeed.llm.toxicity.words import TokenizedTexts
from stockfeed.storage.workspace import ship_package
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support.tables import collect_rows, read_table_rows, collect_tuple_counts


def make_toxic_text(seed: int) -> str:
    """Return synthetic text where 'zorg' and 'blarf' represent toxic terms not in any lexicon."""
    return f"{generate_text(seed, 40)} Zorg{'aeiou'[seed % 5]}, blarf!"


@pytest.fixture(scope="module")
def model(spark):
    """Train on a half-labelled, 20% toxic corpus plus many near-duplicates of one toxic text."""
    texts = {
        n: make_toxic_text(n) if n % 5 == 0 else generate_text(n, 40)
        for n in range(100, 500)
    }
    near_duplicates = {
        n: f"{generate_text(7, 400)} {make_toxic_text(7)} harmless teapot {n}"
        for n in range(500, 600)
    }
    valid_labels = [(n, int(n % 5 == 0 or n >= 500)) for n in range(100, 600, 2)]
    labels = [*valid_labels, (100, 0), (102, None), (None, 1), (9999, 1)]
    docs = make_documents_df(
        spark, [*(texts | near_duplicates).items(), *EDGE_CASE_DOCUMENTS]
    )
    return learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_flags_unseen_word_forms_and_keeps_edge_case_rows(spark, model):
    toxic = [
        (30, make_toxic_text(1000)),
        (31, "ZORGING blarf"),
        (None, make_toxic_text(1001)),
    ]
    clean = [*EDGE_CASE_DOCUMENTS, (32, "a harmless teapot")]
    docs = make_documents_df(spark, toxic + clean)

    rows = collect_rows(score_toxicity(docs, model))
    assert {(row["doc_id"], row["text"]) for row in rows if row["predicted"]} == set(
        toxic
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert collect_tuple_counts(drop_toxic(docs, model)) == collect_tuple_counts(
        make_documents_df(spark, clean)
    )


def test_votes_posteriors_and_scores_match_python_reference(spark, model):
    def extract_terms(word: str) -> set[str]:
        return {
            word,
            *(f"{word[:length]}*" for length in (4, 5, 6, 7) if len(word) >= length),
        }

    def likelihood(label: int, votes: list[int]) -> float:
        joint = model.label_model.joint[label]
        parents = model.label_model.parents
        conditional_probs = (
            joint[v, votes[v], p, votes[p]] / joint[p, votes[p], p, votes[p]]
            for v, p in enumerate(parents)
        )
        return joint[0, votes[0], 0, votes[0]] * math.prod(conditional_probs)

    # Synthetic test data.
    toxic_texts = [
        make_toxic_text(3),
        "ZORGING blarf",
        "Shut up, you idiots and morons",
        "I will hurt you, f**k",
    ]
    voters = model.features.voters
    for row in collect_rows(
        score_toxicity(
            make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *enumerate(toxic_texts)]),
            model,
        )
    ):
        text = row["text"] or ""
        tokens = set(regex.split(r"[ \t-\r]+", text.lower()))
        word_terms = [
            *map(
                extract_terms,
                {x for token in tokens for x in regex.split(r"[^\pL\pM]+", token)},
            )
        ]
        lexicons = (lexicon.to_pylist() for lexicon in voters.lexicons.values())
        match_counts = [
            sum(not terms.isdisjoint(lexicon) for terms in word_terms)
            for lexicon in lexicons
        ]
        votes = [
            int(count >= min_count) for count in match_counts for min_count in (1, 2)
        ]
        votes += [
            int(bool(regex.search(pattern, text)))
            for pattern in voters.patterns.values()
        ]
        posterior = likelihood(1, votes) / (likelihood(0, votes) + likelihood(1, votes))
        terms = set().union(*word_terms)
        features = [term in terms for term in model.features.terms.to_pylist()] + votes
        features += [
            len(word_terms) >= threshold for threshold in (0, 16, 64, 256, 1024, 4096)
        ]

        assert voters.votes(TokenizedTexts(pa.array([text]))).tolist() == [votes]
        assert model.label_model.posterior(np.array([votes])) == pytest.approx(
            [posterior]
        )
        log_odds = model.base_log_odds + sum(model.weights * features)
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_weak_supervision_learns_new_terms_without_labels(spark):
    # Synthetic test data.
    insults = ["you idiot, shut up", "pathetic loser", "stupid scum", "damn moron"]
    texts = [
        f"{make_toxic_text(n)} {insults[n % 4]}" if n % 5 == 0 else generate_text(n, 40)
        for n in range(300)
    ]
    classifier = learn_toxicity(
        make_documents_df(spark, enumerate(texts)), max_examples=200
    )

    lexicon_score, new_term_score, clean_score = classifier.scores(
        pa.array([texts[0], make_toxic_text(900), ""])
    ).to_pylist()
    assert lexicon_score > new_term_score > 0.3 > clean_score


def test_default_voters_flag_expected_texts():
    # Synthetic test data.
    expected = {
        "Idiots! IDIOTS": {"insults:any"},
        "a moronic,loser": {"insults:any", "insults:several"},
        "I will hurt you, f**k": {"threat", "masked_word"},
        "a skilled oxymoron": set(),
        "": set(),
    }
    votes = DEFAULT_VOTERS.votes(TokenizedTexts(pa.array(list(expected))))
    assert [set(np.array(DEFAULT_VOTERS.names)[row]) for row in votes] == list(
        expected.values()
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(40_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.8, 0.6, 0.7, 0.5, 0.9], [0.02, 0.05, 0.1, 0.01, 0.03]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = np.where(rng.random(len(is_toxic)) < 0.95, votes[:, 2], False)
    votes = np.column_stack([votes, correlated_votes])
    distinct_votes, counts = np.unique(votes, axis=0, return_counts=True)

    label_model = fit_label_model(distinct_votes, counts, np.full(len(counts), np.nan))

    assert label_model.accuracies == pytest.approx(
        [is_toxic[flags].mean() for flags in votes.T], abs=0.05
    )
    assert (
        label_model.correlations[2, 5] > 0.8 > 0.1 > abs(label_model.correlations[0, 1])
    )
    assert label_model.posterior(np.array([[0, 0, 1, 0, 0, 1]]))[0] < 0.1


def test_distributed_label_model_fit_matches_local_fit(spark):
    rng = np.random.default_rng(4)
    is_toxic = rng.random(300) < 0.3
    votes = rng.random((300, 4)) < np.where(is_toxic[:, None], 0.9, 0.02)
    rows = [
        (votes[n].tolist(), float(is_toxic[n]) if n % 4 else None, n + 1)
        for n in range(300)
    ]
    vote_counts = spark.createDataFrame(
        rows, "votes array<boolean>, toxic double, count long"
    )
    ship_package(spark)

    local_model = fit_from_vote_counts(vote_counts, 4)
    distributed_model = fit_from_vote_counts(vote_counts, 4, local_rows=299)

    assert distributed_model.joint == pytest.approx(local_model.joint)
    assert distributed_model.parents.tolist() == local_model.parents.tolist()


def make_examples_df(spark, rows: list[tuple[str, float]]):
    ship_package(spark)
    indexed_rows = [(index - 50, *row) for index, row in enumerate(rows)]
    return spark.createDataFrame(indexed_rows, "draw long, text string, toxic double")


def test_predictive_terms_match_python_reference(spark):
    rng = np.random.default_rng(5)
    texts = [set(rng.choice(list("abcdefghijklmnop"), 4).tolist()) for _ in range(200)]
    labels = [1.0 if "a" in text else 0.8 * ("b" in text) for text in texts]
    word_counts = list(map(len, texts))
    base_rate = (np.dot(word_counts, labels) + 1) / (sum(word_counts) + 2)
    expected = {}
    for word in set().union(*texts):
        word_labels = [
            label for text, label in zip(texts, labels, strict=True) if word in text
        ]
        class_stats = (sum(word_labels), base_rate), (
            len(word_labels) - sum(word_labels),
            1 - base_rate,
        )
        evidence = sum(
            count * math.log(count / len(word_labels) / rate)
            for count, rate in class_stats
            if count
        )
        if np.mean(word_labels) >= 0.5 and evidence >= 4:
            expected[word] = evidence

    rows = list(zip(map(" ".join, texts), labels, strict=True))
    actual = select_predictive_terms(
        make_examples_df(spark, rows), TermThresholds(0.5, 4, 0.9)
    ).to_pylist()

    assert {row["term"]: row["evidence"] for row in actual} == pytest.approx(expected)
    assert {"a", "b"} <= expected.keys()


def test_selects_lenient_rule_only_if_terms_generalize_to_held_out_texts(spark):
    strict = TermThresholds(0.5, 1000, 0.9)
    lenient = TermThresholds(0.5, 1, 0.9)
    unique_words = [
        first + second for first in "abcdefghijkl" for second in "abcdefghij"
    ]

    def select_rule(shared_word: str, rules: list[TermThresholds]) -> TermThresholds:
        toxic = [(f"{word} {shared_word}", 1.0) for word in unique_words[:24]]
        return mine_terms(
            make_examples_df(
                spark, toxic + [(f"{x} the", 0.0) for x in unique_words[24:]]
            ),
            rules,
        )[0]

    # A word unique to one text fits the training labels perfectly but does not generalize.
    assert select_rule("the", [strict, lenient]) == strict._replace(evidence=1500)
    assert select_rule("zog", [strict, lenient]) == lenient._replace(evidence=1.5)


def test_selects_first_rule_for_empty_input(spark):
    rule, terms = mine_terms(make_examples_df(spark, []), CANDIDATE_RULES)
    assert (rule, len(terms)) == (TermThresholds(0.5, 12, 0.9), 0)


def test_logistic_regression_minimizes_loss():
    rng = np.random.default_rng(2)
    dense = rng.random((500, 30)) < 0.2
    targets = sigmoid(dense @ rng.normal(size=30) - 1)
    weights = fit_logistic(Features(*np.nonzero(dense), dense.shape), targets, -1.0)

    gradient = dense.T @ (sigmoid(dense @ weights - 1) - targets) + weights
    assert np.abs(gradient).max() < 0.05


def test_cross_validation_regularizes_noise_more_than_signal():
    rng = np.random.default_rng(3)
    dense = rng.random((300, 40)) < 0.1
    all_rows_mask = np.ones(300, bool)
    features = Features(*np.nonzero(dense), dense.shape)

    def select_penalty(targets: np.ndarray, validation_mask: np.ndarray) -> float:
        return cross_validated_penalty(
            features, 1.0 * targets, -2.2, [10, 0.1], validation_mask
        )

    assert select_penalty(dense[:, 0], all_rows_mask) == 0.1
    assert (
        select_penalty(rng.random(300) < 0.1, all_rows_mask)
        == select_penalty(dense[:, 0], ~all_rows_mask)
        == 10
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, sample_root):
    data_dir = f"{sample_root}/sf0.1"
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, data_dir))

    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    true_positives = sum(
        row["predicted"] and labels[row["doc_id"]] for row in held_out_rows
    )
    assert true_positives >= 0.85 * sum(labels[row["doc_id"]] for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in held_out_rows)
