"""Mine lexicons, fit the label model, and train the classifier on its posteriors."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    split,
    transform,
    xxhash64,
)

from stockfeed.llm.batches import list_array, sizes_to_offsets, make_sliced_udf
from stockfeed.llm.corpus import sanitized_text
from stockfeed.llm.toxicity.label_model import LabelModel, fit_from_vote_counts
from stockfeed.llm.toxicity.linear import (
    PENALTY,
    Features,
    cross_validated_penalty,
    fit_logistic,
    prior_log_odds,
)
from stockfeed.llm.toxicity.mining import (
    DEFAULT_RULE,
    TermThresholds,
    mine_terms,
    select_predictive_terms,
)
from stockfeed.llm.toxicity.scoring import FeatureSpace, ToxicityModel
from stockfeed.llm.toxicity.voters import DEFAULT_VOTERS, Voters
from stockfeed.llm.toxicity.words import TokenizedTexts
from stockfeed.storage.workspace import checkpoint, ship_package

MAX_EXAMPLES = 10_000

# The supplied voters were not selected to fit the labels, so they may need less regularization.
_VOTER_PENALTIES = (PENALTY, PENALTY / 10)

_NUM_MINHASHES = 4
_SHINGLE_SIZE = 5


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = DEFAULT_VOTERS,
    max_examples: int = MAX_EXAMPLES,
    threshold_grid: Sequence[TermThresholds] = (DEFAULT_RULE,),
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, with ``labels`` (``doc_id``, ``toxic``) for any subset.

    Labels are used to mine corpus-specific lexicons for the voters and to anchor the label model,
    which is fitted to the votes on all documents. The lexicons and classifier are fitted to a
    sample of at most ``max_examples`` labelled and ``max_examples`` unlabelled texts, with
    near-duplicates removed. If ``threshold_grid`` has several candidates for term selection, such
    as ``CANDIDATE_RULES``, one is chosen by cross-validation on the labelled texts.

    Null labels and labels with unknown or null ids are ignored. A document is toxic if any of its
    labels is positive. With no documents, or no evidence of toxicity, every text gets a low score.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    doc_labels = _deduplicate_labels(labels, texts)
    examples = checkpoint(
        _drop_near_duplicates(
            checkpoint(_sample_examples(texts, doc_labels, max_examples))
        )
    )

    thresholds, mined_terms = mine_terms(
        examples.where("toxic IS NOT NULL"), threshold_grid
    )
    base_voter_names, voters = voters.names, thresholds.with_lexicons(
        voters, mined_terms
    )
    label_model = _fit_label_model(texts, doc_labels, voters)
    posterior_udf = make_sliced_udf(
        docs.sparkSession, partial(_compute_posteriors, voters, label_model), "double"
    )
    flagged = examples.selectExpr("*", "toxic IS NOT NULL AS is_labelled")
    training_df = checkpoint(
        flagged.withColumn("toxic", coalesce("toxic", posterior_udf(col("text"))))
    )

    space = FeatureSpace(
        select_predictive_terms(training_df, thresholds)["term"].combine_chunks(),
        voters,
    )
    features, targets, is_labelled = _build_training_set(training_df, space)
    base_log_odds = prior_log_odds(targets)
    base_voter_indices = [
        len(space.terms) + voters.names.index(name) for name in base_voter_names
    ]
    is_base_voter = np.isin(np.arange(space.size), base_voter_indices)
    penalties = (
        np.where(is_base_voter, penalty, PENALTY) for penalty in _VOTER_PENALTIES
    )
    # Posteriors are derived from the votes, so only real labels can validate the voter penalty.
    penalty = cross_validated_penalty(
        features, targets, base_log_odds, penalties, is_labelled
    )
    weights = fit_logistic(features, targets, base_log_odds, penalty)
    return ToxicityModel(space, base_log_odds, weights, label_model)


def _deduplicate_labels(labels: DataFrame | None, texts: DataFrame) -> DataFrame:
    if labels is None:
        labels = texts.selectExpr("doc_id", "0 AS toxic").where(lit(False))
    valid_labels = labels.selectExpr(
        "doc_id", "double(boolean(toxic)) AS toxic"
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _sample_examples(
    texts: DataFrame, doc_labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample by smallest id hash, returning ``draw`` (the hash), ``text`` and nullable ``toxic``."""
    id_hashes = texts.select("doc_id").distinct().join(doc_labels, "doc_id", "left")
    id_hashes = checkpoint(id_hashes.select(xxhash64("doc_id").alias("draw"), "toxic"))
    labelled = _take_smallest_hashes(id_hashes.where("toxic IS NOT NULL"), sample_size)
    unlabelled = _take_smallest_hashes(id_hashes.where("toxic IS NULL"), sample_size)
    return (
        texts.withColumn("draw", xxhash64("doc_id"))
        .join(broadcast(labelled.union(unlabelled)), "draw")
        .groupBy("draw", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _take_smallest_hashes(id_hashes: DataFrame, sample_size: int) -> DataFrame:
    # Hashes are uniform, so a generous cutoff filters out most rows before the single-task limit.
    fraction = (2 * sample_size + 100) / max(id_hashes.count(), 1)
    return (
        id_hashes.where(col("draw") <= (fraction - 0.5) * 2.0**64)
        .orderBy("draw")
        .limit(sample_size)
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate by MinHash so the words of a heavily duplicated text don't all look predictive."""

    def compute_minhash(seed: Column) -> Column:
        return array_min(transform("shingles", lambda shingle: xxhash64(shingle, seed)))

    shingles_expr = f"transform(words, (word, at) -> xxhash64(slice(words, at + 1, {_SHINGLE_SIZE})))"
    signature = array(*(compute_minhash(lit(seed)) for seed in range(_NUM_MINHASHES)))
    first_per_bucket = (
        examples.select("draw", split("text", r"\s+").alias("words"))
        .withColumn("shingles", expr(shingles_expr))
        .select("draw", explode(signature).alias("family"))
        .groupBy("family")
        .agg(F.min("draw").alias("draw"))
    )
    first_in_all_buckets = (
        first_per_bucket.groupBy("draw").count().where(col("count") == _NUM_MINHASHES)
    )
    return examples.join(broadcast(first_in_all_buckets), "draw", "left_semi")


def _fit_label_model(
    texts: DataFrame, doc_labels: DataFrame, voters: Voters
) -> LabelModel:
    votes_udf = make_sliced_udf(
        texts.sparkSession, partial(_compute_votes, voters), "array<boolean>"
    )
    doc_votes = texts.select("doc_id", votes_udf(col("text")).alias("votes"))
    vote_counts = (
        doc_votes.join(doc_labels, "doc_id", "left").groupBy("votes", "toxic").count()
    )
    return fit_from_vote_counts(vote_counts, len(voters.names))


def _compute_votes(voters: Voters, texts: pa.Array) -> pa.ListArray:
    votes = voters.votes(TokenizedTexts(texts))
    return list_array(votes.ravel(), np.arange(len(texts) + 1) * votes.shape[1])


def _compute_posteriors(
    voters: Voters, label_model: LabelModel, texts: pa.Array
) -> pa.Array:
    return pa.array(label_model.posterior(voters.votes(TokenizedTexts(texts))))


def _build_training_set(
    training_df: DataFrame, space: FeatureSpace
) -> tuple[Features, np.ndarray, np.ndarray]:
    features_udf = make_sliced_udf(
        training_df.sparkSession,
        partial(_extract_feature_indices, space),
        "array<bigint>",
    )
    examples = training_df.withColumn("features", features_udf(col("text"))).drop(
        "text"
    )
    table = examples.toArrow().sort_by("draw")
    feature_lists = table["features"].combine_chunks()
    coordinates = (
        feature_lists.value_parent_indices().to_numpy(),
        feature_lists.flatten().to_numpy(),
    )
    features = Features(*coordinates, (len(feature_lists), space.size))
    return features, table["toxic"].to_numpy(), table["is_labelled"].to_numpy()


def _extract_feature_indices(space: FeatureSpace, texts: pa.Array) -> pa.ListArray:
    rows, columns, _ = space.of(texts)
    return list_array(
        columns[np.argsort(rows, kind="stable")], sizes_to_offsets(np.bincount(rows))
    )
