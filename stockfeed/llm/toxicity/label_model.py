"""A generative model of how voters flag toxic and clean texts, fitted by expectation-maximization.

Given the latent label, each vote depends on one other voter's vote. The dependencies form the tree
that maximizes conditional mutual information (Chow and Liu, 1968), so correlated voters are not
double-counted. Fitting needs only the count of each vote combination. Without known labels, a voter
is estimated to be accurate only if it agrees with several others.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockfeed.llm.toxicity.linear import sigmoid
from stockfeed.storage.workspace import checkpoint

MAX_ITERATIONS = 500
MAX_LOCAL_ROWS = 50_000

# A low initial accuracy would let EM explain voter agreement as a dependency among clean texts.
_INITIAL_ACCURACY = 0.9
_TOLERANCE = 1e-5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelModel:
    """Label model where ``joint[label, v, a, w, b]`` is P(label, v votes a, w votes b)."""

    joint: np.ndarray
    parents: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """For each voter, the probability that a text it flags is toxic."""
        clean, toxic = np.einsum("lvv->lv", self.joint[:, :, 1, :, 1])
        return toxic / (clean + toxic)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between voters, controlling for the label."""
        pairwise = self.joint[:, :, 1, :, 1]
        marginals = np.einsum("lvv->lv", pairwise)
        independent = np.einsum(
            "lv,lw,l->lvw", marginals, marginals, 1 / self._label_shares()
        )
        covariance = (pairwise - independent).sum(axis=0)
        std = np.sqrt(np.diag(covariance))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is toxic for each row of ``votes``."""
        votes = votes.astype(np.intp)
        voters = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        log_joint = np.log(self.joint[:, voters, votes, self.parents, parent_votes])
        log_parent_marginal = np.log(
            self.joint[:, self.parents, parent_votes, self.parents, parent_votes]
        )
        # The first voter is the root and its own parent, so its term includes the label prior.
        clean, toxic = log_joint.sum(axis=2) - log_parent_marginal[:, :, 1:].sum(axis=2)
        return sigmoid(toxic - clean)

    def _label_shares(self) -> np.ndarray:
        return self.joint[:, 0, :, 0, :].sum(axis=(1, 2))


# E-step: sums ``_expected_counts`` over all votes, given the current and previous models.
_Counter = Callable[[LabelModel | None, LabelModel | None], np.ndarray]


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
) -> LabelModel:
    """Fit the model to rows of ``votes`` weighted by ``counts``, with ``labels`` of 0, 1 or NaN.

    Logs a warning if the fit does not converge within ``max_iterations``.
    """
    return _fit_em(
        partial(_expected_counts, votes, counts, labels), votes.shape[1], max_iterations
    )


def fit_from_vote_counts(
    vote_counts: DataFrame, num_voters: int, local_rows: int = MAX_LOCAL_ROWS
) -> LabelModel:
    """Fit the model to a DataFrame of ``votes``, their ``count`` and a nullable ``toxic`` label.

    Inputs of up to ``local_rows`` rows are collected to the driver. Larger inputs stay on the
    executors, which aggregate the counts for each iteration. Both paths produce the same model.
    """
    vote_counts = checkpoint(vote_counts)
    if vote_counts.count() <= local_rows:
        return fit_label_model(
            *_vote_counts_to_arrays(
                vote_counts.orderBy("votes", "toxic").toArrow(), num_voters
            )
        )

    def run_e_step(model: LabelModel | None, before: LabelModel | None) -> np.ndarray:
        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stats = _expected_counts(
                    *_vote_counts_to_arrays(batch, num_voters), model, before
                )
                yield pa.record_batch({"cell": np.arange(len(stats)), "count": stats})

        partial_counts = vote_counts.mapInArrow(
            compute_partial_counts, "cell bigint, count double"
        )
        return (
            partial_counts.groupBy("cell")
            .sum("count")
            .toArrow()
            .sort_by("cell")
            .column(1)
            .to_numpy()
        )

    return _fit_em(run_e_step, num_voters, MAX_ITERATIONS)


def _vote_counts_to_arrays(
    vote_counts: pa.Table | pa.RecordBatch, num_voters: int
) -> tuple[np.ndarray, ...]:
    columns = (
        pc.list_flatten(vote_counts["votes"]),
        vote_counts["count"],
        vote_counts["toxic"],
    )
    votes, counts, labels = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    return votes.reshape(-1, num_voters), counts, labels


def _fit_em(e_step: _Counter, num_voters: int, max_iterations: int) -> LabelModel:
    model, stats = None, e_step(None, None)
    for _ in range(max_iterations):
        pair_counts = stats[:-1].reshape(2, num_voters, 2, num_voters, 2)
        joint = _estimate_joint(pair_counts)
        previous_model = model
        model = LabelModel(joint, _dependency_tree(joint))
        stats = e_step(model, previous_model)
        if stats[-1] <= _TOLERANCE * pair_counts[:, 0, :, 0, :].sum():
            return model
    log.warning("the label model has not converged in %d iterations", max_iterations)
    return model


def _expected_counts(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    model: LabelModel | None,
    before: LabelModel | None,
) -> np.ndarray:
    """Return the expected count per ``joint`` cell, followed by the total change in soft labels.

    The change is measured against the previous model, ``before``. A model of None means the initial
    estimate. Results are additive across batches of rows.
    """

    def compute_soft_labels(label_model: LabelModel | None) -> np.ndarray:
        initial_probs = 1 - (1 - _INITIAL_ACCURACY) ** votes.sum(axis=1)
        return np.where(
            np.isnan(labels),
            label_model.posterior(votes) if label_model else initial_probs,
            labels,
        )

    toxic_probs = compute_soft_labels(model)
    weights = counts * np.stack([1 - toxic_probs, toxic_probs])
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(-1, 2 * votes.shape[1]).astype(float)
    )
    pair_counts = (one_hot.T * weights[:, None, :]) @ one_hot
    return np.append(
        pair_counts, counts @ np.abs(toxic_probs - compute_soft_labels(before))
    )


def _estimate_joint(pair_counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed joint probabilities from the expected counts."""
    num_voters = pair_counts.shape[1]
    label_counts = pair_counts[:, 0, :, 0, :].sum(axis=(1, 2))
    # Add one pseudo-observation with uniformly random votes, split between labels by frequency.
    pseudo_counts = np.full((num_voters, 2, num_voters, 2), 0.25)
    pseudo_counts[np.arange(num_voters), :, np.arange(num_voters), :] = np.eye(2) / 2
    priors = (label_counts + [1, 0.01]) / (label_counts.sum() + 1.01)
    return (pair_counts + np.multiply.outer(priors, pseudo_counts)) / (
        label_counts.sum() + 1
    )


def _dependency_tree(joint: np.ndarray) -> np.ndarray:
    """Return each voter's parent in a maximum spanning tree rooted at the first voter."""
    marginals = np.einsum("lvava->lva", joint)
    independent = np.einsum(
        "lva,lwb,l->lvawb", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
    )
    log_ratio = np.log(joint / independent, out=np.zeros_like(joint), where=joint > 0)
    mutual_info = (joint * log_ratio).sum(axis=(0, 2, 4))
    parents = np.zeros(len(mutual_info), np.intp)
    in_tree = np.arange(len(parents)) == 0
    while not in_tree.all():
        candidates = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(candidates.argmax(), candidates.shape)
        parents[child], in_tree[child] = parent, True
    return parents
