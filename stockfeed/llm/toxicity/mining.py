"""Mine terms that predict toxicity, using fixed or cross-validated thresholds.

The examples are a bounded sample with a ``text``, a ``toxic`` label from 0 to 1 and a random
``draw``. Terms are counted in Spark, and only words that could meet the candidate thresholds are
collected to the driver.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, try_divide, zeroifnull

from stockfeed.llm.batches import SLICE_BYTES, split_by_size, make_sliced_udf
from stockfeed.llm.toxicity.linear import FOLDS, held_out_loss, prior_log_odds
from stockfeed.llm.toxicity.scoring import FeatureSpace
from stockfeed.llm.toxicity.voters import Voters
from stockfeed.llm.toxicity.words import TokenizedTexts
from stockfeed.storage.workspace import checkpoint

# Each distinct word matching a stem counts as a mention. The cap stops one text from dominating.
_MENTIONS_PER_TEXT = 3
_NO_FOLD = -1


class TermThresholds(NamedTuple):
    """A term selection rule: the minimum ``precision`` and ``evidence`` of a predictive term.

    Precision is the fraction of a term's mentions that are toxic. Evidence is the log-likelihood
    ratio of that fraction against the base rate over all mentions. ``sure`` is the minimum
    precision of a high-confidence term.
    """

    precision: float
    evidence: float
    sure: float

    def telling(self, terms: pa.Table) -> pa.Table:
        is_precise = pc.field("precision") >= self.precision
        return terms.filter(is_precise & (pc.field("evidence") >= self.evidence))

    def with_lexicons(self, voters: Voters, terms: pa.Table) -> Voters:
        """Return ``voters`` plus lexicons of predictive and high-confidence words and stems."""
        is_stem = pc.ends_with(pc.field("term"), "*")
        is_high_confidence = pc.field("precision") >= self.sure
        lexicon_filters = {
            "mined_words": ~is_stem,
            "mined_stems": is_stem,
            "sure_words": ~is_stem & is_high_confidence,
            "sure_stems": is_stem & is_high_confidence,
        }
        predictive_terms = self.telling(terms)
        for name, predicate in lexicon_filters.items():
            voters = voters.with_lexicon(
                name, predictive_terms.filter(predicate)["term"].to_pylist()
            )
        return voters


DEFAULT_RULE = TermThresholds(precision=0.5, evidence=9, sure=0.95)
CANDIDATE_RULES = tuple(
    map(TermThresholds._make, product((0.5, 0.75), (8, 4, 16, 32), (0.9, 0.99)))
)


def mine_terms(
    labelled: DataFrame, rules: Sequence[TermThresholds]
) -> tuple[TermThresholds, pa.Table]:
    """Select the best of ``rules`` by cross-validation and return it with its predictive terms.

    Each fold is scored by a classifier whose terms, lexicons and weights all come from the other
    folds. The best rule has the lowest cross-entropy. Evidence grows with the number of examples,
    so the evidence threshold is scaled up from the training folds to the full sample.

    Ties go to the first rule, such as when there are no examples. A single rule is used unchanged.
    """
    if len(rules) == 1:
        return rules[0], select_predictive_terms(labelled, rules[0])
    terms = _compute_term_stats(labelled, rules, [_NO_FOLD, *range(FOLDS)])
    compact = partial(_compact_texts, pc.unique(terms["term"]))
    compact_udf = make_sliced_udf(
        labelled.sparkSession, compact, "struct<text string, words bigint>"
    )
    compacted = labelled.select("draw", "toxic", compact_udf(col("text")).alias("gist"))
    examples = compacted.select("draw", "toxic", "gist.*").toArrow().sort_by("draw")
    tokenized = TokenizedTexts(examples["text"].combine_chunks())
    word_counts = examples["words"].to_numpy()
    targets = examples["toxic"].to_numpy()
    folds = examples["draw"].to_numpy() % FOLDS

    def get_training_stats(fold: int) -> pa.Table:
        return terms.filter(pc.field("left_out") == fold)

    def compute_fold_loss(rule: TermThresholds, fold: int) -> float:
        predictive_terms = rule.telling(get_training_stats(fold))
        is_held_out = folds == fold
        voters = rule.with_lexicons(Voters({}, {}), predictive_terms)
        features = FeatureSpace(
            predictive_terms["term"].combine_chunks(), voters
        ).of_words(tokenized, word_counts)
        return held_out_loss(
            features, targets, prior_log_odds(targets[~is_held_out]), is_held_out
        ).sum()

    best_rule = min(
        rules,
        key=lambda rule: sum(
            compute_fold_loss(rule, fold) for fold in np.unique(folds)
        ),
    )
    scaled_rule = best_rule._replace(evidence=best_rule.evidence * FOLDS / (FOLDS - 1))
    return scaled_rule, scaled_rule.telling(get_training_stats(_NO_FOLD))


def select_predictive_terms(examples: DataFrame, rule: TermThresholds) -> pa.Table:
    """Return each ``term`` that meets ``rule``, sorted, with its ``precision`` and ``evidence``."""
    return _compute_term_stats(examples, [rule], [_NO_FOLD])


def _compute_term_stats(
    examples: DataFrame, rules: Sequence[TermThresholds], folds: Sequence[int]
) -> pa.Table:
    """Compute term statistics with each of ``folds`` held out in turn, recorded as ``left_out``.

    Only terms that meet the lowest thresholds in ``rules`` are returned.
    """
    names = [
        f"{metric}_{fold}" for metric in ("toxic", "mentions") for fold in range(FOLDS)
    ]
    schema = ", ".join(["term string", *(f"{name} double" for name in names)])
    sums = checkpoint(
        examples.mapInArrow(_aggregate_term_batches, schema).groupBy("term").sum()
    )
    sums = sums.toDF("term", *names)
    totals = sums.select(
        *(zeroifnull(F.sum(name)).alias(name) for name in names)
    ).first()

    def compute_fold_stats(held_out_fold: int) -> DataFrame:
        toxic_cols, mention_cols = (
            [f"{metric}_{fold}" for fold in range(FOLDS) if fold != held_out_fold]
            for metric in ("toxic", "mentions")
        )
        base_rate = (sum(totals[x] for x in toxic_cols) + 1) / (
            sum(totals[x] for x in mention_cols) + 2
        )
        count = sum(map(col, mention_cols))
        precision = try_divide(sum(map(col, toxic_cols)), count)
        clean_gain = zeroifnull(
            (1 - precision) * log((1 - precision) / (1 - base_rate))
        )
        evidence = count * (precision * log(precision / base_rate) + clean_gain)
        return (
            sums.select(lit(held_out_fold), "term", precision, evidence)
            .toDF("left_out", "term", "precision", "evidence")
            .where(
                col("precision")
                >= max(base_rate, min(rule.precision for rule in rules))
            )
            .where(col("evidence") >= min(rule.evidence for rule in rules))
        )

    return (
        reduce(DataFrame.union, map(compute_fold_stats, folds))
        .toArrow()
        .sort_by("term")
    )


def _aggregate_term_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            tokenized = TokenizedTexts(batch["text"][row_slice])
            rows, term_ids, match_counts = tokenized.occurrences(tokenized.terms)
            mentions = np.minimum(match_counts, _MENTIONS_PER_TEXT)
            toxic_mentions = mentions * batch["toxic"][row_slice].to_numpy()[rows]
            bin_ids = (
                batch["draw"][row_slice].to_numpy()[rows] % FOLDS * len(tokenized.terms)
                + term_ids
            )
            sums = {"term": tokenized.terms}
            for metric, weights in (("toxic", toxic_mentions), ("mentions", mentions)):
                by_fold = np.bincount(
                    bin_ids, weights, FOLDS * len(tokenized.terms)
                ).reshape(FOLDS, -1)
                sums |= {f"{metric}_{fold}": row for fold, row in enumerate(by_fold)}
            yield pa.record_batch(sums)


def _compact_texts(terms: pa.Array, texts: pa.Array) -> pa.StructArray:
    """Reduce each text to the words that match ``terms`` and its total distinct word count."""
    tokenized = TokenizedTexts(texts)
    return pa.StructArray.from_arrays(
        [tokenized.matching(terms), tokenized.counts()], ["text", "words"]
    )
