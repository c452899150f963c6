"""Score texts map-side with a trained classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stockfeed.llm.batches import make_sliced_udf
from stockfeed.llm.corpus import unique_column_name, sanitized_text
from stockfeed.llm.toxicity.label_model import LabelModel
from stockfeed.llm.toxicity.linear import Features, sigmoid
from stockfeed.llm.toxicity.voters import Voters
from stockfeed.llm.toxicity.words import TokenizedTexts

THRESHOLD = 0.3

# Longer texts are more likely to contain a flagged word by chance, so length is a feature.
_WORD_COUNT_BINS = np.array([0, 16, 64, 256, 1024, 4096])


@dataclass(frozen=True)
class FeatureSpace:
    """Binary text features: matched ``terms``, votes from ``voters`` and binned word count."""

    terms: pa.Array
    voters: Voters

    @property
    def size(self) -> int:
        return len(self.terms) + len(self.voters.names) + len(_WORD_COUNT_BINS)

    def of(self, texts: pa.Array) -> Features:
        tokenized = TokenizedTexts(texts)
        return self.of_words(tokenized, tokenized.counts())

    def of_words(self, tokenized: TokenizedTexts, word_counts: np.ndarray) -> Features:
        """Extract features from ``tokenized`` texts, which may contain only the relevant words.

        ``word_counts`` gives the number of distinct words in each original text.
        """
        term_rows, term_ids, _ = tokenized.occurrences(self.terms)
        length_flags = word_counts[:, None] >= _WORD_COUNT_BINS
        flag_rows, flag_ids = np.nonzero(
            np.hstack([self.voters.votes(tokenized), length_flags])
        )
        columns = np.append(term_ids, len(self.terms) + flag_ids)
        return Features(
            np.append(term_rows, flag_rows), columns, (len(word_counts), self.size)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier and the label model used to train it, which is kept for inspection."""

    features: FeatureSpace
    base_log_odds: float
    weights: np.ndarray
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.base_log_odds + self.features.of(texts).times(self.weights))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Scores depend only on the text, so identical texts score the same regardless of id. Null or
    empty texts score the same as a short text with no flagged words.
    """
    scored = docs.withColumn("score", _build_score_column(docs, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        docs.withColumn(score_col, _build_score_column(docs, model))
        .where(col(score_col) < threshold)
        .drop(score_col)
    )


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_sliced_udf(
        spark, lambda texts: broadcast_model.value.scores(texts), "double"
    )(sanitized_text())
