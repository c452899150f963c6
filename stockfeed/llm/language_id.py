"""Word-based language identification with backoff to progressively shorter character n-grams.

See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (VarDial
2016). A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, at the longest length with a match.
The predicted language is the one with the highest total score over all words in the text.

The model is an unpruned table of every feature seen in training. Its most frequent words are also
broadcast as a cache; all other words are scored by joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    when,
)

from stockfeed.llm.batches import (
    list_array,
    sizes_to_offsets,
    lookup_distinct_indices,
    concat_ranges,
    make_sliced_udf,
)
from stockfeed.llm.corpus import quoted_col, unique_column_name, sanitized_text
from stockfeed.operators.skew import adaptive_join, join_summary
from stockfeed.storage.workspace import checkpoint, materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 5
CACHE_ENTRIES = 1 << 20

# Longer runs of letters, as in scripts without spaces, are split into several words.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,39}"
_WHOLE_WORD = 0

# An unseen feature is treated as this many times rarer than the rarest feature in any language.
_UNKNOWN_PENALTY = 10
# Scores are fixed-point integers with this scale, so sums do not depend on aggregation order.
_SCORE_SCALE = 1 << 24
_LOOKUP_SCHEMA = (
    "n_words int, sums array<struct<lang: string, score: bigint>>, missed array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A materialized score table, its language count, and its alphabetically first language.

    ``entries`` has one row per observed ``feature``, ``length`` (0 for whole words) and ``lang``.
    ``score`` is the log frequency minus the baseline for unseen features, which keeps the table
    sparse. ``uses`` is the feature's count across languages; ``is_first`` flags one row per feature.
    """

    entries: DataFrame
    longest_ngram: int
    languages: int
    first_language: str | None


class WordCache:
    """In-memory cache of all model entries for a subset of words."""

    def __init__(self, entries: pa.Table) -> None:
        words = entries["word"].combine_chunks().dictionary_encode()
        languages = entries["lang"].combine_chunks().dictionary_encode()
        order = np.argsort(words.indices.to_numpy(), kind="stable")
        self._words = words.dictionary
        self._names = languages.dictionary
        self._sizes = np.bincount(words.indices.to_numpy()).astype(np.int32)
        self._offsets = sizes_to_offsets(self._sizes)
        self._languages = languages.indices.to_numpy()[order]
        self._scores = entries["score"].to_numpy()[order]

    def look_up(self, word_lists: pa.ListArray) -> pa.StructArray:
        """Return each list's word count, per-language score ``sums`` and cache misses (``missed``)."""
        offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        words = word_lists.flatten().dictionary_encode()
        word_ids = words.indices.to_numpy()
        cache_indices = lookup_distinct_indices(words.dictionary, self._words)
        hits = np.flatnonzero(cache_indices >= 0)
        entries = concat_ranges(
            self._offsets[cache_indices[hits]], self._sizes[cache_indices[hits]]
        )
        entry_word_ids = np.repeat(hits, self._sizes[cache_indices[hits]])

        sums = np.zeros((len(word_lists), len(self._names)), np.int64)
        for language in np.unique(self._languages[entries]):
            in_language = self._languages[entries] == language
            scores = np.zeros(len(cache_indices), np.int64)
            scores[entry_word_ids[in_language]] = self._scores[entries[in_language]]
            sums[:, language] = np.diff(sizes_to_offsets(scores[word_ids])[offsets])
        rows, languages = np.nonzero(sums)
        score_fields = [self._names.take(languages), sums[rows, languages]]
        is_miss = cache_indices[word_ids] < 0
        columns = {
            "n_words": word_lists.value_lengths(),
            "sums": list_array(
                pa.StructArray.from_arrays(score_fields, ["lang", "score"]),
                sizes_to_offsets(np.count_nonzero(sums, axis=1)),
            ),
            "missed": list_array(
                word_lists.flatten().filter(is_miss), sizes_to_offsets(is_miss)[offsets]
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def fit_language_model(
    docs_df: DataFrame, longest_ngram: int = MAX_NGRAM_LENGTH
) -> LanguageModel:
    """Fit a model on word and n-gram counts of all documents with a ``lang``, duplicates included."""
    occurrences_df = docs_df.where("lang IS NOT NULL").select(
        "lang", explode(_words()).alias("word")
    )
    word_counts_df = materialize(occurrences_df.groupBy("lang", "word").count())
    by_length_df = word_counts_df.selectExpr(
        "*", f"explode(sequence(1, {longest_ngram:d})) AS length"
    )
    grouped_ngrams = (
        _with_ngrams(by_length_df).dropna().groupBy("lang", "length", "feature")
    )
    counts_df = materialize(grouped_ngrams.agg(F.sum("count").alias("count"))).union(
        word_counts_df.select("lang", lit(_WHOLE_WORD), "word", "count")
    )
    totals_df = checkpoint(
        counts_df.groupBy("lang", "length")
        .agg(F.sum("count").alias("total"), F.min("count").alias("least"))
        .selectExpr("*", "min(least / total) OVER (PARTITION BY length) AS rarest")
    )
    feature_window = "OVER (PARTITION BY length, feature)"
    entries_df = join_summary(counts_df, totals_df, ["lang", "length"]).selectExpr(
        "length",
        "feature",
        "lang",
        f"bigint(ln(count / total / rarest * {_UNKNOWN_PENALTY}) * {_SCORE_SCALE}) AS score",
        f"sum(count) {feature_window} AS uses",
        f"lang = min(lang) {feature_window} AS is_first",
    )
    language_stats = totals_df.selectExpr("count(DISTINCT lang)", "min(lang)").first()
    return LanguageModel(materialize(entries_df), longest_ngram, *language_stats)


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] | None = None,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, that language's probability for an average word of the text.

    Predictions use only the text. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if the model has no languages. Ties go to the alphabetically first language. Every
    row gets a prediction, regardless of its id.

    Rows are materialized and may be shuffled, so use ``keep`` to select only the columns needed.
    At most ``cache_entries`` model entries are broadcast; this does not affect predictions or scores.
    """
    spark = docs_df.sparkSession
    cache = spark.sparkContext.broadcast(_build_word_cache(model, cache_entries))
    lookup_udf = make_sliced_udf(
        spark, lambda word_lists: cache.value.look_up(word_lists), _LOOKUP_SCHEMA
    )
    row_id_col, lookup_col, best_col = (
        unique_column_name(docs_df, name) for name in ("row", "found", "best")
    )
    lookups_df = materialize(
        docs_df.select(
            *map(quoted_col, docs_df.columns if keep is None else keep),
            monotonically_increasing_id().alias(row_id_col),
            lookup_udf(_words()).alias(lookup_col),
        )
    )
    scores_df = _sum_text_scores(
        lookups_df.select(col(row_id_col).alias("row"), f"{lookup_col}.*"), model
    )
    best_fields = (
        "min_by(lang, (-score, lang)) AS lang, sort_array(collect_list(score)) AS sums"
    )
    best_df = scores_df.groupBy("row").agg(expr(f"struct({best_fields})"))
    prediction_cols = _prediction(col(best_col), col(lookup_col)["n_words"], model)
    predictions_df = lookups_df.join(
        best_df.toDF(row_id_col, best_col), row_id_col, "left"
    ).withColumns(prediction_cols)
    return predictions_df.drop(row_id_col, lookup_col, best_col)


def _words() -> Column:
    return regexp_extract_all(lower(sanitized_text()), lit(_WORD_PATTERN), 0)


def _with_ngrams(words_df: DataFrame) -> DataFrame:
    """Explode distinct, space-padded words into n-grams. Words too short for ``length`` get null."""
    starts_expr = (
        "if(length <= length(word) + 2, sequence(1, length(word) - length + 3), NULL)"
    )
    exploded_df = words_df.selectExpr("*", f"explode_outer({starts_expr}) AS start")
    return exploded_df.selectExpr(
        "*", "substring(concat(' ', word, ' '), start, length) AS feature"
    )


def _word_entries(model: LanguageModel) -> DataFrame:
    return model.entries.where(col("length") == _WHOLE_WORD).withColumnRenamed(
        "feature", "word"
    )


def _build_word_cache(model: LanguageModel, entries: int) -> WordCache:
    """Cache whole log-frequency buckets, most frequent first, up to ``entries`` rows.

    There are few buckets, so their sizes are cheap to collect. Most words occur only once and are
    excluded, as they are cheaper to join than to broadcast.
    """
    words_df = (
        _word_entries(model)
        .where("uses > 1")
        .selectExpr("*", "floor(4 * log2(uses)) AS level")
    )
    level_counts = sorted(words_df.groupBy("level").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in level_counts)
    cached_levels = [
        level
        for (level, _), size in zip(level_counts, cumulative_sizes, strict=True)
        if size <= entries
    ]
    cached_df = words_df.where(col("level").isin(cached_levels)).select(
        "word", "lang", "score"
    )
    return WordCache(cached_df.toArrow())


def _sum_text_scores(lookups_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the total ``score`` of each ``row`` for every ``lang`` with a matching feature."""
    misses_df = lookups_df.select("row", explode("missed").alias("word"))
    miss_scores_df = adaptive_join(
        misses_df, _score_words(misses_df.select("word").distinct(), model), ["word"]
    )
    all_scores_df = lookups_df.select("row", inline("sums")).unionByName(
        miss_scores_df.drop("word")
    )
    return all_scores_df.groupBy("row", "lang").agg(F.sum("score").alias("score"))


def _score_words(words_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score whole words, then back off to shorter n-grams for unmatched words (null ``lang``)."""
    joined_df = words_df.join(_word_entries(model), "word", "left")
    scores_df = step_df = materialize(joined_df.select("word", "lang", "score"))
    for length in range(model.longest_ngram, 0, -1):
        if (unmatched_df := step_df.where("lang IS NULL").select("word")).isEmpty():
            break
        step_df = materialize(_score_with_backoff(unmatched_df, model, length))
        scores_df = scores_df.union(step_df)
    return scores_df.where("lang IS NOT NULL")


def _score_with_backoff(
    words_df: DataFrame, model: LanguageModel, length: int
) -> DataFrame:
    ngrams_df = _with_ngrams(words_df.withColumn("length", lit(length)))
    entries_df = model.entries.where(col("length") == length).drop("length")
    return (
        adaptive_join(ngrams_df, entries_df, ["feature"], "left")
        .groupBy("word", "lang")
        .agg(F.sum("score").alias("total"), count_if("is_first").alias("firsts"))
        .selectExpr("*", "sum(firsts) OVER (PARTITION BY word) AS known")
        .where("lang IS NOT NULL OR known = 0")
        .selectExpr("word", "lang", "total div nullif(known, 0) AS score")
    )


def _prediction(
    best: Column, n_words: Column, model: LanguageModel
) -> dict[str, Column]:
    """Build the ``lang_pred`` and ``score`` columns. Languages missing from ``best`` have sum 0."""
    sums = coalesce(best["sums"], array())
    max_sum = coalesce(array_max(sums), lit(0))

    def compute_odds(total: Column) -> Column:
        return exp((total - max_sum) / n_words / _SCORE_SCALE)

    unmatched_odds = (model.languages - F.size(sums)) * compute_odds(lit(0))
    total_odds = aggregate(
        sums, unmatched_odds, lambda acc, total: acc + compute_odds(total)
    )
    can_predict = (n_words > 0) & lit(model.languages > 0)
    language = coalesce(best["lang"], lit(model.first_language))
    return {
        "lang_pred": when(can_predict, language).otherwise(UNDETERMINED),
        "score": when(can_predict, 1 / total_odds).otherwise(0.0),
    }
