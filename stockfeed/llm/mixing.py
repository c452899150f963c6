"""Mix sources to target weights using Poisson sampling.

A source's sampling *rate* is the expected number of copies of each document needed for the source
to reach its target share. Each document's copy count is Poisson-distributed with that mean. All
randomness comes from hashing the document with a seed, so task retries produce the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from stockfeed.llm.corpus import quoted_col
from stockfeed.operators.ordering import range_partition, with_row_number
from stockfeed.operators.skew import adaptive_join, join_summary
from stockfeed.session import get_shuffle_partitions
from stockfeed.storage.workspace import checkpoint

TEMPERATURE = 2.0


def source_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    scale: float = 1.0,
    size_col: Column | str | None = None,
    others: float = 0,
) -> DataFrame:
    """Return each ``source`` with its ``size``, its ``share`` of the mix and its sampling ``rate``.

    Size is the document count, or the sum of ``size_col`` (e.g. a token count) with nulls as 0. The
    expected mix size is ``scale`` times the corpus size. Shares are proportional to ``weights`` over
    the sources present, with ``others`` as the default weight. Without ``weights``, shares are
    proportional to ``size ** (1 / temperature)``, which upsamples small sources. A null source is
    treated like any other and keyed by ``None``. A source of size 0 has rate 0.
    """
    factors = scale, others, *(weights or {}).values()
    if temperature <= 0 or not all(0 <= factor < math.inf for factor in factors):
        raise ValueError(
            "temperature must be positive; scale and weights finite and not negative"
        )
    source_size = (
        F.count("*") if size_col is None else coalesce(F.sum(size_col), lit(0))
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _source_weight(weights, others)
    )
    sources_df = checkpoint(
        docs_df.groupBy("source")
        .agg(source_size.cast("double").alias("size"))
        .withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    )
    corpus_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = when(
        share > 0, share * scale * (corpus_size or 0.0) / col("size")
    ).otherwise(0.0)
    return sources_df.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs_df: DataFrame,
    rates_df: DataFrame | None = None,
    seed: int = 0,
    places: bool = True,
) -> DataFrame:
    """Resample each document at its source's rate and return the rows in random order.

    ``rates_df`` has one row per ``source`` and defaults to ``source_rates(docs_df)``; sources without
    a rate are dropped. If ``places`` is true, adds a 1-based ``copy_no`` and a ``position`` in [0, 1)
    that can restore the order of a stored mix. The rows and their order depend on the seed, not on
    the partitioning. Rows with null ids or texts are sampled like any other, and duplicate rows are
    sampled independently.
    """
    if rates_df is None:
        rates_df = source_rates(docs_df)
    # Wrap sources and ids in structs to make the join keys null-safe.
    source_key = struct("source").alias("source")
    packed_df = docs_df.select(
        struct(*map(quoted_col, docs_df.columns)).alias("doc"),
        struct("doc_id").alias("id"),
        xxhash64("text").alias("text_hash"),
        source_key,
    )
    hash_cols = lit(seed).cast("long"), "id", "text_hash", "repeat"
    sampled_df = (
        join_summary(
            _with_occurrence_numbers(packed_df),
            rates_df.select(source_key, "rate"),
            ["source"],
        )
        .withColumn(
            "copies", poisson_quantile(_hash_to_uniform(*hash_cols), col("rate"))
        )
        .withColumn("copy_no", expr("explode(slice(sequence(0L, copies), 2, copies))"))
        .select(
            "doc", "copy_no", _hash_to_uniform(*hash_cols, "copy_no").alias("position")
        )
    )
    # Positions are uniform, so equal-width ranges give balanced partitions without sampling.
    num_partitions = get_shuffle_partitions(docs_df.sparkSession)
    partitioned_df = sampled_df.repartitionById(
        num_partitions, (col("position") * num_partitions).cast("int")
    )
    added_cols = ["copy_no", "position"] if places else []
    doc_cols = [
        col("doc")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in added_cols
    ]
    return partitioned_df.sortWithinPartitions("position").select(
        *doc_cols, *added_cols
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space because the first ones underflow for a large mean. The tail
    probability beyond the largest count evaluated is less than 2**-53.
    """
    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 12).cast("int"))

    def make_state(count: Column, log_term: Column, remaining: Column) -> Column:
        return struct(
            count.alias("count"), log_term.alias("log_term"), remaining.alias("rest")
        )

    def update_state(state: Column, count: Column) -> Column:
        log_term = state["log_term"] + log(mean / count)
        next_state = make_state(count, log_term, state["rest"] - exp(log_term))
        return when(state["rest"] >= 0, next_state).otherwise(state)

    return aggregate(
        counts, make_state(lit(0), -mean, probability - exp(-mean)), update_state
    )["count"]


def _with_occurrence_numbers(packed_df: DataFrame) -> DataFrame:
    """Number the rows within each (id, text) group. Only rows with duplicate ids are sorted."""
    duplicate_ids_df = checkpoint(
        packed_df.groupBy("id").count().where("count > 1").select("id")
    )
    first_occurrence = lit(1).cast("long")
    if duplicate_ids_df.isEmpty():
        return packed_df.withColumn("repeat", first_occurrence)
    unique_df, duplicates_df = (
        adaptive_join(packed_df, duplicate_ids_df, ["id"], how)
        for how in ("left_anti", "left_semi")
    )
    # The source partition id lets a range boundary fall between otherwise identical rows.
    keyed_df = duplicates_df.selectExpr(
        "*", "xxhash64(string(doc)) AS rest", "spark_partition_id() AS origin"
    )
    partitioned_df = range_partition(keyed_df, "id", "text_hash", "rest", "origin")
    numbered_df = with_row_number(
        partitioned_df, "repeat", ["id", "text_hash"], many_groups=True
    )
    return unique_df.withColumn("repeat", first_occurrence).unionByName(
        numbered_df.select(*packed_df.columns, "repeat")
    )


def _hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def _source_weight(weights: Mapping[str | None, float], others: float) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)), lit(list(named_weights.values()))
    )
    mapped_weight = try_element_at(
        weight_map.cast("map<string, double>"), col("source")
    )
    null_source_weight = when(col("source").isNull(), float(weights.get(None, others)))
    return coalesce(mapped_weight, null_source_weight, lit(float(others)))
