"""Predict a style's material from its product copy when the material id is missing or unknown.

The model is complement naive Bayes over hashed unigrams and bigrams. The complement variant keeps
unseen terms from biasing predictions towards rare materials. Bigrams distinguish 'suede upper',
which names the material, from 'suede finish', which does not. Training only aggregates counts, so
it is not iterative.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lower, max_by, split, when

from stockfeed.config import MATERIAL_ATTRIBUTE
from stockfeed.learning.models import train_or_load_model, assign_split
from stockfeed.operators.skew import broadcast_if_small
from stockfeed.sources.tables import BULLETS, Tables
from stockfeed.storage.workspace import checkpoint

MODEL_NAME = "materials"

_HASH_BUCKETS = 1 << 16
_SMOOTHING = 0.3


def label_product_copy(
    product_copy: DataFrame, styles: DataFrame, attribute_codes: DataFrame
) -> DataFrame:
    """Return each style's latest ``text``, with ``known_id`` if a header has a valid material."""
    materials = (
        attribute_codes.where(
            (col("attr_group") == MATERIAL_ATTRIBUTE) & (col("attr_id") != "")
        )
        .select("attr_id")
        .distinct()
    )
    labels = (
        styles.join(broadcast_if_small(materials), col("rem") == col("attr_id"), "left")
        .groupBy("style_ref")
        .agg(F.max("attr_id").alias("known_id"))
    )
    text = concat_ws("\n", "title", "description", *BULLETS)
    latest_texts = product_copy.groupBy(col("t2tref").alias("style_ref")).agg(
        max_by(text, "row_no").alias("text")
    )
    return latest_texts.join(labels, "style_ref")


def fit_materials(labelled: DataFrame) -> PipelineModel:
    """Train a classifier that predicts ``known_id`` from ``text``."""
    indexer = StringIndexer(inputCol="known_id", outputCol="label").fit(labelled)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(modelType="complement", smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="suggested_id", labels=indexer.labels
        ),
    ]
    examples = indexer.transform(_with_terms(labelled)).select("label", "terms")
    return Pipeline(stages=stages).fit(examples)


def suggest_materials(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``suggested_id`` column predicted from ``text``."""
    return model.transform(_with_terms(df)).select(*df.columns, "suggested_id")


def attribute_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Train and save the model, or reuse it, and suggest a material for each style with copy."""
    tables = Tables(spark, data_dir)
    subset = when(col("known_id").isNull(), "unlabelled").otherwise(assign_split())
    examples = label_product_copy(
        tables.product_copy, tables.styles, tables.attribute_codes
    )
    examples = checkpoint(examples.withColumn("subset", subset))
    if model := train_or_load_model(
        MODEL_NAME, fit_materials, examples, output_dir, reuse_model
    ):
        scored = suggest_materials(model, examples)
    else:
        scored = examples.withColumn("suggested_id", lit(None).cast("string"))
    return scored.select("style_ref", "subset", "known_id", "suggested_id")


def _with_terms(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("words", split(lower("text"), r"[^\p{L}\p{N}]+"))
    bigrams = (
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat_ws(' ', a, b))"
    )
    return tokenized.selectExpr(
        "* EXCEPT (words)", f"array_distinct(concat(words, {bigrams})) AS terms"
    )
