"""Predict which stock records are likely to sell out, so the shop can reserve the last units.

The change log supplies only the labels. All features come from the stock and the style headers, so
the model can score stock that has not changed yet.
"""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from stockfeed.functions.sizes import HELD_COLUMNS, slot_exprs, positive_total
from stockfeed.learning.models import (
    MAX_ITERATIONS,
    warn_if_unconverged,
    train_or_load_model,
    assign_split,
)
from stockfeed.operators.catalogue import aggregate_style_headers
from stockfeed.operators.changes import drop_null_keys
from stockfeed.sources.tables import STOCK_KEY, Tables
from stockfeed.storage.workspace import checkpoint

MODEL_NAME = "sellouts"

_FEATURE_EXPRS = {
    "log_units": "ln(start_units)",
    "scarcity": "records / start_units",
    "log_units_per_record": "ln(start_units / records)",
    "log_sizes": "ln(stocked_sizes / records)",
    "held_share": "least(held / start_units, 1D)",
    "log_price": "ln(1 + greatest(price, 0))",
    "season_name": "coalesce(trim(season), '')",
    "branch_name": "upper(trim(branch))",
}
_HASH_BUCKETS = 1024
_RIDGE = 0.01


def build_stock_features(stock: DataFrame, styles: DataFrame) -> DataFrame:
    """Compute ``start_units`` and the model features for each key with positive stock."""
    stocked_sizes = expr(" + ".join(slot_exprs("if({gross} > 0, 1, 0)")))
    return (
        drop_null_keys(stock)
        .groupBy(*STOCK_KEY)
        .agg(
            count("*").alias("records"),
            F.sum(positive_total()).alias("start_units"),
            F.sum(positive_total(HELD_COLUMNS)).alias("held"),
            F.sum(stocked_sizes).alias("stocked_sizes"),
        )
        .where("start_units > 0")
        .join(aggregate_style_headers(styles), "style_ref", "left")
        .withColumns(
            {name: expr(sql_expr) for name, sql_expr in _FEATURE_EXPRS.items()}
        )
        .select(*STOCK_KEY, "start_units", *_FEATURE_EXPRS)
    )


def build_sellout_labels(changes: DataFrame) -> DataFrame:
    """Label each updated record by whether it ever reached zero units, ignoring deletes."""
    return (
        drop_null_keys(changes)
        .where("NOT is_deleted")
        .groupBy(*STOCK_KEY)
        .agg(bool_or(positive_total() == 0).alias("sold_out"))
    )


def fit_sellouts(
    examples: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Train a classifier that predicts ``sold_out`` from the ``build_stock_features`` columns."""
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURE_EXPRS),
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
        ),
        LogisticRegression(
            family="binomial", regParam=_RIDGE, maxIter=max_iterations, tol=1e-4
        ),
    ]
    model = Pipeline(stages=stages).fit(
        examples.withColumn("label", expr("double(sold_out)"))
    )
    warn_if_unconverged(
        MODEL_NAME, model.stages[-1].summary.totalIterations, max_iterations
    )
    return model


def score_sellouts(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of selling out."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(features).select(*features.columns, risk.alias("risk"))


def sellout_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_model: bool = False,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train and save the sell-out model, or reuse it, and score each labelled record.

    A warning is logged if training has not converged within ``max_iterations``.
    """
    tables = Tables(spark, data_dir)
    examples = checkpoint(
        build_stock_features(tables.branch_stock, tables.styles)
        .join(build_sellout_labels(tables.stock_changes), list(STOCK_KEY))
        .withColumn("subset", assign_split())
    )
    fit_fn = partial(fit_sellouts, max_iterations=max_iterations)
    if model := train_or_load_model(
        MODEL_NAME, fit_fn, examples, output_dir, reuse_model
    ):
        scored = score_sellouts(model, examples)
    else:
        scored = examples.withColumn("risk", lit(0.5))
    return scored.select(*STOCK_KEY, "start_units", "sold_out", "subset", "risk")
