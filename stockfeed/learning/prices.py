"""Estimate prices for styles that the feed would otherwise publish without one.

Material, fit and season have multiplicative effects, so the model is a ridge regression on log
price. It is solved with the normal equations, which need only one pass over the styles.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, when

from stockfeed.learning.models import train_or_load_model, assign_split
from stockfeed.sources.tables import HEADER_VALUES, read_table
from stockfeed.storage.workspace import checkpoint

MODEL_NAME = "prices"

_HASH_BUCKETS = 1024
_RIDGE = 0.001


def style_headers(styles: DataFrame) -> DataFrame:
    """Aggregate to one header per style, taking the maximum of each column."""
    max_exprs = [F.max(name).alias(name) for name in HEADER_VALUES]
    return styles.where("style_ref IS NOT NULL").groupBy("style_ref").agg(*max_exprs)


def fit_prices(priced: DataFrame) -> PipelineModel:
    """Train the price model on headers with a positive ``sell``."""
    stages = [
        HashingTF(inputCol="traits", outputCol="features", numFeatures=_HASH_BUCKETS),
        LinearRegression(labelCol="log_price", regParam=_RIDGE, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(
        _with_features(priced).withColumn("log_price", log("sell"))
    )


def estimate_prices(model: PipelineModel, headers: DataFrame) -> DataFrame:
    """Add a price ``estimate``, rounded to the cent. Headers may contain nulls or unseen values."""
    scored = model.transform(_with_features(headers))
    estimate = "greatest(round(exp(prediction), 2), 0.01D)"
    return scored.selectExpr(*headers.columns, f"{estimate} AS estimate")


def price_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Train and save the price model, or reuse it, and estimate the price of every style."""
    subset = when(col("sell") > 0, assign_split()).otherwise("unpriced")
    styles = read_table(spark, data_dir, "styles")
    headers = checkpoint(style_headers(styles).withColumn("subset", subset))
    if model := train_or_load_model(
        MODEL_NAME, fit_prices, headers, output_dir, reuse_model
    ):
        scored = estimate_prices(model, headers)
    else:
        scored = headers.withColumn("estimate", lit(None).cast("double"))
    return scored.select("style_ref", "subset", "sell", "estimate")


def _with_features(headers: DataFrame) -> DataFrame:
    """Add categorical features, normalizing data entry errors in padding, leading zeros and case.

    Each feature is hashed under two names, so features stay distinguishable after a hash collision.
    """
    features = """array(
        concat_ws('=', 'material', trim(LEADING '0' FROM trim(rem))),
        concat_ws('=', 'fit', trim(LEADING '0' FROM trim(rem2))),
        concat_ws('=', 'season', upper(trim(user1))),
        concat_ws('=', 'delivered', year(lastdelv))
    )"""
    with_aliases = (
        f"flatten(transform({features}, trait -> array(trait, concat('also ', trait))))"
    )
    return headers.withColumn("traits", expr(with_aliases))
