"""Shared helpers for the ML jobs: train/test splitting and model persistence."""

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stockfeed.storage.publishing import staged_replace
from stockfeed.storage.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100


def warn_if_unconverged(name: str, iterations: int, max_iterations: int) -> None:
    """Log a warning if training stopped at the iteration limit instead of converging."""
    if iterations >= max_iterations:
        logger.warning(
            "the %s model has not converged in %d iterations", name, max_iterations
        )


def assign_split() -> Column:
    """Assign a deterministic train/test split, holding out styles whose ref ends in 0 or 5."""
    return expr("if(right(style_ref, 1) IN ('0', '5'), 'test', 'train')")


def model_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/models/{name}"


def train_or_load_model(
    name: str,
    fit_fn: Callable[[DataFrame], PipelineModel],
    examples: DataFrame,
    output_dir: str | None,
    reuse_model: bool,
) -> PipelineModel | None:
    """Train on the ``train`` subset and save the model, or load the saved one if ``reuse_model``.

    Returns None if the training set is empty. The model is always loaded from storage: a freshly
    fitted one holds a training summary, which can get the whole session serialized into every task.
    """
    spark = examples.sparkSession
    path = model_path(resolve_output_folder(spark, output_dir), name)
    if not reuse_model:
        train = examples.where("subset = 'train'")
        if train.isEmpty():
            return None
        with staged_replace(spark, path) as staging_path:
            fit_fn(train).save(staging_path)
    return PipelineModel.load(path)
