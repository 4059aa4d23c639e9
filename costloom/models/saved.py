"""Loading saved models and reusing them to avoid refitting."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from costloom.errors import DataQualityError
from costloom.models.boosting import BoostedTrees, FittedTrees, fit_large
from costloom.models.learners import MODEL_ERRORS, Forecaster, save_model
from costloom.models.linear import PerSeriesLinearModel
from costloom.operators.profiling import unordered_fingerprint
from costloom.schemas import PREDICTED, SERIES, TARGET, TIME
from costloom.sources import files

RELOAD_TOLERANCE = 1e-6

# Written last, so it also marks a model as complete and verified.
IMPORTANCES_FILE = "importances.json"


def load_model(spark: SparkSession, path: str) -> Forecaster:
    """Load the model at ``path``, inferring its type from the directory contents."""
    files.require_path(spark, path, "The model")
    if files.exists(spark, f"{path}/stages"):
        return FittedTrees.load(path)
    return PerSeriesLinearModel(spark.read.parquet(path))


def fit_uncached_models(
    fit_tasks: Sequence[tuple[BoostedTrees, DataFrame]], output_dir: str
) -> list[FittedTrees | None]:
    """Run :func:`fit_large`, skipping models :func:`load_or_fit_model` finds in ``output_dir``."""

    def needs_fit(learner: BoostedTrees, df: DataFrame) -> bool:
        find_path = partial(_find_saved_model_path, df.sparkSession, output_dir)
        try:
            return not (
                find_path(learner.name) and find_path(_build_model_name(learner, df))
            )
        except MODEL_ERRORS:
            # load_or_fit_model raises the same error later, where it won't block other learners.
            return False

    pending_tasks = {
        index: task for index, task in enumerate(fit_tasks) if needs_fit(*task)
    }
    models = dict(zip(pending_tasks, fit_large(list(pending_tasks.values()))))
    return [models.get(index) for index in range(len(fit_tasks))]


def load_or_fit_model(
    learner: BoostedTrees,
    df: DataFrame,
    output_dir: str,
    fitted_model: FittedTrees | None = None,
) -> tuple[FittedTrees, str]:
    """Return the learner's model trained on ``df`` and its path under ``output_dir``.

    If any job has already saved a model there for the same data and hyperparameters, it is loaded.
    Otherwise the model is fitted, saved with its feature importances, and verified to give the
    same predictions after reloading. Pass ``fitted_model`` if it has already been fitted.
    """
    spark = df.sparkSession
    name = _build_model_name(learner, df)
    if path := _find_saved_model_path(spark, output_dir, name):
        return FittedTrees.load(path), path

    model = fitted_model or learner.fit(df)
    path = save_model(model, output_dir, name)
    if not _predictions_match(model, FittedTrees.load(path), df):
        raise DataQualityError(
            f"The model saved at {path} doesn't reproduce its forecasts"
        )
    files.create_text_file(
        spark, f"{path}/{IMPORTANCES_FILE}", json.dumps(model.importances())
    )
    return model, path


def _predictions_match(
    model: FittedTrees, loaded_model: FittedTrees, df: DataFrame
) -> bool:
    """Check that predictions on ``df`` match. Identical definitions always do, so skip scoring."""
    if loaded_model.definition() == model.definition():
        return True
    predictions_df = loaded_model.predict(
        model.predict(df).withColumnRenamed(PREDICTED, "_own")
    )
    return predictions_df.filter(
        F.abs(col(PREDICTED) - col("_own")) > RELOAD_TOLERANCE
    ).isEmpty()


def _build_model_name(learner: BoostedTrees, df: DataFrame) -> str:
    fingerprint = df.agg(
        unordered_fingerprint([SERIES, TIME, *learner.features, TARGET])
    ).first()[0]
    cache_key = json.dumps([fingerprint, asdict(learner)], sort_keys=True)
    return f"{learner.name}-{hashlib.sha256(cache_key.encode()).hexdigest()[:24]}"


def _find_saved_model_path(
    spark: SparkSession, output_dir: str, name: str
) -> str | None:
    marker_paths = files.glob_paths(
        spark, f"{output_dir}/models/{name}-*/{IMPORTANCES_FILE}"
    )
    return (
        f"{output_dir}/models/{marker_paths[0].split('/')[-2]}"
        if marker_paths
        else None
    )
