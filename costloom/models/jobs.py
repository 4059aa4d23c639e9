"""Training jobs that write their models and reports to an output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from costloom.forecasting.splits import (
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    assign_splits,
)
from costloom.models.attribution import attribute_forecasts, get_top_features
from costloom.models.boosting import SUBSAMPLED_TREES, BoostedTrees
from costloom.models.learners import Learner, without_forecast
from costloom.models.saved import load_or_fit_model
from costloom.models.selection import DEFAULT_CANDIDATES, select_challengers
from costloom.operators.partitioning import repartition_for_parallelism
from costloom.schemas import COST, PREDICTED, SERIES, TARGET, TIME
from costloom.session import checkpointed
from costloom.sources.store import StoredTable

_ATTRIBUTION_SCHEMA = (
    "series_id long, time_bucket timestamp, feature string, feature_value double, "
    "attribution double, base_value double, prediction double"
)


def train_forecaster(
    hourly_df: DataFrame, output_dir: str, learner: BoostedTrees = SUBSAMPLED_TREES
) -> DataFrame:
    """Train and save one model for all series, and return its forecasts for the holdout set."""
    df = checkpointed(assign_splits(hourly_df))
    holdout_df = df.filter(in_split(VALIDATION, TEST))
    if df.isEmpty():
        forecasts_df = without_forecast(holdout_df)
    else:
        model, _ = load_or_fit_model(learner, df.filter(in_split(TRAIN)), output_dir)
        forecasts_df = model.predict(holdout_df)
    persistence_forecast = col(COST).alias("persistence_forecast")
    return forecasts_df.select(
        SERIES, TIME, SPLIT, TARGET, persistence_forecast, PREDICTED
    )


def explain_forecaster(
    hourly_df: DataFrame, output_dir: str, learner: BoostedTrees = SUBSAMPLED_TREES
) -> DataFrame:
    """Train a model and write its validation ``attributions`` and ``top_features`` tables."""
    spark = hourly_df.sparkSession
    df = checkpointed(assign_splits(hourly_df))
    if df.isEmpty():
        attributions_df = spark.createDataFrame([], _ATTRIBUTION_SCHEMA)
    else:
        model, path = load_or_fit_model(learner, df.filter(in_split(TRAIN)), output_dir)
        validation_df = repartition_for_parallelism(
            df.filter(in_split(VALIDATION)), SERIES, TIME
        )
        attributions_df = attribute_forecasts(validation_df, model, path)
    stored_df = StoredTable(spark, f"{output_dir}/attributions").replace(
        attributions_df
    )
    StoredTable(spark, f"{output_dir}/top_features").replace(
        get_top_features(stored_df)
    )
    return stored_df


def choose_challengers(
    hourly_df: DataFrame,
    output_dir: str,
    learners: Sequence[Learner] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Select a challenger per series and write all ``candidates``, including failed ones."""
    selection = select_challengers(checkpointed(assign_splits(hourly_df)), learners)
    StoredTable(hourly_df.sparkSession, f"{output_dir}/candidates").replace(
        selection.candidates
    )
    return selection.challengers.drop(
        "candidate_test_metrics", "invalid_test_forecasts"
    )
