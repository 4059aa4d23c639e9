"""Least squares forecasting with per-series linear models or a single pooled model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, when

from costloom.forecasting.baselines import persistence_error
from costloom.forecasting.features import FEATURES
from costloom.forecasting.splits import SPLIT, TEST, TRAIN, VALIDATION, in_split
from costloom.functions.accuracy import mae
from costloom.functions.numeric import sum_columns
from costloom.models.learners import VECTOR, with_vector, without_forecast
from costloom.operators.joins import join_group_summary
from costloom.schemas import COST, PREDICTED, SERIES, TARGET, TIME
from costloom.session import checkpointed


def predict_linear(cost: Column) -> Column:
    """Predict the next hour's cost using the ``intercept`` and ``slope`` columns."""
    return col("intercept") + col("slope") * cost


def fit_linear_models(df: DataFrame) -> DataFrame:
    """Regress next-hour cost on current cost per series. The slope is 0 if cost is constant."""
    slope = when(F.min(COST) < F.max(COST), regr_slope(TARGET, COST)).otherwise(0.0)
    return df.groupBy(SERIES).agg(
        count("*").alias("training_samples"),
        slope.alias("slope"),
        (avg(TARGET) - slope * avg(COST)).alias("intercept"),
    )


@dataclass(frozen=True)
class PerSeriesLinearModel:
    """A model backed by a table of linear coefficients, with one row per series."""

    lines: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Forecast each row using the coefficients of its series."""
        forecast = predict_linear(col(COST)).alias(PREDICTED)
        return join_group_summary(df, self.lines, [SERIES], "left").select(
            *df.columns, forecast
        )

    def for_series(self, series_df: DataFrame) -> PerSeriesLinearModel:
        """Return a model restricted to the series in ``series_df``."""
        return PerSeriesLinearModel(self.lines.join(series_df, SERIES, "left_semi"))

    def save(self, path: str) -> None:
        """Write the coefficients as Parquet."""
        self.lines.write.parquet(path)


@dataclass(frozen=True)
class PerSeriesLinearLearner:
    """Learner for per-series linear models, the model type that deployments serve."""

    name: str = "series_line"
    features = (COST,)

    def fit(self, df: DataFrame) -> PerSeriesLinearModel:
        """Fit the models for all series in a single aggregation."""
        return PerSeriesLinearModel(checkpointed(fit_linear_models(df)))


def evaluate_linear_models(df: DataFrame) -> DataFrame:
    """Fit a linear model per series on the training split and report validation and test MAE."""
    df = checkpointed(df.select(SERIES, SPLIT, COST, TARGET))
    coefficients_df = fit_linear_models(df.filter(in_split(TRAIN)))
    error = col(TARGET) - predict_linear(col(COST))
    return (
        join_group_summary(
            df.filter(in_split(VALIDATION, TEST)), coefficients_df, [SERIES]
        )
        .groupBy(*coefficients_df.columns)
        .agg(
            mae(when(in_split(VALIDATION), error)).alias("validation_mae"),
            mae(when(in_split(TEST), error)).alias("test_mae"),
            mae(when(in_split(TEST), persistence_error())).alias(
                "persistence_test_mae"
            ),
        )
    )


def forecast_with_pooled_model(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit one least squares model on all training rows and forecast the holdout set."""
    output_cols = (SERIES, TIME, SPLIT, TARGET)
    df = checkpointed(df.select(*output_cols, *features))
    train_df = df.filter(in_split(TRAIN))
    holdout_df = df.filter(in_split(VALIDATION, TEST))
    if train_df.isEmpty():
        return without_forecast(holdout_df.select(*output_cols))
    # The normal equation solver needs one pass over the data. maxIter and tol only apply when
    # collinear features make Spark fall back to an iterative solver, which doesn't rescan the data.
    regression = LinearRegression(
        featuresCol=VECTOR, labelCol=TARGET, solver="normal", maxIter=10_000, tol=1e-15
    )
    model = regression.fit(with_vector(train_df, features))
    terms = (
        float(weight) * col(name) for weight, name in zip(model.coefficients, features)
    )
    return holdout_df.select(
        *output_cols, (model.intercept + sum_columns(terms)).alias(PREDICTED)
    )
