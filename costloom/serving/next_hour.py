"""Forecast each series' next-hour cost from the 22 features of its latest hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from costloom.forecasting.features import build_latest_features
from costloom.functions.numeric import is_quantity
from costloom.models.deployed import (
    predict_with_telemetry_model,
    is_telemetry_model_compatible,
)
from costloom.models.learners import Forecaster
from costloom.schemas import PREDICTED, SERIES, TIME
from costloom.serving.requests import FORECAST_HORIZON, SCORED, mask_unless_scored


def forecast_next_hour(hourly: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return one row per deployment with its forecast, or an ``outcome`` explaining why it has none."""
    outcome = (
        when(col("telemetry_model").isNull(), "no_model")
        .when(~is_telemetry_model_compatible(), "contract_mismatch")
        .when(col(TIME).isNull(), "bad_hours")
        .when(~is_quantity("forecast"), "invalid_prediction")
        .otherwise(SCORED)
    )
    output_columns = {
        TIME: col(TIME),
        PREDICTED: col("forecast"),
        "model_version": col("telemetry_model.model_version"),
        "forecast_horizon": lit(FORECAST_HORIZON),
    }
    return (
        deployments.select(SERIES, "telemetry_model")
        .join(build_latest_features(hourly), SERIES, "left")
        .withColumn("forecast", predict_with_telemetry_model())
        .withColumn("outcome", outcome)
        .select(SERIES, "outcome", *mask_unless_scored(output_columns))
    )


def forecast_with_model(hourly: DataFrame, model: Forecaster) -> DataFrame:
    """Return a trained model's forecast for each series whose latest two hours are valid for serving."""
    outcome = when(is_quantity(PREDICTED), SCORED).otherwise("invalid_prediction")
    output_columns = {
        PREDICTED: col(PREDICTED),
        "forecast_horizon": lit(FORECAST_HORIZON),
    }
    return (
        model.predict(build_latest_features(hourly))
        .withColumn("outcome", outcome)
        .select(SERIES, "outcome", TIME, *mask_unless_scored(output_columns))
    )
