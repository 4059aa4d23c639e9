"""Deployed linear models: the univariate champion and the optional 22-feature telemetry model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    forall,
    get,
    lit,
    posexplode,
    size,
    when,
)

from costloom.forecasting.features import FEATURES
from costloom.forecasting.splits import TEST, in_split
from costloom.functions.accuracy import bias, mae, rmse
from costloom.functions.numeric import sum_columns, finite_or_null, is_quantity
from costloom.models.linear import predict_linear
from costloom.operators.joins import join_group_summary
from costloom.operators.ordering import top_n_per_group
from costloom.operators.projection import explode_rows
from costloom.schemas import COST, SERIES, TARGET
from costloom.session import checkpointed

_COEFFICIENTS = "telemetry_model.coefficients"


def is_telemetry_model_compatible() -> Column:
    """Check that the deployment's telemetry model has exactly the 22 expected features, in order."""
    names_match = col("telemetry_model.feature_names").eqNullSafe(lit(list(FEATURES)))
    return names_match & size(_COEFFICIENTS).eqNullSafe(len(FEATURES))


def predict_with_telemetry_model() -> Column:
    """Return the telemetry model's forecast for the row, or null if any term is null."""
    terms = (
        get(_COEFFICIENTS, index) * col(name) for index, name in enumerate(FEATURES)
    )
    return col("telemetry_model.intercept") + sum_columns(terms)


def backtest(df: DataFrame, deployments: DataFrame) -> DataFrame:
    """Score both models on the same test rows. Any invalid forecast nulls that model's metrics."""
    models = deployments.select(
        SERIES,
        "intercept",
        "slope",
        col("telemetry_model").dropFields("feature_names").alias("telemetry_model"),
        is_telemetry_model_compatible().alias("has_telemetry"),
    )
    telemetry_role = when(col("has_telemetry"), "telemetry")
    forecasts = explode_rows(
        {"model_role": lit("champion"), "forecast": predict_linear(col(COST))},
        {"model_role": telemetry_role, "forecast": predict_with_telemetry_model()},
    )
    error = col(TARGET) - col("forecast")
    invalid_count = count_if(~is_quantity("forecast"))
    return (
        df.filter(in_split(TEST))
        .join(models, SERIES)
        .select(SERIES, TARGET, forecasts)
        .dropna(subset="model_role")
        .groupBy(SERIES, "model_role")
        .agg(
            F.count("*").alias("sample_count"),
            invalid_count.alias("invalid_predictions"),
            when(invalid_count == 0, mae(error)).alias("mae"),
            when(invalid_count == 0, rmse(error)).alias("rmse"),
            when(invalid_count == 0, bias(error)).alias("bias"),
        )
    )


def explain_telemetry_models(
    df: DataFrame, deployments: DataFrame, count: int = 5
) -> DataFrame:
    """Return each telemetry model's top features by mean absolute attribution.

    A linear model's Shapley value for a feature is its coefficient times the feature's deviation
    from its mean, so the mean absolute attribution only requires the mean absolute deviation.
    """
    is_explainable = is_telemetry_model_compatible() & forall(
        _COEFFICIENTS, lambda coefficient: finite_or_null(coefficient).isNotNull()
    )
    models = deployments.filter(is_explainable).select(SERIES, _COEFFICIENTS)
    df = checkpointed(df.join(models, SERIES, "left_semi").select(SERIES, *FEATURES))
    means = df.groupBy(SERIES).agg(
        *[avg(name).alias(f"_mean_{name}") for name in FEATURES]
    )
    mean_abs_deviations = [
        avg(F.abs(col(name) - col(f"_mean_{name}"))) for name in FEATURES
    ]

    coefficient = get("coefficients", col("place"))
    importances = (
        join_group_summary(df, means, [SERIES])
        .groupBy(SERIES)
        .agg(array(*mean_abs_deviations).alias("deviations"))
        .join(models, SERIES)
        .select(
            SERIES, "coefficients", posexplode("deviations").alias("place", "deviation")
        )
        .withColumns(
            {
                "feature": get(lit(list(FEATURES)), col("place")),
                "importance": F.abs(coefficient) * col("deviation"),
                "coefficient": coefficient,
            }
        )
    )
    order_by = [F.round("importance", 9).desc(), "place"]
    return top_n_per_group(
        importances, [SERIES], order_by, count, "importance_rank"
    ).select(SERIES, "importance_rank", "feature", "importance", "coefficient")
