"""Validate and score individual forecast requests with JSON bodies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    get,
    json_object_keys,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from costloom.functions import json_values
from costloom.functions.numeric import is_finite, is_quantity
from costloom.functions.text import name_based_uuid, non_empty_strings
from costloom.models.linear import predict_linear
from costloom.operators.projection import with_columns_once
from costloom.schemas import ACTUAL, COST, PREDICTED, SERIES
from costloom.serving.log import (
    AWAITING,
    PREDICTED_AT,
    PREDICTION_ID,
    REPORT_ID,
    REQUEST_ID,
)

CURRENT_COST = "current_hour_cost"
FORECAST_HORIZON = "1_hour"
SCORED = "scored"


class Bounds(NamedTuple):
    """The allowed range of a feature, where ``None`` means unbounded."""

    minimum: float | None = None
    maximum: float | None = None


CHAMPION_INPUTS = {COST: Bounds(minimum=0.0)}


def _format_name_list(prefix: str, names: Column) -> Column:
    return when(size(names) > 0, concat(lit(prefix), array_join(names, ", ")))


def _value_error(name: str, bounds: Bounds, value: Column) -> Column:
    error = when(value.isNull(), f"{name} must be numeric.").when(
        ~is_finite(value), f"{name} must be finite."
    )
    low, high = bounds
    if low is not None:
        error = error.when(
            value < low, f"{name} must be greater than or equal to {low}."
        )
    if high is not None:
        error = error.when(
            value > high, f"{name} must be less than or equal to {high}."
        )
    return error


def _parse_bodies(requests: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace ``body`` with a ``features`` struct and ``_keys`` (null unless it is a JSON object).

    Nearly all bodies contain only the expected numeric features. A regex fast path parses those
    several times faster than the JSON parser, which is the fallback for the rest.
    """
    pattern = json_values.numeric_object_pattern(feature_names)
    matches_pattern = col("_is_plain")
    document = col("_document")
    flagged = with_columns_once(requests, {"_is_plain": col("body").rlike(pattern)})
    parsed = with_columns_once(
        flagged,
        {"_document": when(~matches_pattern, json_values.parse_json_object("body"))},
    )
    feature_columns = [
        when(
            matches_pattern, regexp_extract("body", pattern, group).cast("double") + 0.0
        )
        .otherwise(json_values.as_number(json_values.get_json_field(document, name)))
        .alias(name)
        for group, name in enumerate(feature_names, start=1)
    ]
    keys = when(matches_pattern, lit(feature_names)).when(
        document.isNotNull(), json_object_keys("body")
    )
    with_features = with_columns_once(
        parsed, {"features": struct(*feature_columns), "_keys": keys}
    )
    return with_features.drop("body", "_is_plain", "_document")


def validate_bodies(
    requests: DataFrame, required_features: Mapping[str, Bounds] = CHAMPION_INPUTS
) -> DataFrame:
    """Replace ``body`` with data quality columns and a ``features`` struct of its numeric values.

    The data quality columns are ``passed``, ``checked_feature_count``, ``errors``, ``warnings`` and
    ``unexpected_features``. Unexpected features only produce a warning.
    """
    parsed = _parse_bodies(requests, list(required_features))
    required_names = lit(list(required_features))
    is_object = col("_keys").isNotNull()
    value_errors = [
        when(
            array_contains("_keys", name),
            _value_error(name, bounds, col("features")[name]),
        )
        for name, bounds in required_features.items()
    ]
    missing_error = _format_name_list(
        "Missing required features: ", array_except(required_names, "_keys")
    )
    errors = when(is_object, non_empty_strings(missing_error, *value_errors)).otherwise(
        lit(["Input features must be a dictionary."])
    )
    unexpected = coalesce(array_except("_keys", required_names), array())
    warnings = non_empty_strings(
        _format_name_list("Unexpected features received: ", unexpected)
    )
    return (
        parsed.withColumns(
            {
                "checked_feature_count": when(
                    is_object, len(required_features)
                ).otherwise(0),
                "errors": errors,
                "warnings": warnings,
                "unexpected_features": unexpected,
            }
        )
        .withColumn("passed", size("errors") == 0)
        .drop("_keys")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its first error, deduplicating after the body is dropped."""
    first_error = get("errors", 0).alias("error_message")
    return (
        validate_bodies(requests)
        .select(
            REQUEST_ID,
            "passed",
            "checked_feature_count",
            first_error,
            "unexpected_features",
        )
        .distinct()
    )


def score_costs(df: DataFrame, deployments: DataFrame) -> DataFrame:
    """Add the ``outcome`` and the champion's forecast from each ``current_hour_cost``."""
    model_columns = ("registered_model", "model_alias", "model_version")
    champions = deployments.select(SERIES, "intercept", "slope", *model_columns)
    forecast = predict_linear(col(CURRENT_COST))
    outcome = (
        when(col("model_version").isNull(), "no_deployment")
        .when(~is_quantity(CURRENT_COST), "invalid_input")
        .when(~is_quantity(forecast), "invalid_prediction")
        .otherwise(SCORED)
    )
    output_columns = {
        CURRENT_COST: col(CURRENT_COST),
        PREDICTED: forecast,
        **{name: col(name) for name in model_columns},
        "forecast_horizon": lit(FORECAST_HORIZON),
    }
    return (
        df.join(champions, SERIES, "left")
        .withColumn("outcome", outcome)
        .select(
            *df.drop(CURRENT_COST).columns,
            "outcome",
            *mask_unless_scored(output_columns),
        )
    )


def score_requests(requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return one row per request with its ``outcome`` and, if scored, the champion's forecast.

    The prediction ID is derived deterministically from the request ID, so it is stable across
    task retries and reruns.
    """
    cost = when(col("passed"), col("features")[COST]).alias(CURRENT_COST)
    validated = validate_bodies(requests).select(
        REQUEST_ID, SERIES, "received_at", cost, "warnings"
    )
    log_columns = {
        "status": lit(AWAITING),
        PREDICTION_ID: name_based_uuid(lit("request"), col(REQUEST_ID)),
    }
    return score_costs(validated.distinct(), deployments).select(
        "*", *mask_unless_scored(log_columns)
    )


def is_scored() -> Column:
    """Return whether the row was scored rather than rejected."""
    return col("outcome") == SCORED


def mask_unless_scored(columns: Mapping[str, Column]) -> list[Column]:
    """Return the columns aliased by name and set to null for rejected rows."""
    return [when(is_scored(), value).alias(name) for name, value in columns.items()]


def to_log_documents(outcomes: DataFrame, predicted_at: Column) -> DataFrame:
    """Convert scored requests to log documents awaiting their actual cost."""
    empty_errors = array().cast("array<string>").alias("errors")
    return outcomes.filter(is_scored()).select(
        PREDICTION_ID,
        SERIES,
        predicted_at.alias(PREDICTED_AT),
        struct(col(CURRENT_COST).alias(COST)).alias("input_features"),
        struct(lit(True).alias("passed"), empty_errors, "warnings").alias(
            "data_quality"
        ),
        struct(PREDICTED).alias("prediction"),
        struct(
            lit(None).cast("double").alias(ACTUAL),
            lit(None).cast("timestamp").alias("received_timestamp_utc"),
        ).alias("actual"),
        struct(
            "registered_model",
            col("model_alias").alias("alias"),
            col("model_version").alias("version"),
        ).alias("model"),
        "status",
        REQUEST_ID,
        lit(None).cast("long").alias(REPORT_ID),
    )


def get_rejected_requests(outcomes: DataFrame) -> DataFrame:
    """Return the requests that were not scored, each with its rejection reason."""
    reason = col("outcome").alias("reason")
    return outcomes.filter(~is_scored()).select(
        REQUEST_ID, SERIES, "received_at", reason
    )
