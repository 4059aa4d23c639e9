"""The prediction log: one nested document per prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last
from pyspark.sql.types import StructType

from costloom.functions.numeric import finite_or_null, is_finite
from costloom.operators.ordering import top_n_per_group
from costloom.schemas import ACTUAL, COST, PREDICTED, SERIES, TABLE_SCHEMAS
from costloom.sources.store import StoredTable

PREDICTION_ID = "prediction_id"
PREDICTED_AT = "prediction_timestamp_utc"
REQUEST_ID, REPORT_ID = "request_id", "report_id"

# Stored documents also hold the IDs of the originating request and the completing report, if any.
STORED_DOCUMENT_SCHEMA = StructType(
    [
        *TABLE_SCHEMAS["prediction_log"],
        *StructType().add(REQUEST_ID, "long").add(REPORT_ID, "long"),
    ]
)

LOGGED_INPUT = f"input_features.{COST}"
LOGGED_FORECAST = f"prediction.{PREDICTED}"
LOGGED_ACTUAL = f"actual.{ACTUAL}"
LOGGED_ACTUAL_TIME = "actual.received_timestamp_utc"
LOGGED_VERSION = "model.version"

AWAITING = "awaiting_actual"
COMPLETED = "completed"

# Number of most recent documents per series that monitoring uses to assess its current state.
RECENT_DOCUMENT_LIMIT = 1000


def prediction_log_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the log table where scoring jobs insert predictions and actual costs are recorded."""
    path = f"{output_dir}/prediction_log"
    return StoredTable(spark, path, keys=[PREDICTION_ID], dated_by=PREDICTED_AT)


def newest_first_order() -> list[Column]:
    """Return a deterministic newest-first sort order, with null timestamps last."""
    return [desc_nulls_last(PREDICTED_AT), desc(PREDICTION_ID)]


def is_measurable() -> Column:
    """Return whether the document is completed and has a finite forecast and actual cost."""
    return (
        (col("status") == COMPLETED)
        & is_finite(LOGGED_ACTUAL)
        & is_finite(LOGGED_FORECAST)
    )


def logged_error() -> Column:
    """Return the document's actual cost minus its forecast."""
    return col(LOGGED_ACTUAL) - col(LOGGED_FORECAST)


def absolute_error(actual: Column | str, forecast: Column | str) -> Column:
    """Return the absolute difference between the two costs, or null unless both are finite."""
    return F.abs(finite_or_null(actual) - finite_or_null(forecast))


def get_latest_predictions(log: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` documents for each series, flattened."""
    flattened = log.select(
        SERIES,
        PREDICTION_ID,
        PREDICTED_AT,
        "status",
        finite_or_null(LOGGED_INPUT).alias(COST),
        finite_or_null(LOGGED_FORECAST).alias(PREDICTED),
        finite_or_null(LOGGED_ACTUAL).alias(ACTUAL),
        col(LOGGED_VERSION).alias("model_version"),
    )
    latest = top_n_per_group(
        flattened, [SERIES], newest_first_order(), limit, "recency_rank"
    )
    return latest.select(SERIES, "recency_rank", *flattened.columns[1:])
