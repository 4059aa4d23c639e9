"""Batch scoring of uploaded CSV files, each of which is accepted or rejected as a whole.

Each upload is a single row holding an entire file with its own header, so it is validated
without a shuffle, and only accepted files are exploded into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exists,
    forall,
    get,
    lit,
    posexplode,
    size,
    split,
    transform,
    trim,
    when,
)

from costloom.functions.csv_text import has_unclosed_quote, simplify_quoted_fields
from costloom.functions.numeric import is_quantity
from costloom.functions.text import read_number
from costloom.models.linear import predict_linear
from costloom.operators.projection import with_columns_once
from costloom.schemas import COST, PREDICTED, SERIES
from costloom.serving.requests import (
    CURRENT_COST,
    SCORED,
    mask_unless_scored,
    is_scored,
)


def _parse_upload_costs(uploads: DataFrame) -> DataFrame:
    """Return each upload's parsed ``costs`` and its first validation error as ``problem``."""

    def split_fields(line: Column) -> Column:
        return split(line, ",")

    lines = F.filter(
        split(simplify_quoted_fields("content"), r"\r?\n"),
        lambda line: trim(line) != "",
    )
    with_rows = with_columns_once(uploads, {"rows": transform(lines, split_fields)})

    header = get("rows", 0)
    records = F.slice("rows", 2, size("rows"))
    with_cost_index = with_columns_once(
        with_rows, {"place": (array_position(header, COST) - 1).cast("int")}
    )
    costs = transform(records, lambda record: read_number(get(record, col("place"))))

    has_extra_fields = exists("rows", lambda row: size(row) > size(header))
    validation_error = (
        when(
            col("file_name").isNull() | ~col("file_name").rlike(r"(?i)\.csv\z"),
            "not_csv",
        )
        .when(
            header.isNull() | has_unclosed_quote("content") | has_extra_fields,
            "unparsable",
        )
        .when(col("place") < 0, "missing_column")
        .when(~forall("costs", is_quantity), "invalid_value")
    )
    parsed = with_columns_once(with_cost_index, {"costs": costs})
    return parsed.select(
        "upload_id", SERIES, "costs", validation_error.alias("problem")
    )


def score_uploads(uploads: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return a forecast per record of each accepted file, and one row numbered 0 per rejected file."""
    champions = deployments.select(
        SERIES, "intercept", "slope", "model_alias", "model_version"
    )
    all_forecasts_valid = forall(
        "costs", lambda cost: is_quantity(predict_linear(cost))
    )
    outcome = coalesce(
        when(col("model_version").isNull(), "no_deployment"),
        col("problem"),
        when(all_forecasts_valid, SCORED).otherwise("invalid_prediction"),
    )
    validated = (
        _parse_upload_costs(uploads)
        .join(champions, SERIES, "left")
        .withColumn("outcome", outcome)
    )

    records = when(is_scored(), col("costs")).otherwise(array(lit(None)))
    output_columns = {
        CURRENT_COST: col("cost"),
        PREDICTED: predict_linear(col("cost")),
        "model_alias": col("model_alias"),
        "model_version": col("model_version"),
    }
    return validated.select("*", posexplode(records).alias("index", "cost")).select(
        "upload_id",
        (col("index") + is_scored().cast("int")).alias("record_number"),
        "outcome",
        *mask_unless_scored(output_columns),
    )
