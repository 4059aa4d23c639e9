"""Parsing and aggregation of hourly cost line items from cloud providers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from costloom.billing.charges import with_default_account
from costloom.errors import require_columns
from costloom.functions.text import empty_to_null, read_number, read_time
from costloom.operators.joins import join_group_summary
from costloom.operators.projection import with_columns_once
from costloom.schemas import TABLE_SCHEMAS, TIME
from costloom.session import checkpointed
from costloom.sources.csv_files import read_csv

COST_USD = "cost_usd"
REQUIRED_COLUMNS = (TIME, "provider", "service", COST_USD)

_DATASET_LABEL = "The cost history"


def read_history(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read cost history CSV files as strings. Raises if the path or a required column is missing."""
    return read_csv(
        spark,
        path,
        TABLE_SCHEMAS["cost_history"],
        REQUIRED_COLUMNS,
        _DATASET_LABEL,
        multi_line,
    )


def prepare_history(raw_history: DataFrame) -> DataFrame:
    """Parse line items and drop those with an invalid timestamp or cost. Supports streaming input."""
    require_columns(raw_history.columns, REQUIRED_COLUMNS, _DATASET_LABEL)
    parsed_cols = {TIME: read_time(TIME), COST_USD: read_number(COST_USD)}
    return (
        with_columns_once(with_default_account(raw_history), parsed_cols)
        .dropna(subset=[TIME, COST_USD])
        .withColumns({name: empty_to_null(name) for name in ("provider", "service")})
        .select(*TABLE_SCHEMAS["cost_history"].names)
    )


def normalize_provider_case(line_items: DataFrame) -> DataFrame:
    """Lowercase the provider name, since its casing varies between sources."""
    return line_items.withColumn("provider", lower("provider"))


def aggregate_line_items(
    line_items: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Aggregate row count, total cost and time range per key. Supports streaming input."""
    return line_items.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.sum(COST_USD).alias("total_cost_usd"),
        F.min(TIME).alias("time_range_start"),
        F.max(TIME).alias("time_range_end"),
    )


def summarize_providers(line_items: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row per listed provider and service, with provider-level totals on each row.

    A provider with no line items still gets a row, with zero totals.
    """
    service_totals = checkpointed(
        aggregate_line_items(
            normalize_provider_case(line_items), ["provider", "service"]
        )
    )
    provider_totals = service_totals.groupBy("provider").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total_cost_usd").alias("total_cost_usd"),
        F.min("time_range_start").alias("time_range_start"),
        F.max("time_range_end").alias("time_range_end"),
    )
    service_costs = service_totals.select(
        "provider", "service", col("total_cost_usd").alias("service_cost_usd")
    )
    return (
        providers.select("provider_name", lower("provider_name").alias("provider"))
        .join(
            join_group_summary(service_costs, provider_totals, ["provider"]),
            "provider",
            "left",
        )
        .drop("provider")
        .fillna(0, ["row_count", "total_cost_usd"])
    )
