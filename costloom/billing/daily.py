"""Daily cost aggregates and day-over-day changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    least,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from costloom.billing.charges import (
    ACCOUNT,
    BILLED,
    DAY,
    filter_dated_charges,
    negative_cost,
    net_cost,
    positive_cost,
    record_count,
)
from costloom.functions.numeric import total
from costloom.operators.joins import join_group_summary
from costloom.operators.ordering import top_and_bottom_n_per_group
from costloom.operators.projection import explode_rows
from costloom.session import checkpointed

SERVICE = "service_name"
DAY_TOTAL = "total_billed_cost"

# With 2^14 nominal entries, sketches are exact up to that cardinality and within about 0.8% above it.
_SKETCH_LG_NOM_ENTRIES = 14


def _daily_aggregates() -> list[Column]:
    cost = col(BILLED)
    return [
        net_cost().alias(DAY_TOTAL),
        positive_cost(),
        negative_cost(),
        record_count(),
        count_if(cost > 0).alias("positive_records"),
        count_if(cost < 0).alias("negative_records"),
        count_if(cost == 0).alias("zero_records"),
    ]


def daily_cost(charges: DataFrame, keys: Sequence[str] = (ACCOUNT,)) -> DataFrame:
    """Aggregate net, positive and negative cost per key and UTC day, with record counts by sign."""
    return filter_dated_charges(charges).groupBy(*keys, DAY).agg(*_daily_aggregates())


def _aggregate_last_two_days(
    charges: DataFrame, keys: Sequence[str], last_day: date | None
) -> DataFrame:
    """Return daily costs for ``last_day`` (default: the latest date) and the previous day."""
    daily_costs = daily_cost(charges, keys)
    if last_day is None:
        daily_costs = checkpointed(daily_costs)
        last_date = daily_costs.agg(F.max(DAY)).scalar()
    else:
        last_date = lit(last_day)
    return (
        daily_costs.withColumn("last_date", last_date)
        .filter(datediff("last_date", DAY).between(0, 1))
        .withColumn("is_last", col(DAY) == col("last_date"))
    )


def _previous_and_last_totals(value_col: str, suffix: str) -> list[Column]:
    is_last = col("is_last")
    return [
        total(value_col, ~is_last).alias(f"previous_{suffix}"),
        total(value_col, is_last).alias(f"last_{suffix}"),
    ]


def compare_last_days(charges: DataFrame, last_day: date | None = None) -> DataFrame:
    """Compare each account's last day with the previous day. A drop suggests an incomplete export."""
    return (
        _aggregate_last_two_days(charges, [ACCOUNT], last_day)
        .groupBy(ACCOUNT, "last_date")
        .agg(
            *_previous_and_last_totals("record_count", "records"),
            *_previous_and_last_totals("positive_cost", "positive_cost"),
            *_previous_and_last_totals("negative_cost", "negative_cost"),
        )
    )


def compute_service_cost_changes(
    charges: DataFrame, last_day: date | None = None
) -> DataFrame:
    """Compare net cost on the last day and the previous day per account and non-null service."""
    return (
        _aggregate_last_two_days(charges, [ACCOUNT, SERVICE], last_day)
        .dropna(subset=SERVICE)
        .groupBy(ACCOUNT, SERVICE)
        .agg(*_previous_and_last_totals(DAY_TOTAL, "cost"))
        .withColumn("cost_change", F.round(col("last_cost") - col("previous_cost"), 6))
    )


def get_top_service_movers(charges: DataFrame, n: int = 15) -> DataFrame:
    """Return the top and bottom ``n`` services by cost change for each pair of consecutive billed days."""
    daily_costs = checkpointed(daily_cost(charges.dropna(subset=SERVICE), [SERVICE]))
    cost = col(DAY_TOTAL)
    null_cost = lit(None).cast("double")
    current_and_lagged = daily_costs.select(
        SERVICE,
        explode_rows(
            {DAY: col(DAY), "previous_cost": null_cost, "day_cost": cost},
            {DAY: date_add(DAY, 1), "previous_cost": cost, "day_cost": null_cost},
        ),
    )
    comparable_days = (
        current_and_lagged.groupBy(DAY)
        .agg(least(count("previous_cost"), count("day_cost")).alias("services"))
        .filter("services > 0")
    )
    changes = (
        join_group_summary(current_and_lagged, comparable_days, [DAY], "left_semi")
        .groupBy(DAY, SERVICE)
        .agg(
            total("previous_cost").alias("previous_cost"),
            total("day_cost").alias("day_cost"),
        )
        .withColumn("cost_change", F.round(col("day_cost") - col("previous_cost"), 6))
    )
    return top_and_bottom_n_per_group(
        changes, [DAY], "cost_change", [SERVICE], n, "mover_rank"
    ).select(
        DAY,
        "direction",
        "mover_rank",
        SERVICE,
        "previous_cost",
        "day_cost",
        "cost_change",
    )


def estimate_daily_cardinality(charges: DataFrame) -> DataFrame:
    """Estimate daily distinct counts of accounts, services, resource types and resources.

    A theta sketch retains the smallest hashes, so the estimates are unaffected by row order
    and duplicate rows.
    """
    columns_by_alias = {
        "approx_accounts": ACCOUNT,
        "approx_services": SERVICE,
        "approx_resource_types": "resource_type",
        "approx_resources": "resource_id",
    }
    estimates = [
        theta_sketch_estimate(theta_sketch_agg(column, _SKETCH_LG_NOM_ENTRIES)).alias(
            alias
        )
        for alias, column in columns_by_alias.items()
    ]
    return filter_dated_charges(charges).groupBy(DAY).agg(record_count(), *estimates)
