"""Cost breakdowns by service, resource type and resource, and spend concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc

from costloom.billing.charges import (
    ACCOUNT,
    BILLED,
    START,
    negative_cost,
    net_cost,
    positive_cost,
    record_count,
)
from costloom.functions.numeric import percentage, total
from costloom.operators.ordering import RANK, rank_within_groups, top_n_per_group
from costloom.operators.projection import with_columns_once
from costloom.operators.quantiles import aggregate_with_quantiles
from costloom.session import checkpointed


def _cost_descending_order(cost_col: str, tiebreak_col: str) -> list[Column]:
    """Return sort keys for descending cost, rounded so floating-point error doesn't break ties."""
    return [F.round(cost_col, 6).desc(), asc_nulls_last(tiebreak_col)]


def _with_cost_shares(
    group_totals: DataFrame,
    partition_cols: Sequence[str],
    tiebreak_col: str,
    cost_col: str,
    share_col: str,
    cumulative_col: str,
) -> DataFrame:
    """Rank aggregated groups by ``cost_col`` and add their individual and cumulative percentages."""
    return rank_within_groups(
        group_totals,
        partition_cols,
        _cost_descending_order(cost_col, tiebreak_col),
        accumulate=[cost_col],
    ).select(
        *group_totals.columns,
        RANK,
        percentage(cost_col, f"group_{cost_col}").alias(share_col),
        percentage(f"running_{cost_col}", f"group_{cost_col}").alias(cumulative_col),
    )


def _with_mean_and_median(
    charges: DataFrame, group_col: str, *total_exprs: Column
) -> DataFrame:
    """Aggregate ``total_exprs`` per group, along with the mean and exact median cost."""
    agg_exprs = (*total_exprs, avg(BILLED).alias("mean_cost"), record_count())
    costs = checkpointed(charges.select(group_col, BILLED))
    group_stats = aggregate_with_quantiles(
        costs, [group_col], BILLED, {"median_cost": 0.5}, *agg_exprs
    )
    return group_stats.select(*group_stats.drop("record_count").columns, "record_count")


def rank_by_net_cost(charges: DataFrame, group_col: str) -> DataFrame:
    """Rank ``group_col`` values by net cost, with mean and median charge and cost shares."""
    group_stats = _with_mean_and_median(
        charges, group_col, net_cost().alias("total_cost")
    )
    share_col = "cost_percentage"
    cumulative_col = "cumulative_cost_percentage"
    return _with_cost_shares(
        group_stats, [], group_col, "total_cost", share_col, cumulative_col
    ).select(
        *group_stats.columns,
        share_col,
        col(RANK).cast("int").alias("cost_rank"),
        cumulative_col,
    )


def compute_signed_cost_breakdown(charges: DataFrame, group_col: str) -> DataFrame:
    """Aggregate net, positive and negative cost by ``group_col``, with shares of net and gross spend."""
    total_exprs = net_cost().alias("net_cost"), positive_cost(), negative_cost()
    group_stats = checkpointed(_with_mean_and_median(charges, group_col, *total_exprs))

    def percent_of_total(cost_col: str) -> Column:
        return percentage(cost_col, group_stats.agg(F.sum(cost_col)).scalar())

    return group_stats.select(
        "*",
        percent_of_total("net_cost").alias("cost_percentage"),
        percent_of_total("positive_cost").alias("positive_cost_percentage"),
    )


def aggregate_resource_costs(charges: DataFrame) -> DataFrame:
    """Aggregate charges and credits by account and resource."""
    return charges.groupBy(ACCOUNT, "resource_id").agg(
        net_cost().alias("net_cost"),
        positive_cost(),
        negative_cost(),
        avg(BILLED).alias("mean_cost"),
        record_count(),
    )


def _compute_concentration(
    group_totals: DataFrame, partition_cols: Sequence[str], tiebreak_col: str
) -> DataFrame:
    share_cols = "positive_cost_percentage", "cumulative_positive_pct"
    return _with_cost_shares(
        group_totals, partition_cols, tiebreak_col, "positive_cost", *share_cols
    )


def compute_service_concentration(charges: DataFrame) -> DataFrame:
    """Compute the cumulative share of each account's gross spend by service, highest spend first."""
    service_totals = charges.groupBy(ACCOUNT, "service_name").agg(
        net_cost().alias("total_cost"),
        total(F.abs(BILLED)).alias("absolute_cost"),
        positive_cost(),
        negative_cost(),
        record_count(),
    )
    concentration = _compute_concentration(service_totals, [ACCOUNT], "service_name")
    return concentration.withColumn(RANK, col(RANK).cast("int")).withColumnRenamed(
        RANK, "spend_rank"
    )


def compute_resource_concentration(charges: DataFrame) -> DataFrame:
    """Compute the cumulative share of gross spend by resource across accounts, highest spend first."""
    resource_totals = (
        charges.groupBy("resource_id").agg(positive_cost()).filter("positive_cost > 0")
    )
    return _compute_concentration(resource_totals, [], "resource_id").withColumnRenamed(
        RANK, "spend_rank"
    )


def get_largest_charges(charges: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` largest positive charges."""
    detail_cols = (START, ACCOUNT, "service_name", "resource_type", "charge_category")
    order_by = [desc(BILLED), *map(asc_nulls_last, detail_cols)]
    positive_charges = with_columns_once(charges, {BILLED: col(BILLED)}).filter(
        col(BILLED) > 0
    )
    top_charges = top_n_per_group(
        positive_charges.select(BILLED, *detail_cols), [], order_by, n, "cost_rank"
    )
    return top_charges.select("cost_rank", BILLED, *detail_cols)


def get_top_resources_by_cost(charges: DataFrame, n: int = 15) -> DataFrame:
    """Return each account's top ``n`` resources by net cost."""
    resource_totals = aggregate_resource_costs(charges).withColumnRenamed(
        "net_cost", "total_cost"
    )
    order_by = _cost_descending_order("total_cost", "resource_id")
    return top_n_per_group(resource_totals, [ACCOUNT], order_by, n, "cost_rank").select(
        ACCOUNT, "cost_rank", "resource_id", "total_cost", "record_count"
    )
