"""Predefined billing queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.billing import audit, daily, distributions, history, jobs, spend
from costloom.billing.charges import DIMENSIONS, cast_charge_columns
from costloom.operators import profiling
from costloom.session import make_scratch_path
from costloom.sources.tables import read_table


def _read_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_charge_columns(read_table(spark, data_dir, "billing_charges"))


def billing_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile and publish each account's daily net, positive and negative cost."""
    return jobs.publish_daily_cost(
        _read_charges(spark, data_dir), make_scratch_path(spark, "billing")
    )


def billing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's row count, date coverage, nulls, duplicates and invalid values."""
    return audit.build_quality_report(_read_charges(spark, data_dir))


def billing_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns with missing values by descending null count, flagging all-null columns."""
    return profiling.count_missing_values(_read_charges(spark, data_dir))


def billing_duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate charges and the extra cost they add."""
    return audit.find_duplicate_charges(_read_charges(spark, data_dir))


def billing_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct services, resources, resource types and charge categories."""
    return profiling.compute_cardinality(_read_charges(spark, data_dir), DIMENSIONS)


def billing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records for each charge category, service and resource type."""
    columns = ("charge_category", "service_name", "resource_type")
    return profiling.value_counts(_read_charges(spark, data_dir), columns)


def billing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of costs, daily totals and durations."""
    return distributions.compute_charge_statistics(_read_charges(spark, data_dir))


def billing_sign_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize records by cost sign: negative, zero and positive."""
    return distributions.summarize_by_cost_sign(_read_charges(spark, data_dir))


def billing_period_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent charge period durations."""
    return distributions.get_most_common_durations(_read_charges(spark, data_dir))


def billing_exception_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-usage charges and charges whose period ends before it starts."""
    return audit.find_exception_charges(_read_charges(spark, data_dir))


def billing_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's date range, distinct counts, cost totals and duplicates."""
    return audit.summarize_accounts(_read_charges(spark, data_dir))


def billing_cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 100-bin histograms of positive costs on linear and logarithmic scales."""
    return distributions.compute_cost_histograms(_read_charges(spark, data_dir))


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's daily totals with its billed total and report undated cost."""
    return audit.reconcile_daily_totals(_read_charges(spark, data_dir))


def cost_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by descending net cost, with mean and median charge and cumulative share."""
    return spend.rank_by_net_cost(_read_charges(spark, data_dir), "service_name")


def cost_by_resource_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges, credits and cost shares by resource type."""
    return spend.compute_signed_cost_breakdown(
        _read_charges(spark, data_dir), "resource_type"
    )


def cost_by_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges and credits by account and resource."""
    return spend.aggregate_resource_costs(_read_charges(spark, data_dir))


def service_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each account's gross spend by service, highest spend first."""
    return spend.compute_service_concentration(_read_charges(spark, data_dir))


def resource_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of gross spend across all resources, highest spend first."""
    return spend.compute_resource_concentration(_read_charges(spark, data_dir))


def top_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest charges."""
    return spend.get_largest_charges(_read_charges(spark, data_dir))


def top_resources_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top 15 resources by net cost."""
    return spend.get_top_resources_by_cost(_read_charges(spark, data_dir))


def last_two_days_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's record count and cost across the export's last two days."""
    return daily.compare_last_days(_read_charges(spark, data_dir))


def service_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day cost change per account and service on the export's last day."""
    return daily.compute_service_cost_changes(_read_charges(spark, data_dir))


def daily_service_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top and bottom 15 services by day-over-day cost change."""
    return daily.get_top_service_movers(_read_charges(spark, data_dir))


def provider_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listed provider's row count, total cost, time range and cost by service."""
    line_items = history.prepare_history(read_table(spark, data_dir, "cost_history"))
    return history.summarize_providers(
        line_items, read_table(spark, data_dir, "cloud_providers")
    )


def approx_billing_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of accounts, services, resource types and resources."""
    return daily.estimate_daily_cardinality(_read_charges(spark, data_dir))


def approx_service_cost_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost quartiles per service in a single pass, without a sort."""
    return distributions.approximate_quartiles(
        _read_charges(spark, data_dir), "service_name"
    )
