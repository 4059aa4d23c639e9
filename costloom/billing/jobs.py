"""Billing jobs. Each validates its input, publishes a table and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from costloom.billing.audit import (
    ExpectedShape,
    build_quality_report,
    totals_within_tolerance,
)
from costloom.billing.charges import (
    ACCOUNT,
    BILLED,
    DAY,
    START,
    enrich_charges,
    read_export,
    cast_charge_columns,
)
from costloom.billing.daily import DAY_TOTAL, daily_cost
from costloom.billing.history import prepare_history, read_history
from costloom.errors import DataQualityError
from costloom.functions.numeric import total
from costloom.schemas import TIME
from costloom.session import checkpointed
from costloom.sources.store import StoredTable


def ingest_export(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    expected: ExpectedShape | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Publish the export's CSV files as the typed table ``charges``, partitioned by day.

    All rows and columns are preserved. If ``expected`` is given, the export is validated first.
    Disable ``multi_line`` if no field contains a line break, so files can be split across tasks.
    """
    charges = cast_charge_columns(read_export(spark, export_path, multi_line))
    if expected is not None:
        StoredTable(spark, f"{output_dir}/quality").replace(
            build_quality_report(charges, expected)
        )
    # Rebalance by day to avoid small files and split skewed partitions.
    rebalanced = enrich_charges(charges).hint("rebalance", DAY)
    return StoredTable(spark, f"{output_dir}/charges", partition_by=[DAY]).replace(
        rebalanced
    )


def publish_daily_cost(charges: DataFrame, output_dir: str) -> DataFrame:
    """Publish per-account ``daily_cost`` after reconciling it with the total of all dated charges.

    The control total is observed during the scan, independently of the aggregation it validates.
    """
    observation = Observation()
    dated_cost_sum = total(BILLED, col(START).isNotNull()).alias("billed")
    observed_charges = charges.select(ACCOUNT, START, BILLED).observe(
        observation, dated_cost_sum
    )
    daily_costs = checkpointed(daily_cost(observed_charges))
    # Spark drops the observation when it optimizes away an empty plan, so aggregate directly in that case.
    billed_total = (
        charges.agg(dated_cost_sum).first()
        if daily_costs.isEmpty()
        else observation.get
    )["billed"]
    daily_total, is_reconciled = daily_costs.agg(
        total(DAY_TOTAL), totals_within_tolerance(total(DAY_TOTAL), lit(billed_total))
    ).first()
    if not is_reconciled:
        raise DataQualityError(
            f"Daily totals add up to {daily_total}, but {billed_total} was billed"
        )
    return StoredTable(charges.sparkSession, f"{output_dir}/daily_cost").replace(
        daily_costs
    )


def load_cost_history(
    spark: SparkSession, history_path: str, output_dir: str, multi_line: bool = True
) -> DataFrame:
    """Publish the valid line items from history CSV files as ``cost_history``, sorted by time."""
    line_items = checkpointed(
        prepare_history(read_history(spark, history_path, multi_line))
    )
    if line_items.isEmpty():
        raise DataQualityError(
            f"No line at {history_path} has a readable time and cost"
        )
    # The secondary sort keys let the range partitioner split a skewed hour across partitions.
    sorted_items = line_items.orderBy(
        TIME, "account_id", "provider", "service", "cost_usd"
    )
    return StoredTable(spark, f"{output_dir}/cost_history").replace(sorted_items)
