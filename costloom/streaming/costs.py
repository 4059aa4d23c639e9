"""Daily streaming aggregates of the provider cost feed.

A line item must update its own day however late it arrives, so these jobs have no watermark.
They keep one small state row per result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from costloom.billing.history import (
    COST_USD,
    normalize_provider_case,
    aggregate_line_items,
    prepare_history,
)
from costloom.monitoring.spikes import classify_spikes
from costloom.schemas import TIME
from costloom.streaming.runner import StreamRun


def _cost_lines_with_date(run: StreamRun) -> DataFrame:
    line_items = normalize_provider_case(prepare_history(run.stream("cost_history")))
    return line_items.withColumn("cost_date", to_date(TIME))


def track_provider_days(run: StreamRun) -> DataFrame:
    """Upsert the cost per account, provider and day into ``provider_days``."""
    keys = ["account_id", "provider", "cost_date"]
    return run.keep_current(
        aggregate_line_items(_cost_lines_with_date(run), keys), "provider_days", keys
    )


def track_daily_spikes(run: StreamRun) -> DataFrame:
    """Upsert the spike severity per account, provider, service and day into ``daily_spikes``."""
    keys = ["account_id", "provider", "service", "cost_date"]
    return run.keep_current(
        classify_spikes(_cost_lines_with_date(run), keys, COST_USD),
        "daily_spikes",
        keys,
    )
