"""Distribution statistics for charge amounts and durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    log1p,
    percentile_approx,
    when,
)

from costloom.billing.charges import (
    BILLED,
    DAY,
    END,
    START,
    filter_dated_charges,
    duration_micros,
    net_cost,
    record_count,
)
from costloom.functions.numeric import percentage, total
from costloom.functions.times import MICROS_PER_SECOND, floor_divide
from costloom.operators.ordering import top_n_per_group
from costloom.operators.profiling import compute_histograms
from costloom.operators.projection import explode_rows, with_columns_once
from costloom.operators.quantiles import QUARTILES, describe
from costloom.session import checkpointed


def _filter_non_null_costs(charges: DataFrame) -> DataFrame:
    return with_columns_once(charges, {BILLED: col(BILLED)}).filter(
        col(BILLED).isNotNull()
    )


def compute_charge_statistics(charges: DataFrame) -> DataFrame:
    """Compute exact summary statistics for charge amounts, daily totals and durations."""

    def build_measure_row(name: str, value: Column) -> dict[str, Column]:
        return {"measure": lit(name), "value": value}

    # Exact quartiles take several passes, so checkpoint to parse the strings only once.
    charges = checkpointed(charges.select(START, END, BILLED))
    charge_measures = charges.select(
        explode_rows(
            build_measure_row(BILLED, col(BILLED)),
            build_measure_row(
                "duration_seconds", duration_micros() / MICROS_PER_SECOND
            ),
        )
    )
    # Checkpoint because recomputed floating-point sums could differ slightly between passes.
    daily_measures = checkpointed(
        filter_dated_charges(charges)
        .groupBy(DAY)
        .agg(net_cost().alias("cost"))
        .select(explode_rows(build_measure_row("daily_total", col("cost"))))
    )
    # A null placeholder keeps each measure in the result even when it has no values.
    null_value = lit(None).cast("double")
    placeholders = charges.sparkSession.range(0, 1, numPartitions=1).select(
        explode_rows(
            *[
                build_measure_row(name, null_value)
                for name in (BILLED, "daily_total", "duration_seconds")
            ]
        )
    )
    return describe(
        charge_measures.union(daily_measures).union(placeholders), ["measure"], "value"
    )


def summarize_by_cost_sign(charges: DataFrame) -> DataFrame:
    """Return the row count, row share, total and range of negative, zero and positive costs."""
    cost = col(BILLED)

    def aggregate_bucket(category: str, condition: Column) -> dict[str, Column]:
        return {
            "category": lit(category),
            "record_count": count_if(condition),
            "percentage": percentage(count_if(condition), count("*")),
            "total_cost": total(cost, condition),
            "min_cost": F.min(when(condition, cost)),
            "max_cost": F.max(when(condition, cost)),
        }

    sign_buckets = {"Negative": cost < 0, "Zero": cost == 0, "Positive": cost > 0}
    return charges.select(
        explode_rows(*[aggregate_bucket(*bucket) for bucket in sign_buckets.items()])
    )


def get_most_common_durations(charges: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent durations in whole seconds, which indicate billing granularity."""
    duration_col = "duration_seconds"
    frequencies = (
        with_columns_once(
            charges, {duration_col: floor_divide(duration_micros(), MICROS_PER_SECOND)}
        )
        .dropna(subset=duration_col)
        .groupBy(duration_col)
        .agg(record_count())
    )
    return top_n_per_group(
        frequencies, [], [desc("record_count"), duration_col], n, "count_rank"
    )


def compute_cost_histograms(charges: DataFrame, num_bins: int = 100) -> DataFrame:
    """Compute histograms of positive costs on linear and logarithmic scales."""
    cost = col(BILLED)
    scales = {"raw": cost, "log1p": log1p(cost)}
    return compute_histograms(
        _filter_non_null_costs(charges).filter(cost > 0), scales, num_bins
    )


def approximate_quartiles(
    charges: DataFrame, group_col: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate cost quartiles per group using a mergeable sketch with a rank error of 1 / accuracy."""
    quartiles = percentile_approx(BILLED, list(QUARTILES.values()), accuracy)
    return (
        _filter_non_null_costs(charges)
        .groupBy(group_col)
        .agg(
            count("*").alias("cost_count"),
            F.min(BILLED).alias("min_cost"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max(BILLED).alias("max_cost"),
        )
    )
