"""Cost spike classification, comparing each group's maximum cost with its mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, when

from costloom.functions.numeric import population_std

# (z-score, ratio to the mean) per severity, most severe first. Reaching either one is enough.
SEVERITY_THRESHOLDS = {
    "critical": (6.0, 5.0),
    "high": (4.0, 3.0),
    "moderate": (3.0, 2.5),
}

_MEAN_EPSILON = 1e-9


def classify_spikes(
    line_items: DataFrame, keys: Sequence[Column | str], cost_col: str
) -> DataFrame:
    """Compute cost statistics and spike severity per key. Also supports streaming DataFrames."""
    mean_cost = col("mean_cost")
    std_cost = col("std_cost")
    max_cost = col("max_cost")
    severity_cases = [
        when(
            (col("score") >= min_z_score) | (col("spike_ratio") >= min_ratio), severity
        )
        for severity, (min_z_score, min_ratio) in SEVERITY_THRESHOLDS.items()
    ]
    return (
        line_items.groupBy(*keys)
        .agg(
            count(cost_col).alias("value_count"),
            avg(cost_col).alias("mean_cost"),
            population_std(cost_col).alias("std_cost"),
            F.max(cost_col).alias("max_cost"),
        )
        .withColumns(
            {
                "score": when(
                    std_cost > 0, (max_cost - mean_cost) / std_cost
                ).otherwise(0.0),
                "spike_ratio": max_cost / greatest(mean_cost, lit(_MEAN_EPSILON)),
            }
        )
        .withColumn("severity", coalesce(*severity_cases, lit("normal")))
        .withColumn("flagged", col("severity") != "normal")
    )
