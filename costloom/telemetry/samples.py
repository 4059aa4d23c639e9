"""Clean raw VM samples and compute the weighted CPU, memory, disk and network cost index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from costloom.functions.numeric import sum_columns, finite_or_null

FLEET = "fleet_id"
VM = "vm_id"
SAMPLED_AT = "sampled_at"
KB_PER_GB = 1024**2

READING_COLUMNS = (
    "cpu_pct",
    "memory_kb",
    "disk_read_kbps",
    "disk_write_kbps",
    "net_received_kbps",
    "net_transmitted_kbps",
)
USAGE_COLUMNS = (
    "cpu_mean",
    "memory_mean_gb",
    "disk_activity_kbps",
    "network_activity_kbps",
)

# The weight of each resource's score in the resource cost index.
SCORE_WEIGHTS = {
    "cpu_score": 0.40,
    "memory_score": 0.30,
    "disk_score": 0.15,
    "network_score": 0.15,
}


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop samples with a null timestamp and replace NaN and infinite readings with null."""
    timestamped = samples.filter(col(SAMPLED_AT).isNotNull())
    return timestamped.withColumns(
        {name: finite_or_null(name) for name in READING_COLUMNS}
    )


def usage_means() -> list[Column]:
    """Return the ``USAGE_COLUMNS`` mean aggregates for clean samples. Null throughput counts as 0."""

    def sum_throughput(inbound: str, outbound: str) -> Column:
        return coalesce(inbound, lit(0.0)) + coalesce(outbound, lit(0.0))

    per_sample = (
        col("cpu_pct"),
        col("memory_kb") / KB_PER_GB,
        sum_throughput("disk_read_kbps", "disk_write_kbps"),
        sum_throughput("net_received_kbps", "net_transmitted_kbps"),
    )
    return [avg(value).alias(name) for name, value in zip(USAGE_COLUMNS, per_sample)]


def resource_cost_index() -> Column:
    """Return the weighted sum of the four resource scores, ranging from 0 to 1."""
    return sum_columns(weight * col(score) for score, weight in SCORE_WEIGHTS.items())
