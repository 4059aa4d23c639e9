"""Helpers for joining group-level aggregates back onto their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

BROADCAST_BYTES = 32 * 1024**2


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed summary if its size is within ``BROADCAST_BYTES``.

    Spark would also choose a broadcast join, but only after shuffling the large side.
    """
    size_bytes = summary.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(summary) if (size_bytes or 0) <= BROADCAST_BYTES else summary


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``summary``, which has one row per key, onto ``rows`` using null-safe equality.

    This replaces a window over the whole group, which would send a hot key to a single task.
    Adaptive query execution (AQE) broadcasts the summary if its runtime size allows, and otherwise
    splits the skewed partitions. Skew join optimization requires both sides to come directly from a
    shuffle. The null-safe condition ensures this, as it never reuses an aggregation's partitioning.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
