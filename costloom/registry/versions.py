"""Assign version numbers to approved runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from costloom.operators.joins import join_group_summary
from costloom.operators.ordering import RANK, rank_within_groups
from costloom.registry.gate import (
    DEFAULT_GATE,
    RUN_ID,
    PromotionGate,
    filter_finished_runs,
)
from costloom.schemas import SERIES

NEW_VERSION = "new_version"
NEW_ROLE = "automatic_challenger"
RUN_ORDER = ("started_at", RUN_ID)


def _parse_version_number(column_name: str) -> Column:
    digits = regexp_extract(column_name, r"\A *(\d{1,9}) *\z", 1)
    return digits.try_cast("long").alias(NEW_VERSION)


def get_versions_in_use(runs: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return the numeric versions already used by each series' deployment and runs."""
    deployed_versions = deployments.select(
        SERIES, _parse_version_number("model_version")
    )
    return deployed_versions.union(
        runs.select(SERIES, _parse_version_number("candidate_version"))
    )


def get_unversioned_runs(
    runs: DataFrame, gate: PromotionGate = DEFAULT_GATE
) -> DataFrame:
    """Return the finished runs that pass the gate and have no version yet."""
    return filter_finished_runs(runs).filter(
        gate.passes() & col("candidate_version").isNull()
    )


def assign_versions(runs: DataFrame, used_versions: DataFrame) -> DataFrame:
    """Number each series' runs by start time, continuing from the highest of ``used_versions``."""
    max_versions = used_versions.groupBy(SERIES).agg(
        F.max(NEW_VERSION).alias("highest")
    )
    ranked_runs = rank_within_groups(
        runs.select(SERIES, *RUN_ORDER), [SERIES], RUN_ORDER
    )
    return join_group_summary(ranked_runs, max_versions, [SERIES], "left").select(
        RUN_ID,
        SERIES,
        (coalesce("highest", lit(0)) + col(RANK)).alias(NEW_VERSION),
        lit(NEW_ROLE).alias("lifecycle_role"),
    )
