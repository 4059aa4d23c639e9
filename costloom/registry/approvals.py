"""Manual promotion approvals, recorded independently of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, trim, when

from costloom.operators.joins import join_group_summary
from costloom.registry import ledger
from costloom.registry.gate import RUN_ID
from costloom.registry.ledger import (
    APPROVAL_ID,
    CANDIDATE,
    COMPATIBLE,
    DECISION,
    REJECTED,
)
from costloom.schemas import SERIES

# Wildcard version that allows or denies promotion for every version of a series.
ALL_VERSIONS = "*"

_APPROVAL_ORDER = ("decided_at", APPROVAL_ID)


def process_approvals(
    approvals: DataFrame, entries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Build new ledger entries for version-specific approvals, given the existing ``entries``.

    An approval promotes a version without retraining it; approving an older version rolls back.
    It can't override the promotion gate or serving compatibility check on that version's latest run.
    """
    version_keys = [SERIES, CANDIDATE]
    latest_run = max_by(
        struct(RUN_ID, DECISION, *ledger.EVIDENCE_COLUMNS), ledger.ENTRY_NUMBER
    ).alias("run")
    runs = (
        entries.filter(col(APPROVAL_ID).isNull()).groupBy(version_keys).agg(latest_run)
    )
    version_approvals = (
        _trim_candidate_version(approvals)
        .filter(~col(CANDIDATE).eqNullSafe(ALL_VERSIONS))
        .distinct()
    )
    rejection_reason = (
        when(col(RUN_ID).isNull(), "unknown_version")
        .when(col(DECISION) == REJECTED, REJECTED)
        .when(~col(COMPATIBLE), "incompatible")
    )
    candidates = join_group_summary(
        version_approvals, runs.select(*version_keys, "run.*"), version_keys, "left"
    )
    return ledger.build_ledger_entries(
        candidates.withColumn("objection", rejection_reason), _APPROVAL_ORDER, aliases
    )


def filter_approvals_in_ledger(approvals: DataFrame, entries: DataFrame) -> DataFrame:
    """Return approvals whose version is in the ledger. The rest are deferred until theirs is."""
    return _trim_candidate_version(approvals).join(
        entries, [SERIES, CANDIDATE], "left_semi"
    )


def with_promotion_permission(runs: DataFrame, approvals: DataFrame) -> DataFrame:
    """Set ``allow_promotion`` from each series' latest wildcard (``ALL_VERSIONS``) decision.

    A version is still denied if its own latest decision has a false or null ``allow_promotion``.
    """
    is_granted = max_by(
        col("allow_promotion").eqNullSafe(True), struct(*_APPROVAL_ORDER)
    )
    latest_decisions = (
        _trim_candidate_version(approvals)
        .groupBy(SERIES, CANDIDATE)
        .agg(is_granted.alias("granted"))
    )
    wildcard_decisions = latest_decisions.filter(col(CANDIDATE) == ALL_VERSIONS).select(
        SERIES, "granted"
    )
    is_allowed = col("standing").eqNullSafe(True) & ~col("granted").eqNullSafe(False)
    return (
        runs.join(wildcard_decisions.toDF(SERIES, "standing"), SERIES, "left")
        .join(latest_decisions, [SERIES, CANDIDATE], "left")
        .withColumn("allow_promotion", is_allowed)
        .select(*runs.columns)
    )


def _trim_candidate_version(approvals: DataFrame) -> DataFrame:
    return approvals.withColumn(CANDIDATE, trim(CANDIDATE))
