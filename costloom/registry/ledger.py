"""The ledger of promotion decisions and the model aliases derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, trim, when

from costloom.operators.ordering import RANK, rank_within_groups
from costloom.registry.gate import (
    DEFAULT_GATE,
    RUN_ID,
    PromotionGate,
    filter_finished_runs,
    has_valid_metrics,
    mae_improvement_percent,
)
from costloom.registry.runs import is_compatible
from costloom.registry.versions import RUN_ORDER
from costloom.schemas import SERIES

APPROVAL_ID = "approval_id"
COMPATIBLE = "contract_compatible"
ENTRY_NUMBER = "entry_number"
DECISION = "registry_decision"
CANDIDATE = "candidate_version"
CHAMPION = "champion_version"
PREVIOUS_CHAMPION = "previous_champion_version"
REJECTED = "candidate_rejected"

# Ledger entry columns for the decision outcome and the run's supporting evidence.
OUTCOME_COLUMNS = (DECISION, CHAMPION, "champion_changed", PREVIOUS_CHAMPION)
EVIDENCE_COLUMNS = ("test_mae", "champion_test_mae", "improvement_percent", COMPATIBLE)


def build_initial_aliases(deployments: DataFrame) -> DataFrame:
    """Build the initial aliases. ``entry_number`` tracks the last ledger entry applied."""
    null_string = lit(None).cast("string")
    zero = lit(0).cast("long")
    return deployments.select(
        SERIES,
        trim("model_version").alias(CHAMPION),
        null_string.alias(PREVIOUS_CHAMPION),
        null_string.alias("challenger_version"),
        null_string.alias("challenger_role"),
        zero.alias("promotions"),
        zero.alias(ENTRY_NUMBER),
    )


def decide(
    runs: DataFrame, aliases: DataFrame, gate: PromotionGate = DEFAULT_GATE
) -> DataFrame:
    """Build ledger entries for the versioned runs in order, starting from the ``aliases`` state.

    ``runs`` must include the served interface, so compatibility is recorded for later approvals.
    """
    proposals = (
        filter_finished_runs(runs)
        .withColumn(CANDIDATE, trim(CANDIDATE))
        .filter(has_valid_metrics() & (col(CANDIDATE) != ""))
        .withColumns(
            {
                APPROVAL_ID: lit(None).cast("long"),
                "improvement_percent": mae_improvement_percent(),
                COMPATIBLE: is_compatible(),
                "objection": when(~gate.passes(), REJECTED),
            }
        )
    )
    return build_ledger_entries(proposals, RUN_ORDER, aliases)


def build_ledger_entries(
    proposals: DataFrame, order_by: Sequence[str], aliases: DataFrame
) -> DataFrame:
    """Build ledger entries, accepting proposals with ``allow_promotion`` and no ``objection``.

    Neither condition depends on the current champion, so the champion before a proposal is simply
    the last accepted version, and no series needs to be replayed sequentially.
    """
    is_accepted = col("objection").isNull() & col("allow_promotion").eqNullSafe(True)
    id_columns = (RUN_ID, APPROVAL_ID, SERIES, CANDIDATE)
    proposals = proposals.select(
        *dict.fromkeys([*id_columns, *order_by, *EVIDENCE_COLUMNS, "objection"]),
        when(is_accepted, col(CANDIDATE)).alias("winner"),
    )
    initial_state = aliases.dropna(subset=CHAMPION).select(
        SERIES, CHAMPION, ENTRY_NUMBER
    )

    accepted_version = col("winner")
    current_champion = coalesce("previous_winner", CHAMPION)
    is_promoted = accepted_version.isNotNull() & (accepted_version != current_champion)
    decision = (
        when(accepted_version.isNull(), coalesce("objection", lit("promotion_pending")))
        .when(is_promoted, "candidate_promoted")
        .otherwise("already_champion")
    )
    return (
        rank_within_groups(proposals, [SERIES], order_by, carry=["winner"])
        .join(initial_state, SERIES)
        .select(
            *id_columns,
            decision.alias(DECISION),
            coalesce(accepted_version, current_champion).alias(CHAMPION),
            is_promoted.alias("champion_changed"),
            when(is_promoted, current_champion).alias(PREVIOUS_CHAMPION),
            *EVIDENCE_COLUMNS,
            (col(ENTRY_NUMBER) + col(RANK)).alias(ENTRY_NUMBER),
        )
    )


def compute_alias_updates(aliases: DataFrame, entries: DataFrame) -> DataFrame:
    """Return updated alias rows for the series that have unapplied ledger ``entries``."""
    last_applied = aliases.select(SERIES, col(ENTRY_NUMBER).alias("applied"))
    role = (
        when(col(DECISION) == REJECTED, "rejected_challenger")
        .when(col(DECISION) == "promotion_pending", "approved_challenger")
        .otherwise("production_champion")
    )

    # An approval that does not result in a promotion leaves the challenger unchanged.
    updates_challenger = col(APPROVAL_ID).isNull() | col("champion_changed")

    def last_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), col(ENTRY_NUMBER)))

    updates = (
        entries.join(last_applied, SERIES)
        .filter(col(ENTRY_NUMBER) > col("applied"))
        .groupBy(SERIES)
        .agg(
            last_non_null(col(CHAMPION)).alias(CHAMPION),
            last_non_null(col(PREVIOUS_CHAMPION)).alias("replaced"),
            last_non_null(when(updates_challenger, col(CANDIDATE))).alias(
                "challenger_version"
            ),
            last_non_null(when(updates_challenger, role)).alias("challenger_role"),
            count_if("champion_changed").alias("new_promotions"),
            F.max(ENTRY_NUMBER).alias(ENTRY_NUMBER),
        )
    )
    return (
        updates.join(aliases.select(SERIES, PREVIOUS_CHAMPION, "promotions"), SERIES)
        .withColumns(
            {
                PREVIOUS_CHAMPION: coalesce("replaced", PREVIOUS_CHAMPION),
                "promotions": col("promotions") + col("new_promotions"),
            }
        )
        .select(*aliases.columns)
    )
