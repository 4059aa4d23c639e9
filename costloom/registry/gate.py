"""Promotion gate: the improvement and sample size a run needs to replace the champion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from costloom.functions.accuracy import improvement_percent
from costloom.functions.numeric import is_quantity, positive_or_null
from costloom.schemas import SERIES

RUN_ID = "run_id"
FINISHED = "FINISHED"
PROMOTE = "promote_candidate"
REJECT = "reject_candidate"


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with status ``FINISHED``."""
    return runs.filter(col("status") == FINISHED)


def mae_improvement_percent() -> Column:
    """Return the percentage reduction in test MAE relative to the champion on the same rows."""
    return improvement_percent(positive_or_null("champion_test_mae"), "test_mae")


def has_valid_metrics() -> Column:
    """Return whether the run's error metrics and sample count are valid. Never null."""
    has_baseline = positive_or_null("champion_test_mae").isNotNull()
    return has_baseline & is_quantity("test_mae") & is_quantity("test_samples")


@dataclass(frozen=True)
class PromotionGate:
    """Thresholds for rows with ``test_mae``, ``champion_test_mae`` and ``test_samples``."""

    minimum_improvement: float = 2.0
    minimum_samples: int = 30

    def __post_init__(self) -> None:
        if not 0 <= self.minimum_improvement <= 100:
            raise ValueError(
                "The minimum improvement must be a percentage from 0 to 100"
            )
        if self.minimum_samples < 1:
            raise ValueError("The gate needs at least one test sample")

    def _objections(self) -> list[tuple[Column, str, str]]:
        """Return the rejection rules as ``(condition, decision, reason)``, in evaluation order."""
        too_few_samples = col("test_samples") < self.minimum_samples
        below_threshold = mae_improvement_percent() < self.minimum_improvement
        return [
            (
                ~has_valid_metrics(),
                "invalid_metrics",
                "Its metrics are missing or impossible.",
            ),
            (
                too_few_samples,
                "insufficient_data",
                f"It has fewer than {self.minimum_samples} test rows.",
            ),
            (
                mae_improvement_percent() <= 0,
                REJECT,
                "It is no better than the champion.",
            ),
            (
                below_threshold,
                REJECT,
                f"It is less than {self.minimum_improvement:g} percent better.",
            ),
        ]

    def decision(self) -> Column:
        """Return the gate decision for the row."""
        decisions = [
            when(condition, decision) for condition, decision, _ in self._objections()
        ]
        return coalesce(*decisions, lit(PROMOTE))

    def reason(self) -> Column:
        """Return the human-readable rejection reason, or null if the row passes."""
        return coalesce(
            *[when(condition, reason) for condition, _, reason in self._objections()]
        )

    def passes(self) -> Column:
        """Return whether the row passes the gate. Never null."""
        return self.decision() == PROMOTE


DEFAULT_GATE = PromotionGate()


def apply_promotion_gate(
    runs: DataFrame, gate: PromotionGate = DEFAULT_GATE
) -> DataFrame:
    """Return the gate decision and supporting metrics for every finished run."""
    champion_mae = col("champion_test_mae")
    metrics = {
        "candidate_is_better": col("test_mae") < champion_mae,
        "improvement_percent": mae_improvement_percent(),
        "required_candidate_mae": (1 - gate.minimum_improvement / 100) * champion_mae,
    }
    return filter_finished_runs(runs).select(
        RUN_ID,
        SERIES,
        gate.decision().alias("decision"),
        gate.passes().alias(PROMOTE),
        *[
            when(has_valid_metrics(), value).alias(name)
            for name, value in metrics.items()
        ],
    )
