"""Run one retraining attempt per deployed series. An attempt never changes the champion."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from costloom.forecasting.features import FEATURES
from costloom.forecasting.splits import TEST, TRAIN, VALIDATION, in_split, assign_splits
from costloom.forecasting.validation import (
    HOUR_COUNT,
    MINIMUM_ROWS,
    compute_series_spans,
)
from costloom.functions.accuracy import error_summary
from costloom.models.learners import Forecaster, Learner
from costloom.models.linear import predict_linear
from costloom.models.selection import DEFAULT_CANDIDATES, Selection, select_challengers
from costloom.operators.joins import broadcast_if_small
from costloom.operators.profiling import unordered_fingerprint
from costloom.operators.projection import empty_dataframe
from costloom.registry.gate import DEFAULT_GATE, PromotionGate, mae_improvement_percent
from costloom.schemas import COST, SERIES, TABLE_SCHEMAS, TARGET, TIME
from costloom.session import checkpointed

EVALUATED = "evaluated"
READY = "candidate_ready"


@dataclass(frozen=True)
class RetrainingPolicy:
    """The minimum row count, promotion gate and candidate learners for a retraining attempt.

    The default of 202 hourly rows yields 200 modelling rows, 30 of them in the test split.
    """

    minimum_rows: int = 202
    gate: PromotionGate = DEFAULT_GATE
    learners: Sequence[Learner] = DEFAULT_CANDIDATES

    def __post_init__(self) -> None:
        if self.minimum_rows < MINIMUM_ROWS:
            raise ValueError(f"Retraining needs at least {MINIMUM_ROWS} hourly rows")


DEFAULT_POLICY = RetrainingPolicy()


@dataclass(frozen=True)
class RetrainingResult:
    """The per-series ``report``, the refitted ``models`` and the modelling ``rows`` used."""

    report: DataFrame
    models: dict[str, Forecaster]
    rows: DataFrame


def attempt_retraining(
    monitoring_status: DataFrame,
    deployments: DataFrame,
    read_hourly: Callable[[], DataFrame],
    policy: RetrainingPolicy = DEFAULT_POLICY,
) -> RetrainingResult:
    """Train challengers for the series flagged for retraining and apply the promotion gate.

    ``read_hourly`` is called only if ``monitoring_status`` flags at least one series.
    """
    monitoring_status = checkpointed(monitoring_status)
    triggered_series = monitoring_status.filter("trigger_retraining").select(SERIES)
    if triggered_series.isEmpty():
        hourly = empty_dataframe(
            monitoring_status.sparkSession, TABLE_SCHEMAS["hourly_metrics"]
        )
    else:
        hourly = read_hourly().join(
            broadcast_if_small(triggered_series), SERIES, "left_semi"
        )

    spans = checkpointed(compute_series_spans(hourly))
    stages = _determine_stages(monitoring_status, spans, policy.minimum_rows)
    eligible_spans = spans.filter(col(HOUR_COUNT) >= policy.minimum_rows)
    dataset = checkpointed(assign_splits(hourly, spans=eligible_spans))
    selection = select_challengers(dataset, policy.learners)

    job_status = (
        when(col("stage") != EVALUATED, col("stage"))
        .when(col("selected_candidate").isNull(), "failed")
        .when(policy.gate.passes(), READY)
        .otherwise("candidate_rejected")
    )
    has_candidate = col("selected_candidate").isNotNull()
    candidate_features = [
        when(col("selected_candidate") == learner.name, lit(list(learner.features)))
        for learner in policy.learners
    ]
    report = (
        stages.join(_build_evaluations(dataset, deployments, selection), SERIES, "left")
        .withColumn("test_mae", col("candidate_test_mae"))
        .withColumns(
            {
                "candidate_features": coalesce(*candidate_features),
                "improvement_percent": mae_improvement_percent(),
                "gate_decision": when(has_candidate, policy.gate.decision()),
                "gate_reason": when(has_candidate, policy.gate.reason()),
                "job_status": job_status,
            }
        )
        .drop("test_mae")
    )
    return RetrainingResult(checkpointed(report), selection.models, dataset)


def _determine_stages(
    monitoring_status: DataFrame, spans: DataFrame, minimum_rows: int
) -> DataFrame:
    """Assign each series a ``stage`` based on the pre-training checks."""
    raw_row_count = when(col("trigger_retraining"), coalesce(HOUR_COUNT, lit(0)))
    stage = (
        when(raw_row_count.isNull(), "skipped")
        .when(raw_row_count < minimum_rows, "blocked")
        .when(~col("is_valid"), "failed")
        .otherwise(EVALUATED)
    )
    return monitoring_status.join(spans, SERIES, "left").select(
        *monitoring_status.drop("decision", "trigger_retraining").columns,
        col("decision").alias("monitoring_decision"),
        stage.alias("stage"),
        raw_row_count.alias("raw_hourly_rows"),
    )


def _build_evaluations(
    dataset: DataFrame, deployments: DataFrame, selection: Selection
) -> DataFrame:
    """Return the dataset fingerprint and champion and candidate metrics per evaluated series."""
    champion_error = when(in_split(TEST), col(TARGET) - predict_linear(col(COST)))
    split_sizes = [
        count_if(in_split(split)).alias(split) for split in (TRAIN, VALIDATION, TEST)
    ]
    champions = (
        dataset.join(deployments.select(SERIES, "intercept", "slope"), SERIES)
        .groupBy(SERIES)
        .agg(
            struct(*split_sizes).alias("split_sizes"),
            unordered_fingerprint([TIME, *FEATURES, TARGET]).alias(
                "dataset_fingerprint"
            ),
            struct(*error_summary(champion_error)).alias("champion_test_metrics"),
        )
        .withColumn("champion_test_mae", col("champion_test_metrics.mae"))
    )
    candidate_results = sort_array(
        collect_list(struct("candidate", "validation", "failure"))
    )
    candidates = selection.candidates.groupBy(SERIES).agg(
        candidate_results.alias("candidates")
    )
    return champions.join(selection.challengers, SERIES).join(candidates, SERIES)
