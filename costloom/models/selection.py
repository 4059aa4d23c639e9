"""Per-series challenger selection on the validation split, to avoid test set leakage."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from costloom.forecasting.baselines import persistence_error
from costloom.forecasting.splits import TEST, TRAIN, VALIDATION, in_split
from costloom.functions.accuracy import error_summary, mae
from costloom.functions.numeric import is_quantity
from costloom.models.boosting import (
    FULL_TREES,
    SUBSAMPLED_TREES,
    fit_large,
    fits_in_blocks,
)
from costloom.models.learners import (
    MODEL_ERRORS,
    Forecaster,
    Learner,
    concurrently,
    without_forecast,
)
from costloom.operators.projection import union_all
from costloom.schemas import PREDICTED, SERIES, TARGET
from costloom.session import checkpointed

DEFAULT_CANDIDATES = (SUBSAMPLED_TREES, FULL_TREES)

# With this many series per learner, every learner is likely to be selected at least once.
_SERIES_PER_LEARNER = 5
# A running fit caches its training data in executor memory, at a few hundred bytes per row.
_CACHED_ROWS_PER_CORE = 1_500_000
# In binned blocks, a row takes 30 bytes in each of at most three copies.
_BLOCK_ROW_SHARE = 1 / 4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Selection:
    """The result of :func:`select_challengers`.

    ``candidates`` has one row per series and candidate, with its ``validation`` metrics and its
    ``failure``, if any. ``challengers`` has one row per series, with the selected candidate and
    its test metrics. ``models`` maps each selected candidate's name to its refitted model.
    """

    candidates: DataFrame
    challengers: DataFrame
    models: dict[str, Forecaster]


def select_challengers(
    rows: DataFrame, learners: Sequence[Learner] = DEFAULT_CANDIDATES
) -> Selection:
    """Select the learner with the lowest validation error per series, refit it and test it once.

    ``rows`` holds modelling rows with splits assigned. It is read several times, so checkpoint it
    first. A learner that can't be fitted is recorded as failed and doesn't block the others.

    With many series and enough memory, refits run speculatively alongside the validation fits, and
    those of unselected learners are discarded. The result is the same as refitting after
    selection. Boosted tree models trained together on large datasets share their Spark jobs.
    """
    if not learners or len({learner.name for learner in learners}) < len(learners):
        raise ValueError(
            "Selection needs at least one learner, each with a name of its own"
        )

    spark = rows.sparkSession
    training, validation, test = (
        rows.filter(in_split(x)) for x in (TRAIN, VALIDATION, TEST)
    )
    retraining = rows.filter(~in_split(TEST))
    fit_tasks = [(learner, training) for learner in learners]
    steps = [
        partial(_validate_learner, learner, training, validation)
        for learner in learners
    ]
    if _should_refit_eagerly(retraining, learners):
        fit_tasks += [(learner, retraining) for learner in learners]
        steps += [partial(_try_refit, learner, retraining) for learner in learners]
    steps = [
        partial(step, fitted_model)
        for step, fitted_model in zip(steps, fit_large(fit_tasks))
    ]
    results = concurrently(spark, lambda step: step(), steps)
    refits_by_name = {
        learner.name: refit
        for learner, refit in zip(learners, results[len(learners) :])
    }
    candidates_df = checkpointed(union_all(results[: len(learners)]))
    best_df = (
        candidates_df.filter(col("failure").isNull())
        .groupBy(SERIES)
        .agg(F.min(struct("validation.mae", "candidate")).alias("best"))
        .select(SERIES, col("best.candidate").alias("selected_candidate"), "best.mae")
        .withColumnRenamed("mae", "validation_mae")
    )

    selected_names = best_df.agg(collect_set("selected_candidate")).first()[0]
    selected_learners = [
        learner for learner in learners if learner.name in selected_names
    ]
    pending_learners = [
        learner for learner in selected_learners if not refits_by_name.get(learner.name)
    ]
    deferred_refits = fit_large([(learner, retraining) for learner in pending_learners])
    refits_by_name |= {
        learner.name: refit for learner, refit in zip(pending_learners, deferred_refits)
    }
    refits = concurrently(
        spark,
        lambda learner: refits_by_name.get(learner.name) or learner.fit(retraining),
        selected_learners,
    )
    models = {learner.name: refit for learner, refit in zip(selected_learners, refits)}
    return Selection(
        candidates_df,
        _build_challenger_report(rows, best_df, _evaluate_on_test_set(models, test)),
        models,
    )


def evaluate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Compute error ``metrics`` and count negative or non-finite forecasts per series."""
    return forecasts_df.groupBy(SERIES).agg(
        struct(*error_summary(col(TARGET) - col(PREDICTED))).alias("metrics"),
        count_if(~is_quantity(PREDICTED)).alias("invalid_forecasts"),
    )


def _should_refit_eagerly(retraining: DataFrame, learners: Sequence[Learner]) -> bool:
    """Check whether all refits are likely needed and fit in memory alongside the validation fits.

    A fit leaves cores idle between its Spark jobs, and concurrent refits use that idle time.
    """
    count_exprs = count("*"), count_if(in_split(TRAIN)), count_distinct(SERIES)
    row_count, train_count, series_count = retraining.agg(*count_exprs).first()
    memory_factors = [
        _BLOCK_ROW_SHARE if fits_in_blocks(learner, train_count) else 1
        for learner in learners
    ]
    row_capacity = (
        _CACHED_ROWS_PER_CORE * retraining.sparkSession.sparkContext.defaultParallelism
    )
    return (
        series_count >= _SERIES_PER_LEARNER * len(learners)
        and 2 * sum(memory_factors) * row_count <= row_capacity
    )


def _try_refit(
    learner: Learner, retraining: DataFrame, fitted_model: Forecaster | None
) -> Forecaster | None:
    """Return the refitted model, or None on failure. The error recurs if the learner is selected."""
    try:
        return fitted_model or learner.fit(retraining)
    except MODEL_ERRORS:
        return None


def _validate_learner(
    learner: Learner,
    training: DataFrame,
    validation: DataFrame,
    fitted_model: Forecaster | None,
) -> DataFrame:
    """Evaluate the learner on the validation split, returning one ``candidates`` row per series."""
    try:
        if training.isEmpty():
            raise ValueError("there are no rows to learn from")
        forecasts_df = (fitted_model or learner.fit(training)).predict(validation)
        has_invalid_forecasts = col("invalid_forecasts") > 0
        failure = when(
            has_invalid_forecasts, "negative or non-finite validation forecast"
        )
    except MODEL_ERRORS as error:
        _log.warning("Candidate %s could not be fitted: %s", learner.name, error)
        forecasts_df, failure = without_forecast(validation), lit(
            f"{type(error).__name__}: {error}"
        )
    return evaluate_forecasts(forecasts_df).select(
        SERIES,
        lit(learner.name).alias("candidate"),
        col("metrics").alias("validation"),
        failure.alias("failure"),
    )


def _evaluate_on_test_set(models: dict[str, Forecaster], test: DataFrame) -> DataFrame:
    """Run :func:`evaluate_forecasts` on each model's test forecasts and union the results."""
    forecasts_by_name = {name: model.predict(test) for name, model in models.items()}
    return union_all(
        evaluate_forecasts(forecasts_df).withColumn("selected_candidate", lit(name))
        for name, forecasts_df in (
            forecasts_by_name or {"": without_forecast(test.limit(0))}
        ).items()
    )


def _build_challenger_report(
    rows: DataFrame, best_df: DataFrame, test_metrics_df: DataFrame
) -> DataFrame:
    results_df = best_df.join(test_metrics_df, [SERIES, "selected_candidate"]).select(
        *best_df.columns,
        col("metrics.mae").alias("candidate_test_mae"),
        col("metrics").alias("candidate_test_metrics"),
        col("invalid_forecasts").alias("invalid_test_forecasts"),
    )
    return (
        rows.groupBy(SERIES)
        .agg(
            count_if(~in_split(TEST)).alias("retraining_samples"),
            count_if(in_split(TEST)).alias("test_samples"),
            mae(when(in_split(TEST), persistence_error())).alias(
                "persistence_test_mae"
            ),
        )
        .join(results_df, SERIES, "left")
    )
