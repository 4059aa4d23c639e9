"""One iteration of the model lifecycle across all deployed series.

Requests are scored and logged, actual costs are recorded, and monitoring selects the series to
retrain. Every challenger that passes the promotion gate is assigned a version. Serving only supports
a linear model on the cost index, so a better 22-feature model stays registered as incompatible. A
better linear model is exported as a bundle and awaits either a series-level approval or an approval
of its version, in this or any later iteration. All state is stored in one directory, from which the
next iteration resumes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct

from costloom.forecasting.splits import TEST, in_split
from costloom.models.linear import fit_linear_models, predict_linear
from costloom.plans.registration import (
    APPROVED,
    LINE,
    register_retrained,
    pivot_challengers,
)
from costloom.registry import bundles, ledger
from costloom.registry.approvals import (
    filter_approvals_in_ledger,
    with_promotion_permission,
)
from costloom.registry.jobs import Registry
from costloom.retraining.attempts import (
    DEFAULT_POLICY,
    RetrainingResult,
    RetrainingPolicy,
)
from costloom.retraining.jobs import run_retraining
from costloom.schemas import PREDICTED, SERIES, TABLE_SCHEMAS
from costloom.serving import jobs as serving
from costloom.serving.log import REQUEST_ID, prediction_log_table
from costloom.serving.requests import CURRENT_COST, is_scored
from costloom.session import checkpointed
from costloom.sources import files
from costloom.sources.tables import read_optional_table, read_table


def resolve_serving_deployments(registry: Registry, bundle_dir: str) -> DataFrame:
    """Return the deployments, replacing each superseded one with its current champion's bundle."""
    original = registry.deployments
    if not files.exists(original.sparkSession, bundle_dir):
        return original
    champions = registry.aliases.read().withColumnRenamed(
        ledger.CHAMPION, "model_version"
    )
    promoted = (
        bundles.load_bundles(original.sparkSession, bundle_dir)
        .join(champions, list(bundles.VERSION_KEYS), "left_semi")
        .join(original.select(SERIES, "telemetry_model"), SERIES)
        .select(*original.columns)
    )
    return checkpointed(
        original.join(promoted, SERIES, "left_anti").unionByName(promoted)
    )


def run_lifecycle(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    policy: RetrainingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run one iteration and return a per-series summary with the champion's latest forecast."""
    read_input = partial(read_table, spark, data_dir)
    bundle_dir = f"{state_dir}/bundles"
    registry = Registry(read_input("deployments"), f"{state_dir}/registry", policy.gate)
    deployments = resolve_serving_deployments(registry, bundle_dir)

    serving.import_log(read_input("prediction_log"), state_dir)
    scoring_results = serving.score_and_log(
        read_input("score_requests"), deployments, state_dir
    )
    recorded_actuals = serving.record_actuals(read_input("actual_reports"), state_dir)

    log = prediction_log_table(spark, state_dir).read()
    read_hourly = partial(read_input, "hourly_metrics")
    retraining = run_retraining(
        log, deployments, read_hourly, f"{state_dir}/retraining", policy
    )
    challengers = register_retrained(retraining, registry, read_input("model_runs"))
    servable = challengers.filter(
        (col("run_name") == LINE) & (col("outcome") == APPROVED)
    )
    runs = servable.to(TABLE_SCHEMAS["model_runs"])

    # Export bundles before promoting, so an alias never points to a version that can't be served.
    bundles.export_bundles(
        _build_deployments(runs, retraining, deployments), bundle_dir
    )
    approvals = read_optional_table(spark, data_dir, "promotion_approvals")
    entries = registry.promote(with_promotion_permission(runs, approvals))
    applicable_approvals = filter_approvals_in_ledger(approvals, registry.ledger.read())
    entries = entries.unionByName(registry.approve(applicable_approvals))

    step_summaries = (
        recorded_actuals.groupBy(SERIES).agg(count("*").alias("recorded_actuals")),
        retraining.report.select(SERIES, "monitoring_decision", "job_status"),
        pivot_challengers(challengers),
        entries.groupBy(SERIES).agg(
            max_by(ledger.DECISION, ledger.ENTRY_NUMBER).alias(ledger.DECISION)
        ),
        registry.aliases.read().select(
            SERIES, ledger.CHAMPION, ledger.PREVIOUS_CHAMPION
        ),
        _rescore_latest_requests(
            scoring_results, resolve_serving_deployments(registry, bundle_dir)
        ),
    )
    summary = deployments.select(SERIES)
    for step_summary in step_summaries:
        summary = summary.join(step_summary, SERIES, "left")
    return summary.fillna(0, ["recorded_actuals", "scored_requests"])


def _build_deployments(
    runs: DataFrame, retraining: RetrainingResult, deployments: DataFrame
) -> DataFrame:
    """Build a deployment row for each linear model, with a new profile of its training data."""
    training_df = retraining.rows.filter(~in_split(TEST)).join(
        runs, SERIES, "left_semi"
    )
    manifests = runs.select(
        SERIES,
        col(ledger.CANDIDATE).alias("model_version"),
        col("feature_names").alias("input_features"),
        "output_name",
        col("test_mae").alias("production_test_mae"),
    ).join(deployments.select(SERIES, "registered_model", "model_alias"), SERIES)
    profiled = bundles.with_rebuilt_profiles(manifests, training_df)
    return profiled.join(fit_linear_models(training_df), SERIES)


def _rescore_latest_requests(
    scoring_results: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Rescore each series' latest scored request with its current champion."""
    latest_requests = (
        scoring_results.filter(is_scored())
        .groupBy(SERIES)
        .agg(
            count("*").alias("scored_requests"),
            max_by(CURRENT_COST, struct("received_at", REQUEST_ID)).alias(CURRENT_COST),
        )
    )
    forecast = predict_linear(col(CURRENT_COST)).alias(PREDICTED)
    return latest_requests.join(deployments, SERIES).select(
        *latest_requests.columns, forecast
    )
