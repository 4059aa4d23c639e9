"""Training experiment: train models on hourly series, track the runs and rank the results."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    current_timestamp,
    from_json,
    lit,
    map_entries,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from costloom.forecasting.features import FEATURES
from costloom.forecasting.jobs import validate_series
from costloom.forecasting.splits import TEST, TRAIN, VALIDATION, in_split, assign_splits
from costloom.functions.accuracy import improvement_percent, mae, r_squared, rmse
from costloom.models.boosting import (
    FULL_TREES,
    SUBSAMPLED_TREES,
    BoostedTrees,
    FittedTrees,
)
from costloom.models.learners import concurrently
from costloom.models.saved import load_or_fit_model, fit_uncached_models
from costloom.operators.ordering import top_n_per_group
from costloom.operators.profiling import unordered_fingerprint
from costloom.schemas import COST, PREDICTED, SERIES, TARGET, TIME
from costloom.session import checkpointed
from costloom.sources.store import StoredTable


@dataclass(frozen=True)
class RunConfig:
    """A learner and its training splits. A config with no learner is the persistence baseline."""

    learner: BoostedTrees | None = None
    learns_from: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The model's name in the decision table."""
        return self.learner.name if self.learner else "persistence"

    def parameters(self) -> str:
        """Serialise all settings to JSON."""
        return json.dumps(asdict(self), sort_keys=True)

    def run_key(self, dataset_fingerprint: str) -> str:
        """Return a deterministic run key derived from the settings and the dataset fingerprint."""
        return hashlib.sha256(
            f"{dataset_fingerprint}:{self.parameters()}".encode()
        ).hexdigest()


PERSISTENCE_BASELINE = RunConfig()
DEFAULT_RUN_CONFIGS = (
    RunConfig(SUBSAMPLED_TREES, (TRAIN,)),
    RunConfig(FULL_TREES, (TRAIN,)),
    RunConfig(replace(SUBSAMPLED_TREES, name="retrained_trees"), (TRAIN, VALIDATION)),
)


def run_experiment(
    hourly: DataFrame,
    output_dir: str,
    configs: Sequence[RunConfig] = DEFAULT_RUN_CONFIGS,
) -> DataFrame:
    """Train and evaluate each config on all valid series, and rank them against the baseline."""
    return build_decision_table(
        execute_tracked_runs(hourly, output_dir, configs), len(configs) + 1
    )


def execute_tracked_runs(
    hourly: DataFrame,
    output_dir: str,
    configs: Sequence[RunConfig] = DEFAULT_RUN_CONFIGS,
) -> DataFrame:
    """Run the persistence baseline and each config on all valid series, and return the runs.

    Each run's parameters, metrics, model path and feature importances are appended to the ``runs``
    table as soon as it finishes. Runs already in the table are skipped. On large datasets, the
    models are trained in shared Spark jobs and therefore finish together.
    """
    spark = hourly.sparkSession
    dataset = checkpointed(
        assign_splits(hourly, spans=validate_series(hourly, output_dir))
    )
    fingerprint = dataset.agg(
        unordered_fingerprint([SERIES, TIME, *FEATURES, TARGET])
    ).first()[0]

    runs_table = StoredTable(spark, f"{output_dir}/runs", keys=["run_key"])
    pending_runs = {
        config.run_key(fingerprint): config
        for config in (PERSISTENCE_BASELINE, *configs)
    }
    is_requested = col("run_key").isin(*pending_runs)
    if runs_table.exists():
        for completed_run in (
            runs_table.read().filter(is_requested).select("run_key").collect()
        ):
            del pending_runs[completed_run.run_key]

    get_training_df = cache(lambda *splits: dataset.filter(in_split(*splits)))
    fit_inputs = {
        key: (config.learner, get_training_df(*config.learns_from))
        for key, config in pending_runs.items()
        if config.learner
    }
    fitted_models = dict(
        zip(fit_inputs, fit_uncached_models(list(fit_inputs.values()), output_dir))
    )
    write_lock = Lock()

    def run_and_record(key: str) -> None:
        run = _execute_run(
            pending_runs[key], dataset, fingerprint, output_dir, fitted_models.get(key)
        )
        with write_lock:
            runs_table.append(run)

    concurrently(spark, run_and_record, pending_runs)
    return runs_table.read().filter(is_requested)


def _execute_run(
    config: RunConfig,
    dataset: DataFrame,
    fingerprint: str,
    output_dir: str,
    fitted_model: FittedTrees | None,
) -> DataFrame:
    """Fit, save and evaluate the model for one config, and return its row for the runs table."""
    is_training = in_split(*config.learns_from)
    training_df = dataset.filter(is_training)
    holdout_df = dataset.filter(~is_training & ~in_split(TRAIN))
    training_samples = training_df.count()
    model_path, importances = None, {}
    if training_samples:
        model, model_path = load_or_fit_model(
            config.learner, training_df, output_dir, fitted_model
        )
        importances = model.importances()
        forecasts = model.predict(holdout_df)
    else:
        forecasts = holdout_df.withColumn(PREDICTED, col(COST))

    error = col(TARGET) - col(PREDICTED)
    test_error = when(in_split(TEST), error)
    test_target = when(in_split(TEST), col(TARGET))
    return forecasts.agg(
        lit(config.run_key(fingerprint)).alias("run_key"),
        lit(config.name).alias("model_name"),
        lit(config.parameters()).alias("parameters"),
        lit(fingerprint).alias("dataset_fingerprint"),
        lit(model_path).cast("string").alias("model_path"),
        from_json(lit(json.dumps(importances)), "map<string, double>").alias(
            "importances"
        ),
        current_timestamp().alias("finished_at"),
        lit(training_samples).cast("long").alias("training_samples"),
        count_if(in_split(TEST)).alias("test_samples"),
        mae(when(in_split(VALIDATION), error)).alias("validation_mae"),
        mae(test_error).alias("test_mae"),
        rmse(test_error).alias("test_rmse"),
        r_squared(test_error, test_target).alias("test_r2"),
    )


def build_decision_table(runs: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` runs by test MAE, accepting only models that beat the baseline."""
    is_baseline = col("model_name") == PERSISTENCE_BASELINE.name
    baseline_mae = runs.filter(is_baseline).select("test_mae").scalar()
    decision = (
        when(is_baseline, "production")
        .when(col("test_mae") < baseline_mae, "accepted")
        .otherwise("rejected")
    )
    order_by = [asc_nulls_last("test_mae"), "model_name"]
    return top_n_per_group(runs, [], order_by, top_n, "mae_rank").select(
        "model_name",
        "training_samples",
        "test_samples",
        "validation_mae",
        "test_mae",
        "test_rmse",
        "test_r2",
        improvement_percent(baseline_mae, "test_mae").alias("improvement_percent"),
        "mae_rank",
        decision.alias("decision"),
    )


def get_top_feature_importances(runs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each run's top features by share of split gain, breaking ties by feature position.

    A run without a fitted model produces a single row with rank 0 and the reason.
    """
    entries = transform(
        map_entries("importances"),
        lambda entry, position: struct(-entry["value"], position, entry.alias("entry")),
    )
    top_features = posexplode_outer(F.slice(sort_array(entries), 1, top_n)).alias(
        "place", "leader"
    )
    has_model = col("model_path").isNotNull()
    reason = when(
        col("model_name") == PERSISTENCE_BASELINE.name, "persistence_baseline"
    )
    return runs.select("*", top_features).select(
        "model_name",
        coalesce(col("place") + 1, lit(0)).alias("importance_rank"),
        has_model.alias("supported"),
        reason.when(~has_model, "no_data").alias("reason"),
        "training_samples",
        col("leader.entry.key").alias("feature"),
        col("leader.entry.value").alias("importance"),
    )
