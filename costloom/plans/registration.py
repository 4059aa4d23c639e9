"""Register retrained models, applying sanity, promotion gate and serving compatibility checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit, shiftleft, when, xxhash64

from costloom.forecasting.splits import TEST, in_split
from costloom.models.learners import Forecaster, save_model
from costloom.models.linear import PerSeriesLinearModel, PerSeriesLinearLearner
from costloom.models.saved import load_model
from costloom.models.selection import evaluate_forecasts
from costloom.operators.projection import explode_rows
from costloom.registry.gate import FINISHED, RUN_ID
from costloom.registry.jobs import Registry
from costloom.registry.ledger import CANDIDATE, COMPATIBLE
from costloom.registry.runs import build_compatibility_report
from costloom.retraining.attempts import EVALUATED, RetrainingResult
from costloom.schemas import PREDICTED, SERIES, TABLE_SCHEMAS
from costloom.session import checkpointed
from costloom.sources.store import StoredTable

LINE, TREE = "line", "tree"
APPROVED = "approved"
INCOMPATIBLE = "incompatible"

# Metadata stored with each version, in addition to its series, version number and model path.
_MODEL_METADATA_COLUMNS = (
    RUN_ID,
    "run_name",
    "outcome",
    "feature_names",
    "output_name",
    "missing_features",
    "extra_features",
    "test_metrics",
    "champion_test_metrics",
    "job_id",
    "dataset_fingerprint",
)


def registered_models(spark: SparkSession, registry_dir: str) -> StoredTable:
    """Return the table that stores the metadata and model path of each retrained version."""
    return StoredTable(spark, f"{registry_dir}/registered_models", [SERIES, CANDIDATE])


def load_model_version(
    spark: SparkSession, registry_dir: str, series_id: int, version: int
) -> Forecaster:
    """Load the registered model for the given series and version."""
    matches_version = (col(SERIES) == series_id) & (col(CANDIDATE) == str(version))
    record = (
        registered_models(spark, registry_dir).read().filter(matches_version).first()
    )
    if record is None:
        raise FileNotFoundError(
            f"Series {series_id} has no registered model of version {version}"
        )
    return load_model(spark, record["model_path"])


def register_retrained(
    retraining: RetrainingResult, registry: Registry, tracked_runs: DataFrame
) -> DataFrame:
    """Assess two challengers per evaluated series and register those that beat the champion.

    The challengers are a linear model on the cost index (``line``) and the model selected during
    retraining (``tree``). Each is returned as a run with an ``outcome``: ``failed`` (no model or an
    invalid test forecast), ``rejected`` by the promotion gate, ``incompatible`` with serving, or
    ``approved``. The last two are assigned a version not used in ``tracked_runs``. Run IDs are
    derived from the training data, so registration is idempotent. Champions are left unchanged.
    """
    linear_model = PerSeriesLinearLearner().fit(retraining.rows.filter(~in_split(TEST)))
    evaluated = checkpointed(
        _evaluate_challengers(
            _build_challenger_runs(retraining, linear_model), registry
        )
    )

    eligible = evaluated.filter(col("outcome").isin(APPROVED, INCOMPATIBLE))
    registry.register(
        eligible.to(TABLE_SCHEMAS["model_runs"]).union(
            tracked_runs.dropna(subset=CANDIDATE)
        )
    )
    challengers = checkpointed(registry.with_versions(evaluated))

    models_table = registered_models(tracked_runs.sparkSession, registry.folder)
    new_versions = checkpointed(
        models_table.unseen(challengers.dropna(subset=CANDIDATE))
    )
    is_linear = col("run_name") == LINE
    path = col("model_path")
    if not new_versions.filter(is_linear).isEmpty():
        linear_path = save_model(
            linear_model.for_series(new_versions.filter(is_linear)),
            registry.folder,
            LINE,
        )
        path = when(is_linear, linear_path).otherwise(path)
    models_table.append(
        new_versions.select(
            *models_table.keys, path.alias("model_path"), *_MODEL_METADATA_COLUMNS
        )
    )
    return challengers


def pivot_challengers(challengers: DataFrame) -> DataFrame:
    """Pivot the linear and tree challenger results into one row per series."""
    results = {name: col(name) for name in ("test_mae", "invalid_forecasts", "outcome")}
    results["version"] = col(CANDIDATE).cast("long")
    return (
        challengers.groupBy(SERIES, "test_samples", "champion_test_mae")
        .pivot("run_name", [LINE, TREE])
        .agg(*[first(value).alias(name) for name, value in results.items()])
    )


def _build_challenger_runs(
    retraining: RetrainingResult, linear_model: PerSeriesLinearModel
) -> DataFrame:
    """Build two finished runs per evaluated series, giving the linear model the lower run ID."""
    linear_metrics = evaluate_forecasts(
        linear_model.predict(retraining.rows.filter(in_split(TEST)))
    )
    base_run_id = shiftleft(xxhash64(SERIES, "dataset_fingerprint"), 1)
    linear_run = {
        RUN_ID: base_run_id,
        "run_name": lit(LINE),
        "feature_names": lit(list(PerSeriesLinearLearner.features)),
        "test_metrics": col("metrics"),
        "invalid_forecasts": col("invalid_forecasts"),
    }
    tree_run = {
        RUN_ID: base_run_id + 1,
        "run_name": lit(TREE),
        "feature_names": col("candidate_features"),
        "test_metrics": col("candidate_test_metrics"),
        "invalid_forecasts": col("invalid_test_forecasts"),
    }
    evaluated = retraining.report.filter(col("stage") == EVALUATED)
    return (
        evaluated.join(linear_metrics, SERIES)
        .select(*evaluated.columns, explode_rows(linear_run, tree_run))
        .withColumns(
            {
                "status": lit(FINISHED),
                "started_at": col("started_at_utc"),
                "test_mae": col("test_metrics.mae"),
                "output_name": lit(PREDICTED),
                CANDIDATE: lit(None).cast("string"),
            }
        )
    )


def _evaluate_challengers(challengers: DataFrame, registry: Registry) -> DataFrame:
    outcome = (
        when(~col("invalid_forecasts").eqNullSafe(0), "failed")
        .when(~registry.gate.passes(), "rejected")
        .when(~col(COMPATIBLE), INCOMPATIBLE)
        .otherwise(APPROVED)
    )
    compatibility = build_compatibility_report(challengers, registry.deployments)
    return challengers.join(compatibility, [RUN_ID, SERIES]).withColumn(
        "outcome", outcome
    )
