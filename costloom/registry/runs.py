"""Rank training runs and check their compatibility with the serving contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from costloom.functions.numeric import is_quantity, percentage, positive_or_null
from costloom.operators.ordering import RANK, rank_within_groups
from costloom.registry.gate import (
    DEFAULT_GATE,
    RUN_ID,
    PromotionGate,
    filter_finished_runs,
    mae_improvement_percent,
)
from costloom.schemas import SERIES

BASELINE_RUN = "naive_baseline"


def build_leaderboard(runs: DataFrame) -> DataFrame:
    """Rank each series' finished runs by test MAE and report the increase over validation MAE."""
    mae_increase = col("test_mae") - positive_or_null("validation_mae")
    run_metrics = (
        filter_finished_runs(runs)
        .filter(is_quantity("test_mae"))
        .select(
            RUN_ID,
            SERIES,
            "run_name",
            "test_mae",
            mae_improvement_percent().alias("improvement_percent"),
            mae_increase.alias("mae_increase"),
            percentage(mae_increase, "validation_mae").alias("mae_increase_percent"),
            (~col("run_name").eqNullSafe(BASELINE_RUN)).cast("int").alias("learned"),
        )
    )
    return rank_within_groups(
        run_metrics, [SERIES], ["test_mae", RUN_ID], accumulate=["learned"]
    ).select(
        RUN_ID,
        SERIES,
        "run_name",
        "test_mae",
        col(RANK).cast("int").alias("mae_rank"),
        "improvement_percent",
        "mae_increase",
        "mae_increase_percent",
        (col(RANK) == 1).alias("is_best_overall"),
        ((col("learned") == 1) & (col("running_learned") == 1)).alias(
            "is_best_learned"
        ),
    )


def with_served_interface(runs: DataFrame, deployments: DataFrame) -> DataFrame:
    """Keep the runs of deployed series and add ``served_features`` and ``served_output``."""
    served_interfaces = deployments.select(
        SERIES,
        col("input_features").alias("served_features"),
        col("output_name").alias("served_output"),
    )
    return runs.join(served_interfaces, SERIES)


def _has_valid_features() -> Column:
    names = col("feature_names")
    valid_names = array_except(names, array(lit(""), lit(None)))
    return names.isNotNull() & (size(names) > 0) & (size(valid_names) == size(names))


def _has_served_features() -> Column:
    return col("feature_names").eqNullSafe(col("served_features"))


def _has_served_output() -> Column:
    return col("output_name").eqNullSafe(col("served_output"))


def is_compatible() -> Column:
    """Return whether a run from :func:`with_served_interface` matches the serving contract."""
    return _has_valid_features() & _has_served_features() & _has_served_output()


def build_compatibility_report(runs: DataFrame, deployments: DataFrame) -> DataFrame:
    """Compare each finished run's inputs and output with its series' serving contract."""
    served_features = array_compact("served_features")
    checks = {
        "missing_features": sort_array(array_except(served_features, "feature_names")),
        "extra_features": sort_array(array_except("feature_names", served_features)),
        "feature_order_matches": _has_served_features(),
        "output_matches": _has_served_output(),
    }
    return with_served_interface(filter_finished_runs(runs), deployments).select(
        RUN_ID,
        SERIES,
        _has_valid_features().alias("features_valid"),
        *[
            when(_has_valid_features(), value).alias(name)
            for name, value in checks.items()
        ],
        is_compatible().alias("contract_compatible"),
    )


def select_best_deployable_runs(
    runs: DataFrame, deployments: DataFrame, gate: PromotionGate = DEFAULT_GATE
) -> DataFrame:
    """Count the compatible runs that pass the gate for each deployment and select the best one."""
    is_deployable = gate.passes() & is_compatible()
    run_summary = struct(
        "test_mae", RUN_ID, mae_improvement_percent().alias("improvement_percent")
    )
    count_conditions = {
        "finished_runs": lit(True),
        "better_runs": gate.passes(),
        "deployable_runs": is_deployable,
    }
    series_summary = (
        with_served_interface(filter_finished_runs(runs), deployments)
        .groupBy(SERIES)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.min(when(is_deployable, run_summary)).alias("best"),
        )
    )
    best_run_columns = [
        col("best")[name].alias(f"best_{name}")
        for name in (RUN_ID, "test_mae", "improvement_percent")
    ]
    return (
        deployments.select(SERIES)
        .join(series_summary, SERIES, "left")
        .fillna(0, list(count_conditions))
        .select(SERIES, *count_conditions, *best_run_columns)
    )
