"""Champion/challenger simulation of periodic retraining over each series' history."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    first,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from costloom.forecasting.series import POSITION
from costloom.functions.times import floor_divide
from costloom.models.linear import predict_linear
from costloom.operators.sequential import scan_groups
from costloom.schemas import COST, SERIES, TARGET, TIME

_ZERO_MAE_TOLERANCE = 1e-9
_ROUND_RESULT_SCHEMA = (
    "round_number int, test_start timestamp, champion_round int, "
    "champion_mae double, challenger_mae double, promoted boolean"
)


def replay_promotions(
    df: DataFrame,
    warmup_rows: int = 170,
    step_size: int = 30,
    minimum_improvement: float = 2.0,
) -> DataFrame:
    """Return champion MAE, challenger MAE and the promotion result per series and round.

    After ``warmup_rows`` modelling rows, and then every ``step_size`` rows, a linear challenger is
    fitted on all preceding rows and compared with the champion on the next ``step_size`` rows.
    The initial champion is the persistence baseline.

    All challengers are computed from running sums of per-round moments. Only the current champion
    depends on earlier results, so it is tracked in a single streaming pass.
    """
    return scan_groups(
        _fit_round_challengers(df, warmup_rows, step_size),
        keys=[SERIES],
        order=["number"],
        inputs=["number", "start", "intercept", "slope", "mae", "points.x", "points.y"],
        scan=partial(_simulate_promotions, minimum_improvement=minimum_improvement),
        outputs=_ROUND_RESULT_SCHEMA,
    )


def _fit_round_challengers(
    df: DataFrame, warmup_rows: int, step_size: int
) -> DataFrame:
    """For each complete round, fit on all earlier rows and compute ``mae`` on its ``points``."""
    round_number = greatest(
        floor_divide(col(POSITION) - warmup_rows - 1, step_size) + 1, lit(0)
    )
    point = when(col("number") > 0, struct(POSITION, "x", "y"))
    rounds_df = (
        df.withColumns({"number": round_number, "x": col(COST), "y": col(TARGET)})
        .groupBy(SERIES, "number")
        .agg(
            count("*").alias("size"),
            F.min(TIME).alias("start"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            var_pop("x").alias("variance"),
            covar_pop("x", "y").alias("covariance"),
            sort_array(collect_list(point)).alias("points"),
        )
    )
    series_window = Window.partitionBy(SERIES).orderBy("number")
    prior_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def prior_mean(value: Column) -> Column:
        return F.sum(col("size") * value).over(prior_window) / F.sum("size").over(
            prior_window
        )

    # Centre x on the first round's mean to avoid catastrophic cancellation when merging moments.
    x = col("mean_x") - col("origin")
    y = col("mean_y")
    variance = prior_mean(col("variance") + x * x) - prior_mean(x) * prior_mean(x)
    covariance = prior_mean(col("covariance") + x * y) - prior_mean(x) * prior_mean(y)
    has_variance = F.min("low").over(prior_window) < F.max("high").over(prior_window)
    slope = coalesce(when(has_variance, try_divide(covariance, variance)), lit(0.0))
    abs_errors = transform(
        "points", lambda point: F.abs(point["y"] - predict_linear(point["x"]))
    )
    return (
        rounds_df.withColumn("origin", first("mean_x").over(series_window))
        .withColumns(
            {
                "slope": slope,
                "intercept": prior_mean(y) - slope * prior_mean(col("mean_x")),
            }
        )
        .filter(size("points") == step_size)
        .withColumn(
            "mae",
            aggregate(abs_errors, lit(0.0), lambda acc, error: acc + error) / step_size,
        )
    )


def _simulate_promotions(
    challengers: Iterator[tuple], minimum_improvement: float
) -> Iterator[tuple]:
    champion_round = 0
    champion_coefficients = (1.0, 0.0)
    for (
        round_number,
        test_start,
        intercept,
        slope,
        challenger_mae,
        costs,
        targets,
    ) in challengers:
        champion_mae = float(
            np.abs(targets - np.polyval(champion_coefficients, costs)).mean()
        )
        promoted = (
            champion_mae > _ZERO_MAE_TOLERANCE
            and (champion_mae - challenger_mae) / champion_mae * 100
            >= minimum_improvement
        )
        yield round_number, test_start, champion_round, champion_mae, challenger_mae, promoted
        if promoted:
            champion_round = round_number
            champion_coefficients = (slope, intercept)
