"""Tests for trained models, using reference solutions, round trips and holdout data."""

import math
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit

from costloom.forecasting.features import FEATURES
from costloom.forecasting.splits import TEST, TRAIN, assign_splits
from costloom.models import jobs, linear
from costloom.models.selection import DEFAULT_CANDIDATES, select_challengers
from costloom.schemas import PREDICTED, TARGET
from costloom.serving.next_hour import forecast_with_model
from costloom.session import checkpointed
from costloom.sources.tables import read_table
from costloom.sql_statements import load_statements
from tests.builders import make_daily_cycle, make_hourly_series
from tests.support import collect_by_key, collect_records, run_sql, table

FAST_CANDIDATES = [replace(learner, rounds=10) for learner in DEFAULT_CANDIDATES]


@dataclass(frozen=True)
class MeanTargetLearner:
    """Stub that predicts the mean target plus an offset. Acts as both learner and fitted model."""

    name: str
    offset: float = 0.0
    features = ()

    def fit(self, df):
        return replace(self, offset=self.offset + df.agg(avg(TARGET)).first()[0])

    def predict(self, df):
        return df.withColumn(PREDICTED, lit(self.offset))


@pytest.fixture(scope="module")
def hourly(spark):
    return table(
        spark, "hourly_metrics", make_daily_cycle(200, 1) + make_daily_cycle(120, 2)
    )


@pytest.fixture(scope="module")
def rows(hourly):
    return checkpointed(assign_splits(hourly))


def test_pooled_forecast_matches_least_squares_solution(spark, sample_dir):
    splits_df = checkpointed(
        assign_splits(read_table(spark, sample_dir, "hourly_metrics"))
    )
    pdf = splits_df.toPandas().sort_values(["series_id", "time_bucket"]).assign(one=1.0)
    is_train = pdf["split_name"] == TRAIN
    inputs = pdf[["one", *FEATURES]].to_numpy(float)
    weights = np.linalg.lstsq(inputs[is_train], pdf[TARGET][is_train], rcond=None)[0]
    actual = collect_records(
        linear.forecast_with_pooled_model(splits_df), "series_id", "time_bucket"
    )
    assert [row[PREDICTED] for row in actual] == pytest.approx(
        inputs[~is_train] @ weights, abs=1e-7
    )


def test_pooled_forecast_handles_collinear_features(spark):
    splits_df = assign_splits(
        table(spark, "hourly_metrics", make_hourly_series(range(0, 800, 2)))
    )
    for row in collect_records(linear.forecast_with_pooled_model(splits_df)):
        assert row[PREDICTED] == pytest.approx(row[TARGET], abs=1e-4)


def test_selects_challengers_for_constant_short_and_long_series(
    spark, awkward_dir, output_dir
):
    hourly_df = read_table(spark, awkward_dir, "hourly_metrics")
    challengers = collect_records(
        jobs.choose_challengers(hourly_df, output_dir, FAST_CANDIDATES)
    )
    baselines = run_sql(
        load_statements()["persistence_baseline_metrics"], awkward_dir
    ).to_pylist()
    expected = {
        row["series_id"]: row["mae"] for row in baselines if row["split_name"] == TEST
    }
    assert {
        x["series_id"]: x["persistence_test_mae"] for x in challengers
    } == pytest.approx(expected)
    assert all(math.isfinite(row["candidate_test_mae"]) for row in challengers)


def test_boosted_challengers_beat_persistence_on_daily_cycle(rows):
    for challenger in collect_records(
        select_challengers(rows, FAST_CANDIDATES).challengers
    ):
        assert challenger["selected_candidate"] in ("subsampled_trees", "full_trees")
        assert challenger["candidate_test_mae"] < challenger["persistence_test_mae"]
        assert challenger["invalid_test_forecasts"] == 0


def test_selection_uses_validation_split_and_refit_excludes_test_split(spark):
    costs = [10] * 72 + [20] * 15 + [90] * 15
    splits_df = checkpointed(
        assign_splits(table(spark, "hourly_metrics", make_hourly_series(costs)))
    )
    candidates = [
        MeanTargetLearner("best_on_test", 70),
        MeanTargetLearner("tied_b"),
        MeanTargetLearner("tied_a"),
    ]
    (challenger,) = collect_records(
        select_challengers(splits_df, candidates).challengers
    )
    assert (challenger["selected_candidate"], challenger["validation_mae"]) == (
        "tied_a",
        10,
    )
    assert (challenger["retraining_samples"], challenger["test_samples"]) == (85, 15)
    assert challenger["candidate_test_mae"] == pytest.approx(
        90 - (70 * 10 + 15 * 20) / 85
    )


def test_only_selected_candidates_are_refitted(rows):
    fit_calls = []

    class SpyLearner(MeanTargetLearner):
        def fit(self, df):
            fit_calls.append(self.name)
            return super().fit(df)

    selection = select_challengers(rows, [SpyLearner("close"), SpyLearner("far", 500)])
    assert sorted(fit_calls) == ["close", "close", "far"] and list(
        selection.models
    ) == ["close"]


def test_selection_propagates_cluster_failures(rows):
    class FailingLearner(MeanTargetLearner):
        def fit(self, df):
            raise ConnectionError("the executors are gone")

    with pytest.raises(ConnectionError):
        select_challengers(
            rows, [MeanTargetLearner("sound"), FailingLearner("unlucky")]
        )
