"""Tests for refits that run concurrently with model selection trials."""

from dataclasses import dataclass, replace
from functools import partial
from threading import Barrier

import pytest

from costloom.forecasting.splits import VALIDATION, in_split, assign_splits
from costloom.models import selection
from costloom.models.linear import PerSeriesLinearLearner
from costloom.models.selection import DEFAULT_CANDIDATES, select_challengers
from costloom.retraining.attempts import READY, RetrainingPolicy
from costloom.retraining.jobs import run_retraining
from costloom.session import checkpointed
from costloom.sources.tables import read_table, read_tables
from tests import builders
from tests.support import add_parquet_file, assert_same_rows, collect_by_key, table

MANY_SERIES = range(1, 11)


@dataclass(frozen=True)
class SpyLinearLearner:
    """Linear learner that passes its training data to the ``watch`` callback before fitting."""

    name: str
    watch: object
    features = PerSeriesLinearLearner.features

    def fit(self, train_df):
        self.watch(train_df)
        return PerSeriesLinearLearner().fit(train_df)


@pytest.fixture
def meeting_learners():
    """Return two learners whose fits block until both trials and both refits have started."""
    barrier = Barrier(4, timeout=60)
    return [
        SpyLinearLearner(name, lambda _: barrier.wait()) for name in ("first", "second")
    ]


@pytest.fixture(scope="module")
def rows(spark):
    hourly_rows = [
        row
        for series_id in MANY_SERIES
        for row in builders.make_daily_cycle(60 + series_id, series_id)
    ]
    return checkpointed(assign_splits(table(spark, "hourly_metrics", hourly_rows)))


@pytest.fixture
def data_dir(tmp_path):
    """Write degraded persistence-model deployments and alternating costs a linear model can fit."""
    for series_id in MANY_SERIES:
        prediction_numbers = range(100 * series_id, 100 * series_id + 30)
        log_rows = [
            builders.make_document(number, 15, 25, series_id=series_id)
            for number in prediction_numbers
        ]
        add_parquet_file(tmp_path, "prediction_log", log_rows)
        add_parquet_file(tmp_path, "deployments", [builders.make_deployment(series_id)])
        add_parquet_file(
            tmp_path,
            "hourly_metrics",
            builders.make_hourly_series([10, 12] * 101, series_id),
        )
    return str(tmp_path)


def test_refits_run_concurrently_with_trials_and_only_winners_are_kept(
    rows, meeting_learners
):
    assert list(select_challengers(rows, meeting_learners).models) == ["first"]


def test_early_and_deferred_refits_produce_same_challengers(rows, monkeypatch):
    learners = [replace(learner, rounds=3) for learner in DEFAULT_CANDIDATES]
    early_result = select_challengers(rows, learners)
    monkeypatch.setattr(selection, "_CACHED_ROWS_PER_CORE", 0)
    assert_same_rows(
        early_result.challengers, select_challengers(rows, learners).challengers
    )


def test_only_winners_are_refit_when_memory_is_limited(rows, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(selection, "_CACHED_ROWS_PER_CORE", 100)
    select_challengers(
        rows, [SpyLinearLearner(name, fit_calls.append) for name in ("first", "second")]
    )
    assert len(fit_calls) == 3


def test_winner_refit_error_is_propagated(rows):
    def raise_on_validation_rows(train_df):
        if not train_df.filter(in_split(VALIDATION)).isEmpty():
            raise ValueError("no refit")

    learners = [
        SpyLinearLearner(name, raise_on_validation_rows) for name in ("first", "second")
    ]
    with pytest.raises(ValueError, match="no refit"):
        select_challengers(rows, learners)


def test_retraining_job_runs_refits_concurrently_with_trials(
    spark, data_dir, output_dir, meeting_learners
):
    inputs = read_tables(spark, data_dir, "prediction_log", "deployments")
    read_hourly = partial(read_table, spark, data_dir, "hourly_metrics")
    policy = RetrainingPolicy(learners=meeting_learners)
    attempts = run_retraining(*inputs, read_hourly, output_dir, policy)
    assert collect_by_key(attempts.report, "series_id", "job_status") == dict.fromkeys(
        MANY_SERIES, READY
    )
    assert list(attempts.models) == ["first"]
