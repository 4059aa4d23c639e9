"""Predefined run reports and registry updates over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.forecasting.splits import TRAIN, in_split, assign_splits
from costloom.registry import bundles, gate, ledger, runs
from costloom.registry.jobs import Registry
from costloom.schemas import SERIES
from costloom.session import make_scratch_path
from costloom.sources.tables import read_table, read_tables


def _read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _create_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(
        read_table(spark, data_dir, "deployments"), make_scratch_path(spark, "registry")
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' finished runs by ascending test MAE."""
    return runs.build_leaderboard(_read_model_runs(spark, data_dir))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each finished run beats the champion by at least 2% on 30 or more test rows."""
    return gate.apply_promotion_gate(_read_model_runs(spark, data_dir))


def serving_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each finished run's inputs and output match the serving contract."""
    return runs.build_compatibility_report(
        *read_tables(spark, data_dir, "model_runs", "deployments")
    )


def deployable_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployed series' best run that passes the gate and meets the serving contract."""
    return runs.select_best_deployable_runs(
        *read_tables(spark, data_dir, "model_runs", "deployments")
    )


def register_challengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the approved runs and return their assigned versions."""
    return _create_registry(spark, data_dir).register(_read_model_runs(spark, data_dir))


def registry_promotion_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded decision and resulting champion for each versioned run."""
    entries = _create_registry(spark, data_dir).decide(
        _read_model_runs(spark, data_dir)
    )
    return entries.select(
        gate.RUN_ID, SERIES, ledger.CANDIDATE, *ledger.OUTCOME_COLUMNS
    )


def registry_alias_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all decisions and return each series' champion, previous champion and challenger."""
    registry = _create_registry(spark, data_dir)
    registry.promote(_read_model_runs(spark, data_dir))
    return registry.aliases.read().drop(ledger.ENTRY_NUMBER)


def approve_pending_challengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the manual approvals and return each one's effect on its series' champion."""
    registry = _create_registry(spark, data_dir)
    registry.decide(_read_model_runs(spark, data_dir))
    entries = registry.approve(read_table(spark, data_dir, "promotion_approvals"))
    id_columns = (ledger.APPROVAL_ID, SERIES, ledger.CANDIDATE, gate.RUN_ID)
    return entries.select(*id_columns, *ledger.OUTCOME_COLUMNS)


def deployment_bundle_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each champion with a rebuilt profile and return it as reloaded from its bundle."""
    deployments, hourly = read_tables(spark, data_dir, "deployments", "hourly_metrics")
    champions = bundles.with_rebuilt_profiles(
        deployments, assign_splits(hourly).filter(in_split(TRAIN))
    )
    folder = make_scratch_path(spark, "bundles")
    return bundles.export_and_verify(champions, folder).drop("export_status")
