"""Tests for the promotion gate and the persisted model registry."""

import pytest

from costloom.errors import DataQualityError
from costloom.registry.approvals import with_promotion_permission
from costloom.registry.bundles import export_and_verify, read_latest_bundles
from costloom.registry.gate import PromotionGate, apply_promotion_gate
from costloom.registry.jobs import Registry
from costloom.sources.tables import read_tables
from tests.builders import (
    make_approval,
    make_deployment,
    make_manifest,
    make_profile,
    run,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    time_at,
    collect_by_key,
    collect_records,
    table,
    write_files,
)


@pytest.fixture
def registry(spark, output_dir):
    return Registry(
        table(spark, "deployments", [make_deployment(1), make_deployment(2)]),
        output_dir,
    )


def make_model_runs(spark, *rows):
    return table(spark, "model_runs", rows)


def test_promotion_gate_returns_expected_decisions(spark):
    cases = {
        (10, 8, 100): "promote_candidate",
        (50, 49, 30): "promote_candidate",
        (10, 9.9, 100): "reject_candidate",
        (10, 11, 100): "reject_candidate",
        (10, 7, 29): "insufficient_data",
        **{
            (*maes, 100): "invalid_metrics"
            for maes in [(0, 5), (10, -1), (NAN, 5), (10, INF)]
        },
    }
    rows = [
        run(
            run_id,
            champion_test_mae=champion_mae,
            test_mae=candidate_mae,
            test_samples=sample_count,
        )
        for run_id, (champion_mae, candidate_mae, sample_count) in enumerate(cases)
    ]
    decisions = collect_records(
        apply_promotion_gate(make_model_runs(spark, *rows)), "run_id"
    )
    assert [row["decision"] for row in decisions] == list(cases.values())


def test_promotion_gate_requires_strict_improvement_at_zero_threshold(spark):
    tied_run_df = make_model_runs(spark, run(1, test_mae=10.0))
    assert (
        not apply_promotion_gate(tied_run_df, PromotionGate(minimum_improvement=0))
        .first()
        .promote_candidate
    )
    with pytest.raises(ValueError):
        PromotionGate(minimum_improvement=-1)


def test_register_preserves_existing_versions_and_champions(spark, registry):
    initial_runs = [run(5), run(6, test_mae=20.0), run(7, candidate_version=" 3 ")]
    registry.register(make_model_runs(spark, *initial_runs))
    registered_df = registry.register(
        make_model_runs(spark, run(1), *initial_runs, run(8, series_id=9))
    )
    assert collect_by_key(registered_df, "run_id", "new_version", "is_challenger") == {
        5: (4, False),
        1: (5, True),
        8: (1, True),
    }
    aliases = collect_by_key(
        registry.aliases.read(), "series_id", "champion_version", "challenger_version"
    )
    assert aliases == {1: ("1", "5"), 2: ("1", None), 9: (None, "1")}


def test_sets_champion_for_series_deployed_after_registration(
    spark, registry, output_dir
):
    registry.register(make_model_runs(spark, run(1, series_id=9)))
    reopened = Registry(
        table(spark, "deployments", [make_deployment(9, model_version="7")]), output_dir
    )
    aliases = collect_by_key(
        reopened.aliases.read(), "series_id", "champion_version", "challenger_version"
    )
    assert aliases == {1: ("1", None), 2: ("1", None), 9: ("7", "1")}


def test_overlapping_incremental_batches_match_single_batch(
    spark, awkward_dir, tmp_path
):
    runs_df, deployments_df = read_tables(
        spark, awkward_dir, "model_runs", "deployments"
    )
    single_batch, incremental = (
        Registry(deployments_df, str(tmp_path / name)) for name in "ab"
    )
    single_batch.promote(runs_df)
    run_batches = [
        runs_df.filter(runs_df.started_at <= time_at(end_hour))
        for end_hour in (6, 13, 99)
    ]
    entry_batches = [incremental.promote(batch_df) for batch_df in run_batches]
    incremental.apply(entry_batches[1])
    assert incremental.promote(runs_df).isEmpty()
    assert_same_rows(incremental.ledger.read(), single_batch.ledger.read())
    assert_same_rows(incremental.aliases.read(), single_batch.aliases.read())


def test_unapplied_decisions_are_replayed_to_aliases_after_interruption(
    spark, registry
):
    registry.decide(make_model_runs(spark, run(1, candidate_version="2")))
    assert collect_by_key(registry.aliases.read(), "series_id", "champion_version") == {
        1: "1",
        2: "1",
    }

    later_runs = run(2, candidate_version="2"), run(
        3, candidate_version="3", allow_promotion=None
    )
    entries_df = registry.promote(make_model_runs(spark, *later_runs))
    decisions = collect_by_key(entries_df, "run_id", "registry_decision")
    assert decisions == {2: "already_champion", 3: "promotion_pending"}
    columns = (
        "champion_version",
        "previous_champion_version",
        "challenger_role",
        "promotions",
    )
    aliases = collect_by_key(registry.aliases.read(), "series_id", *columns)
    assert aliases == {1: ("2", "1", "approved_challenger", 1), 2: ("1", None, None, 0)}


def make_approvals(spark, *rows):
    return table(spark, "promotion_approvals", rows)


def test_promotion_uses_version_assigned_at_registration(spark, registry):
    unversioned_df = make_model_runs(spark, run(1))
    registry.register(unversioned_df)
    entries_df = registry.promote(registry.with_versions(unversioned_df))
    assert collect_by_key(entries_df, "candidate_version", "registry_decision") == {
        "2": "candidate_promoted"
    }


def test_late_approvals_promote_only_compatible_candidates_that_passed_gate(
    spark, registry
):
    run_overrides = [{}, {}, {"test_mae": 30.0}, {"output_name": "other"}]
    pending_runs = [
        run(n, candidate_version=str(n), allow_promotion=False, **overrides)
        for n, overrides in enumerate(run_overrides, 2)
    ]
    registry.promote(make_model_runs(spark, *pending_runs))
    cases = [
        (make_approval(1, "3", allow=None), "promotion_pending", "1"),
        (make_approval(2, " 3 "), "candidate_promoted", "3"),
        (make_approval(3, "3"), "already_champion", "3"),
        (make_approval(4, "2"), "candidate_promoted", "2"),
        (make_approval(5, "4"), "candidate_rejected", "2"),
        (make_approval(6, "5"), "incompatible", "2"),
        (make_approval(7, None), "unknown_version", "2"),
    ]
    approvals = [row for row, _, _ in cases] + [
        make_approval(8, "*"),
        make_approval(9, "2", series_id=77),
    ]
    batches = [
        registry.approve(make_approvals(spark, *rows))
        for rows in (approvals[:2] * 2, approvals, approvals)
    ]
    assert [batch.count() for batch in batches] == [2, 5, 0]

    approval_entries_df = registry.ledger.read().dropna(subset="approval_id")
    decisions = collect_by_key(
        approval_entries_df, "approval_id", "registry_decision", "champion_version"
    )
    assert decisions == {row["approval_id"]: tuple(outcome) for row, *outcome in cases}
    columns = (
        "champion_version",
        "previous_champion_version",
        "challenger_version",
        "promotions",
    )
    aliases = collect_by_key(registry.aliases.read(), "series_id", *columns)
    assert aliases == {1: ("2", "3", "2", 2), 2: ("1", None, None, 0)}


def test_wildcard_approval_can_be_revoked_or_overridden_per_version(spark):
    revoked = [
        make_approval(3, "*", series_id=2),
        make_approval(4, "*", False, series_id=2),
    ]
    approvals_df = make_approvals(
        spark, make_approval(1, "*"), make_approval(2, "7", False), *revoked
    )
    versions = [(1, "6"), (1, "7"), (2, "6"), (3, "6")]
    rows = [
        run(n, series_id=series_id, candidate_version=v)
        for n, (series_id, v) in enumerate(versions)
    ]
    permitted_df = with_promotion_permission(
        make_model_runs(spark, *rows), approvals_df
    ).filter("allow_promotion")
    assert [row.run_id for row in permitted_df.collect()] == [0]


def test_bundle_export_is_idempotent_and_ignores_partial_writes(spark, tmp_path):
    def export(slope):
        edge_case = make_deployment(
            2, model_version="../Ü 1", input_features=["b", None, "a", "b"], slope=INF
        )
        unversioned = make_deployment(3, model_version="")
        deployments_df = table(
            spark,
            "deployments",
            [make_deployment(1, slope=slope), edge_case, unversioned],
        )
        columns = "export_status", "model_version", "input_features", "test_prediction"
        return collect_by_key(
            export_and_verify(deployments_df, str(tmp_path)), "series_id", *columns
        )

    write_files(tmp_path, {f"series_id={n}/version=1/model.json": "{" for n in (1, 9)})
    for slope, status in ((2.0, "written"), (3.0, "exists")):
        assert export(slope) == {
            1: (status, "1", ["estimated_cost_index"], 48.795996),
            2: (status, "../Ü 1", ["b", "a"], None),
            3: (None, None, None, None),
        }


def test_reads_latest_bundle_per_series(spark, tmp_path):
    two_input_manifest = make_manifest(
        model_version="10", input_schema={"z": "x", "a": "x"}, slope=0.5
    )
    files = {
        "champion/deployment_manifest.json": make_manifest(model_version=1),
        "champion/reference_profile.json": make_profile(),
        "champion/input_example.json": "{}",
        "series_id=7/version 9/deployment_manifest.json": make_manifest(
            model_version="9"
        ),
        "series_id=7/version 9/reference_profile.json": make_profile(),
        "series_id=7/version 10/deployment_manifest.json": two_input_manifest,
    }
    latest_fields = dict(
        model_version="10", input_features=["z", "a"], slope=0.5, reference_profile=None
    )
    expected_df = table(
        spark, "deployments", [make_deployment(0), make_deployment(7, **latest_fields)]
    )
    assert_same_rows(
        read_latest_bundles(spark, write_files(tmp_path, files)), expected_df
    )

    write_files(tmp_path, {"cut/deployment_manifest.json": make_manifest()[:40]})
    with pytest.raises(DataQualityError, match="cut/ has no complete"):
        read_latest_bundles(spark, str(tmp_path))
