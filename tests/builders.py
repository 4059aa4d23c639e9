"""Builders for valid input table rows that tests can override. All values are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence

from costloom.forecasting.features import FEATURES
from costloom.schemas import COST, HOURLY_METRICS, PREDICTED, SAMPLE_METRICS
from costloom.telemetry.archive import HEADER_NAMES, SEPARATOR
from tests.support import time_at


def make_charge(**overrides) -> dict:
    return {
        "account_id": 1,
        "charge_period_start": "2026-01-01T00:00:00Z",
        "charge_period_end": "2026-01-02T00:00:00Z",
        "billed_cost": "1",
        "service_name": "Compute",
        "resource_id": "vm-1",
        "resource_type": "vm",
        "charge_category": "Usage",
        **overrides,
    }


def make_cost_line(**overrides) -> dict:
    return {
        "account_id": 1,
        "time_bucket": "2026-01-01T00:00:00Z",
        "provider": "Nimbus",
        "service": "Compute",
        "cost_usd": "1",
        **overrides,
    }


def sample(minutes: float, delay_minutes: float = 0, **overrides) -> dict:
    return {
        "fleet_id": 1,
        "vm_id": 1,
        "sampled_at": time_at(minutes=minutes),
        "received_at": time_at(minutes=minutes + delay_minutes),
        **dict.fromkeys(SAMPLE_METRICS, 1.0),
        **overrides,
    }


def make_vm_file(
    rows: Iterable[Sequence], header: Iterable[str] = HEADER_NAMES.values()
) -> str:
    return "".join(
        SEPARATOR.join(map(str, fields)) + "\n" for fields in (header, *rows)
    )


def make_hourly_series(
    costs: Iterable[float], series_id: int = 1, start: float = 0
) -> list[dict]:
    """Build a valid hourly series with the given costs.

    Usage metrics are random noise, independent of the cost. They are seeded by series and hour,
    so a given hour has the same usage regardless of the time range a test builds.
    """

    def make_row(number: float, cost: float) -> dict:
        rng = random.Random(f"{series_id} at {number}")
        usage = {name: round(rng.triangular(15, 25), 2) for name in HOURLY_METRICS}
        return {
            "series_id": series_id,
            "time_bucket": time_at(number),
            **usage,
            COST: float(cost),
        }

    return [make_row(start + offset, cost) for offset, cost in enumerate(costs)]


def make_daily_cycle(length: int, series_id: int = 1, start: float = 0) -> list[dict]:
    """Build a valid hourly series whose cost has daily seasonality plus noise."""
    rng = random.Random(series_id)
    costs = [
        round(50 + 25 * math.sin(math.tau * n / 24) + rng.gauss(), 2)
        for n in range(length)
    ]
    return make_hourly_series(costs, series_id, start)


def make_profile(
    edges: object = (10, 20), shares: object = (0.25, 0.5, 0.25), **overrides
) -> str:
    feature_profile = {
        "training_sample_count": 100,
        "internal_bin_edges": edges,
        "expected_bin_proportions": shares,
    }
    profile = {
        "schema_version": "1.0",
        "registered_model": "cost",
        "model_version": "1",
        "minimum_production_samples": 30,
        "psi_thresholds": {"moderate": 0.1, "significant": 0.25},
        "features": {COST: feature_profile},
    }
    return json.dumps({**profile, **overrides}, indent=2)


def make_telemetry_model(**overrides) -> dict:
    """Build a 22-feature model whose forecast equals the current cost."""
    return {
        "model_version": "9",
        "feature_names": list(FEATURES),
        "coefficients": [float(name == COST) for name in FEATURES],
        "intercept": 0.0,
        **overrides,
    }


def make_deployment(series_id: int = 1, **overrides) -> dict:
    """Build a deployment of the persistence (naive forecast) model."""
    return {
        "series_id": series_id,
        "registered_model": "cost",
        "model_alias": "champion",
        "model_version": "1",
        "input_features": [COST],
        "output_name": PREDICTED,
        "intercept": 0.0,
        "slope": 1.0,
        "production_test_mae": 1.0,
        "reference_profile": make_profile(),
        **overrides,
    }


def make_manifest(**overrides) -> str:
    manifest = {
        "registered_model": "cost",
        "alias": "champion",
        "model_version": "1",
        "input_schema": {COST: "float64"},
        "output": PREDICTED,
        "production_test_mae": 1.0,
    }
    return json.dumps({**manifest, **overrides}, indent=2)


def prediction_id(number: int) -> str:
    return f"00000000-0000-4000-a000-{number:012x}"


def make_document(
    number: int, cost: float | None = 15.0, actual: float | None = None, **overrides
) -> dict:
    """Build a persistence forecast at minute ``number``, marked completed if ``actual`` is set."""
    received_at = None if actual is None else time_at(1, minutes=number)
    return {
        "prediction_id": prediction_id(number),
        "series_id": 1,
        "prediction_timestamp_utc": time_at(minutes=number),
        "input_features": {COST: cost},
        "data_quality": {"passed": True, "errors": [], "warnings": []},
        "prediction": {PREDICTED: cost},
        "actual": {
            "actual_next_hour_cost": actual,
            "received_timestamp_utc": received_at,
        },
        "model": {"registered_model": "cost", "alias": "champion", "version": "1"},
        "status": "awaiting_actual" if actual is None else "completed",
        **overrides,
    }


def report(
    report_id: int, number: int, cost: float | None, minutes: float, **overrides
) -> dict:
    """Build an actual-cost report for the prediction from ``make_document(number)``."""
    return {
        "report_id": report_id,
        "prediction_id": prediction_id(number),
        "actual_next_hour_cost": cost,
        "received_at": time_at(minutes=minutes),
        **overrides,
    }


def make_request(request_id: int, body: str | None, series_id: int | None = 1) -> dict:
    received_at = time_at(minutes=request_id)
    return dict(
        request_id=request_id, series_id=series_id, received_at=received_at, body=body
    )


def cost_body(value: object) -> str:
    """Build a request body with ``value`` inserted verbatim, without JSON encoding."""
    return f'{{"{COST}": {value}}}'


def run(run_id: int, **overrides) -> dict:
    """Build a finished run that passes the quality gate and is eligible for promotion."""
    return {
        "run_id": run_id,
        "series_id": 1,
        "run_name": "line",
        "status": "FINISHED",
        "started_at": time_at(run_id),
        "validation_mae": 7.0,
        "test_mae": 8.0,
        "champion_test_mae": 10.0,
        "test_samples": 100,
        "feature_names": [COST],
        "output_name": PREDICTED,
        "candidate_version": None,
        "allow_promotion": True,
        **overrides,
    }


def make_approval(
    approval_id: int, version: str | None, allow: bool | None = True, **overrides
) -> dict:
    return {
        "approval_id": approval_id,
        "series_id": 1,
        "candidate_version": version,
        "allow_promotion": allow,
        "decided_at": time_at(approval_id),
        **overrides,
    }
