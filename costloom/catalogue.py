"""All ready-made queries by name. Each takes a session and a data folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from costloom.billing import queries as billing
from costloom.forecasting import queries as forecasting
from costloom.models import queries as models
from costloom.monitoring import queries as monitoring
from costloom.plans import queries as plans
from costloom.registry import queries as registry
from costloom.retraining import queries as retraining
from costloom.serving import queries as serving
from costloom.streaming import queries as streaming
from costloom.telemetry import queries as telemetry

_MODULES = (
    billing,
    telemetry,
    forecasting,
    models,
    serving,
    monitoring,
    retraining,
    registry,
    streaming,
    plans,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
