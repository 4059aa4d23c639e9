"""Input table schemas and column groups shared across packages."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SERIES = "series_id"
TIME = "time_bucket"
COST = "estimated_cost_index"
TARGET = "target_next_hour_cost"
PREDICTED = "predicted_next_hour_cost"
ACTUAL = "actual_next_hour_cost"

HOURLY_METRICS = (
    "cpu_mean",
    "memory_mean_gb",
    "disk_activity_kbps",
    "network_activity_kbps",
    "active_vms",
    "resource_cost_index",
    COST,
)

SAMPLE_METRICS = (
    "cpu_cores",
    "cpu_capacity_mhz",
    "cpu_usage_mhz",
    "cpu_pct",
    "memory_capacity_kb",
    "memory_kb",
    "disk_read_kbps",
    "disk_write_kbps",
    "net_received_kbps",
    "net_transmitted_kbps",
)

_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()
_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "billing_charges": _struct(
        account_id=_LONG,
        charge_period_start=_STRING,
        charge_period_end=_STRING,
        billed_cost=_STRING,
        service_name=_STRING,
        resource_id=_STRING,
        resource_type=_STRING,
        charge_category=_STRING,
        charge_description=_STRING,
        provider_name=_STRING,
        region_name=_STRING,
        billing_currency=_STRING,
        consumed_quantity=_STRING,
        consumed_unit=_STRING,
        commitment_discount_id=_STRING,
        availability_zone=_STRING,
        tags=_STRING,
    ),
    "cost_history": _struct(
        account_id=_LONG,
        time_bucket=_STRING,
        provider=_STRING,
        service=_STRING,
        cost_usd=_STRING,
    ),
    "cloud_providers": _struct(provider_name=_STRING),
    "vm_samples": _struct(
        fleet_id=_LONG,
        vm_id=_LONG,
        sampled_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
        **dict.fromkeys(SAMPLE_METRICS, _DOUBLE),
    ),
    "telemetry_files": _struct(file_path=_STRING, fleet_id=_LONG, content=_STRING),
    "hourly_metrics": _struct(
        series_id=_LONG,
        time_bucket=_TIMESTAMP,
        **dict.fromkeys(HOURLY_METRICS, _DOUBLE),
    ),
    "deployments": _struct(
        series_id=_LONG,
        registered_model=_STRING,
        model_alias=_STRING,
        model_version=_STRING,
        input_features=_STRING_ARRAY,
        output_name=_STRING,
        intercept=_DOUBLE,
        slope=_DOUBLE,
        production_test_mae=_DOUBLE,
        reference_profile=_STRING,
        telemetry_model=_struct(
            model_version=_STRING,
            feature_names=_STRING_ARRAY,
            coefficients=ArrayType(_DOUBLE),
            intercept=_DOUBLE,
        ),
    ),
    "model_runs": _struct(
        run_id=_LONG,
        series_id=_LONG,
        run_name=_STRING,
        status=_STRING,
        started_at=_TIMESTAMP,
        validation_mae=_DOUBLE,
        test_mae=_DOUBLE,
        champion_test_mae=_DOUBLE,
        test_samples=_LONG,
        feature_names=_STRING_ARRAY,
        output_name=_STRING,
        candidate_version=_STRING,
        allow_promotion=_BOOLEAN,
    ),
    "score_requests": _struct(
        request_id=_LONG, series_id=_LONG, received_at=_TIMESTAMP, body=_STRING
    ),
    "score_uploads": _struct(
        upload_id=_LONG, series_id=_LONG, file_name=_STRING, content=_STRING
    ),
    "prediction_log": _struct(
        prediction_id=_STRING,
        series_id=_LONG,
        prediction_timestamp_utc=_TIMESTAMP,
        input_features=_struct(estimated_cost_index=_DOUBLE),
        data_quality=_struct(
            passed=_BOOLEAN, errors=_STRING_ARRAY, warnings=_STRING_ARRAY
        ),
        prediction=_struct(predicted_next_hour_cost=_DOUBLE),
        actual=_struct(
            actual_next_hour_cost=_DOUBLE, received_timestamp_utc=_TIMESTAMP
        ),
        model=_struct(registered_model=_STRING, alias=_STRING, version=_STRING),
        status=_STRING,
    ),
    "actual_reports": _struct(
        report_id=_LONG,
        prediction_id=_STRING,
        actual_next_hour_cost=_DOUBLE,
        received_at=_TIMESTAMP,
    ),
    "promotion_approvals": _struct(
        approval_id=_LONG,
        series_id=_LONG,
        candidate_version=_STRING,
        allow_promotion=_BOOLEAN,
        decided_at=_TIMESTAMP,
    ),
}
