"""Tests for billing jobs and for approximate reports that have no exact SQL equivalent."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, collect_list, input_file_name, lit, sort_array

from costloom.billing import audit, daily, history, jobs, queries
from costloom.billing.charges import cast_charge_columns
from costloom.errors import DataQualityError, MissingColumnsError
from costloom.sources.csv_files import write_csv
from costloom.sources.store import StoredTable
from costloom.sources.tables import read_table
from tests.builders import make_charge, make_cost_line
from tests.support import (
    assert_same_rows,
    time_at,
    collect_by_key,
    collect_records,
    table,
)


def test_ingest_is_idempotent_and_preserves_all_rows_and_columns(
    spark, awkward_dir, tmp_path, output_dir
):
    export_df = read_table(spark, awkward_dir, "billing_charges")
    write_csv(export_df, str(tmp_path / "export"))
    for _ in range(2):
        jobs.ingest_export(spark, str(tmp_path / "export"), output_dir)
    stored_df = StoredTable(spark, f"{output_dir}/charges").read()
    assert_same_rows(
        stored_df.select(export_df.columns), cast_charge_columns(export_df)
    )


def test_ingests_export_with_pascal_case_headers_and_vendor_columns(
    spark, tmp_path, output_dir
):
    path = tmp_path / "export.csv"
    path.write_text(
        "BilledCost,ChargeCategory,ChargePeriodEnd,ChargePeriodStart,ResourceId,ResourceType,"
        "ServiceName,x_Sku.Name\n-2.5,Credit,2026-01-01T01:00:00Z,2026-01-01,vm-1,vm,Compute,S1\n"
    )
    expected = audit.ExpectedShape(
        row_count=1, column_count=8, last_date=date(2026, 1, 1)
    )
    (row,) = collect_records(jobs.ingest_export(spark, str(path), output_dir, expected))
    assert (row["billed_cost"], row["duration_seconds"], row["x_Sku.Name"]) == (
        -2.5,
        3600,
        "S1",
    )


def test_ingest_error_lists_missing_columns(spark, tmp_path, output_dir):
    export_df = table(spark, "billing_charges", [make_charge()]).drop(
        "service_name", "billed_cost"
    )
    write_csv(export_df, str(tmp_path / "export"))
    with pytest.raises(MissingColumnsError) as exc_info:
        jobs.ingest_export(spark, str(tmp_path / "export"), output_dir)
    assert exc_info.value.columns == ["billed_cost", "service_name"]


def test_quality_error_lists_all_failed_expectations(spark):
    charges_df = cast_charge_columns(table(spark, "billing_charges", [make_charge()]))
    expected = audit.ExpectedShape(2, 16, date(2026, 1, 1), date(2026, 1, 2))
    with pytest.raises(
        DataQualityError, match="row_count is 1.*column_count is 17.*; last_date"
    ):
        audit.build_quality_report(charges_df, expected)


def test_publish_daily_cost_raises_when_totals_do_not_reconcile(
    spark, output_dir, monkeypatch
):
    rows = [
        make_charge(account_id=1, billed_cost="5"),
        make_charge(account_id=2, billed_cost="7"),
    ]
    charges_df = cast_charge_columns(table(spark, "billing_charges", rows))
    monkeypatch.setattr(
        jobs, "daily_cost", lambda df: daily.daily_cost(df.filter("account_id = 1"))
    )
    with pytest.raises(DataQualityError, match="add up to 5.0, but 12.0"):
        jobs.publish_daily_cost(charges_df, output_dir)


def test_service_cost_changes_compare_given_day_with_previous_day(spark):
    rows = [
        make_charge(charge_period_start=f"2026-01-0{n}", billed_cost=f"{n * n}")
        for n in (1, 2, 3)
    ]
    charges_df = cast_charge_columns(table(spark, "billing_charges", rows))
    changes_df = daily.compute_service_cost_changes(
        charges_df, last_day=date(2026, 1, 2)
    )
    assert collect_by_key(changes_df, "service_name", "previous_cost", "last_cost") == {
        "Compute": (1, 4)
    }


def test_history_is_stored_in_time_order_and_round_trips(
    spark, awkward_dir, tmp_path, output_dir
):
    write_csv(read_table(spark, awkward_dir, "cost_history"), str(tmp_path / "raw"))
    loaded_df = jobs.load_cost_history(spark, str(tmp_path / "raw"), output_dir)
    rows_in_file_order = collect_records(
        loaded_df.withColumn("file", input_file_name()), "file"
    )
    timestamps = [row["time_bucket"] for row in rows_in_file_order]
    assert timestamps == sorted(timestamps)

    write_csv(loaded_df, str(tmp_path / "again"))
    assert_same_rows(
        jobs.load_cost_history(spark, str(tmp_path / "again"), output_dir), loaded_df
    )


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (None, FileNotFoundError, "not found"),
        ("time_bucket,provider\n", MissingColumnsError, "cost_usd, service"),
        (
            "time_bucket,provider,service,cost_usd\nsoon,a,b,1\n",
            DataQualityError,
            "No line",
        ),
    ],
)
def test_load_cost_history_raises_on_missing_or_invalid_input(
    spark, tmp_path, output_dir, text, error, message
):
    path = tmp_path / "history.csv"
    if text:
        path.write_text(text)
    with pytest.raises(error, match=message):
        jobs.load_cost_history(spark, str(path), output_dir)


def test_provider_totals_ignore_case(spark):
    rows = [
        make_cost_line(cost_usd="3.25"),
        make_cost_line(provider="NIMBUS", service="Disk", cost_usd="-0.75"),
    ]
    history_df = history.prepare_history(table(spark, "cost_history", rows))
    providers_df = table(spark, "cloud_providers", [{"provider_name": "nimbus"}])
    summary_df = history.summarize_providers(history_df, providers_df)
    actual = collect_by_key(
        summary_df, "service", "service_cost_usd", "total_cost_usd", "time_range_end"
    )
    assert actual == {
        "Compute": (3.25, 2.5, time_at()),
        "Disk": (-0.75, 2.5, time_at()),
    }


def test_approx_quartiles_are_within_one_percent_rank_error(spark, sample_dir):
    charges_df = cast_charge_columns(read_table(spark, sample_dir, "billing_charges"))
    sorted_costs = sort_array(collect_list("billed_cost")).alias("costs")
    costs = collect_by_key(
        charges_df.groupBy("service_name").agg(sorted_costs), "service_name", "costs"
    )
    approx_quartiles = collect_records(
        queries.approx_service_cost_quartiles(spark, sample_dir)
    )
    assert {row["service_name"] for row in approx_quartiles} == {
        name for name in costs if costs[name]
    }
    for row in approx_quartiles:
        values = costs[row["service_name"]]
        assert (row["cost_count"], row["min_cost"]) == (len(values), values[0])
        for name, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert bisect_left(values, row[name]) <= (quantile + 0.01) * len(values) + 1
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.01) * len(values) - 1
            )


def test_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    charges_df = spark.range(150_000).select(
        (col("id") % 7).alias("account_id"),
        lit(time_at()).alias("charge_period_start"),
        lit("Compute").alias("service_name"),
        lit(None).cast("string").alias("resource_type"),
        col("id").cast("string").alias("resource_id"),
    )
    baseline = daily.estimate_daily_cardinality(charges_df).first()
    with_duplicates = daily.estimate_daily_cardinality(
        charges_df.union(charges_df).repartition(5)
    ).first()
    assert baseline[1:] == (150_000, 7, 1, 0, pytest.approx(150_000, rel=0.05))
    assert with_duplicates[1:] == (300_000, *baseline[2:])
