"""Streaming aggregation of VM samples into hourly fleet usage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, window, year

from costloom.schemas import TIME
from costloom.streaming.runner import StreamRun, restore_event_time
from costloom.telemetry.fleets import BUCKET_SECONDS, aggregate_fleet_usage
from costloom.telemetry.samples import FLEET, SAMPLED_AT, USAGE_COLUMNS


def track_fleet_hours(run: StreamRun, grace_minutes: int = 10) -> DataFrame:
    """Append each fleet's finalized hourly windows to ``fleet_hours`` and return that table.

    Input files must be in arrival order. A sample received more than ``grace_minutes`` after its
    event time is routed to ``late_samples`` instead and counted in ``late_sample_counts``.
    Lateness is evaluated per row, so the result doesn't depend on micro-batch boundaries.
    """
    watermark_delay = f"{grace_minutes} minutes"
    samples = run.stream("vm_samples")
    is_late = col("received_at") > col(SAMPLED_AT) + expr(f"INTERVAL {watermark_delay}")

    # Spark uses the minimum of multiple watermarks. Union in an empty stream watermarked on arrival
    # time so that a VM whose clock runs ahead can't close windows other VMs are still reporting on.
    arrival_times = samples.select(col("received_at").alias(SAMPLED_AT))
    arrival_watermark = run.watermarked(
        arrival_times, SAMPLED_AT, watermark_delay
    ).filter(year(SAMPLED_AT) < 0)
    on_time_samples = run.watermarked(
        samples.filter(~is_late), SAMPLED_AT, watermark_delay
    ).unionByName(arrival_watermark, allowMissingColumns=True)

    buckets = aggregate_fleet_usage(
        on_time_samples, window(SAMPLED_AT, f"{BUCKET_SECONDS} seconds")
    )
    mean_columns = (*USAGE_COLUMNS, "active_vms")
    hourly_usage = (
        buckets.groupBy(FLEET, window("window", "1 hour").alias("hour"))
        .agg(
            F.sum("sample_count").alias("sample_count"),
            *[avg(x).alias(x) for x in mean_columns],
        )
        .select(
            FLEET,
            restore_event_time("hour.start").alias(TIME),
            "sample_count",
            *mean_columns,
        )
    )

    table = run.table("fleet_hours", [FLEET, TIME], dated_by=TIME)
    late_samples = samples.filter(is_late)
    late_counts_table = run.table("late_sample_counts", [FLEET])
    run.drain(
        run.each_batch(
            hourly_usage, "append", partial(table.insert_new, same_day=True)
        ),
        run.writer(late_samples, "late")
        .format("parquet")
        .options(path=f"{run.output_dir}/late_samples"),
        run.each_batch(
            late_samples.groupBy(FLEET).count(),
            "update",
            late_counts_table.upsert,
            "late_counts",
        ),
    )
    return table.read_or_empty(hourly_usage.schema)
