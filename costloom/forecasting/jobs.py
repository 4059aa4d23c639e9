"""Jobs that prepare training data and report the series excluded from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costloom.forecasting import splits
from costloom.forecasting.features import FEATURES, build_modelling_rows
from costloom.forecasting.validation import (
    HOUR_COUNT,
    find_rejected_series,
    compute_series_spans,
)
from costloom.schemas import SERIES, TARGET, TIME
from costloom.session import checkpointed
from costloom.sources.store import StoredTable


def validate_series(hourly: DataFrame, output_dir: str) -> DataFrame:
    """Write invalid series and their failed checks to ``refused_series``, and return all spans."""
    spans = checkpointed(compute_series_spans(hourly))
    StoredTable(hourly.sparkSession, f"{output_dir}/refused_series").replace(
        find_rejected_series(spans)
    )
    return spans


def build_modelling_table(hourly: DataFrame, output_dir: str) -> DataFrame:
    """Report the invalid series, and return the features and target of the valid ones."""
    features_df = build_modelling_rows(
        hourly, spans=validate_series(hourly, output_dir)
    )
    return features_df.select(SERIES, TIME, *FEATURES, TARGET)


def publish_splits(
    hourly: DataFrame,
    output_dir: str,
    ratios: splits.SplitRatios = splits.DEFAULT_SPLIT_RATIOS,
) -> DataFrame:
    """Publish the ``splits`` table, partitioned by split, and report the excluded series.

    Invalid series are written to ``refused_series``, and series that are too short to
    ``unsplittable_series``.
    """
    spark = hourly.sparkSession
    spans = validate_series(hourly, output_dir)
    unsplittable_df = splits.find_unsplittable_series(spans, ratios)
    StoredTable(spark, f"{output_dir}/unsplittable_series").replace(unsplittable_df)
    splits_df = splits.assign_splits(hourly, ratios, spans=spans)
    return StoredTable(
        spark, f"{output_dir}/splits", partition_by=[splits.SPLIT]
    ).replace(
        splits_df.select(SERIES, TIME, *FEATURES, TARGET, HOUR_COUNT, splits.SPLIT)
    )
