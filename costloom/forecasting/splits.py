"""Chronological splitting of each series into training, validation and test sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, struct, when

from costloom.forecasting.features import build_modelling_rows
from costloom.forecasting.series import POSITION, is_interior_hour
from costloom.forecasting.validation import HOUR_COUNT
from costloom.functions.numeric import sample_std
from costloom.schemas import HOURLY_METRICS, SERIES, TARGET, TIME

SPLIT = "split_name"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


@dataclass(frozen=True)
class SplitRatios:
    """Training and validation fractions of a series' modelling rows. The rest is the test set."""

    train: float = 0.70
    validation: float = 0.15

    def __post_init__(self) -> None:
        if min(self.train, self.validation) <= 0 or self.train + self.validation >= 1:
            raise ValueError("Each of the three splits needs a share above zero")

    def sizes(self) -> dict[str, Column]:
        """Return the row count of each split, derived from the series' ``hour_count``."""
        row_count = col(HOUR_COUNT) - 2
        train_size = floor(row_count * self.train)
        validation_size = floor(row_count * self.validation)
        return {
            TRAIN: train_size,
            VALIDATION: validation_size,
            TEST: row_count - train_size - validation_size,
        }

    def fills_every_split(self) -> Column:
        """Return whether the series is long enough for every split to be non-empty."""
        return least(*self.sizes().values()) > 0

    def label(self) -> Column:
        """Return a row's split by position; null for first and last hours and too-short series."""
        sizes, position = self.sizes(), col(POSITION)
        split_name = (
            when(position <= sizes[TRAIN], TRAIN)
            .when(position <= sizes[TRAIN] + sizes[VALIDATION], VALIDATION)
            .otherwise(TEST)
        )
        return when(self.fills_every_split() & is_interior_hour(), split_name)


DEFAULT_SPLIT_RATIOS = SplitRatios()


def assign_splits(
    hourly: DataFrame,
    ratios: SplitRatios = DEFAULT_SPLIT_RATIOS,
    with_history: bool = False,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return the modelling rows of all splittable series, labelled with their ``split_name``."""
    features_df = build_modelling_rows(hourly, with_history, spans)
    return features_df.withColumn(SPLIT, ratios.label()).dropna(subset=SPLIT)


def in_split(*split_names: str) -> Column:
    """Return whether the row belongs to one of the given splits."""
    return col(SPLIT).isin(*split_names)


def find_unsplittable_series(
    spans: DataFrame, ratios: SplitRatios = DEFAULT_SPLIT_RATIOS
) -> DataFrame:
    """Return the valid series in ``spans`` that are too short for three non-empty splits."""
    is_too_short = col("is_valid") & ~ratios.fills_every_split()
    return spans.filter(is_too_short).select(SERIES, HOUR_COUNT)


def summarize_split_periods(df: DataFrame) -> DataFrame:
    """Return the row count, first hour and last hour per series and split."""
    return df.groupBy(SERIES, SPLIT).agg(
        count("*").alias("sample_count"),
        F.min(TIME).alias("first_hour"),
        F.max(TIME).alias("last_hour"),
        (F.max(HOUR_COUNT) - 2).alias("total_samples"),
    )


def compare_splits(df: DataFrame) -> DataFrame:
    """Compute the mean, std, min and max of each metric and the target, per series and split."""
    features = [*HOURLY_METRICS, TARGET]

    def build_stats_struct(feature: str) -> Column:
        return struct(
            avg(feature).alias("mean"),
            sample_std(feature).alias("std"),
            F.min(feature).alias("minimum"),
            F.max(feature).alias("maximum"),
        ).alias(feature)

    return (
        df.groupBy(SERIES, SPLIT)
        .agg(count("*").alias("sample_count"), *map(build_stats_struct, features))
        .unpivot([SERIES, SPLIT, "sample_count"], features, "feature", "statistics")
        .select(SERIES, SPLIT, "feature", "sample_count", "statistics.*")
    )
