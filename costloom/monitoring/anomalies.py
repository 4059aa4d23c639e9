"""Per-series anomaly detection on hourly usage and cost metrics using isolation forests."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    lit,
    pandas_udf,
    sequence,
    stddev_pop,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from costloom.forecasting.series import POSITION, get_valid_series_rows
from costloom.forecasting.validation import HOUR_COUNT
from costloom.functions.times import floor_divide
from costloom.monitoring.isolation_forest import (
    sample_row_indices,
    compute_isolation_scores,
)
from costloom.operators.joins import join_group_summary
from costloom.operators.ordering import top_n_per_group
from costloom.operators.partitioning import repartition_for_parallelism
from costloom.operators.projection import apply_with_epoch_micros
from costloom.operators.quantiles import aggregate_with_quantiles
from costloom.schemas import COST, HOURLY_METRICS, SERIES, TIME
from costloom.session import checkpointed

SCORE, FLAG = "anomaly_score", "anomaly_flag"


@dataclass(frozen=True)
class IsolationForestConfig:
    """Per-series isolation forest settings. ``chunk_rows`` only affects how scoring is split up."""

    trees: int = 300
    tree_rows: int = 256
    seed: int = 42
    chunk_rows: int = 65_536

    def draws(self, hour_count: int) -> np.ndarray:
        """Return the row indices sampled for each tree from a series of ``hour_count`` rows."""
        return sample_row_indices(
            int(hour_count), self.trees, self.tree_rows, self.seed
        )


DEFAULT_FOREST_CONFIG = IsolationForestConfig()


def _compute_scaling_stats(hourly_df: DataFrame) -> DataFrame:
    """Compute each series' metric means (``centre``) and standard deviations (``spread``).

    A constant metric gets an infinite spread, so it standardizes to 0.
    """
    stddevs = [
        when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(math.inf)
        for name in HOURLY_METRICS
    ]
    return hourly_df.groupBy(col(SERIES).alias("scaled")).agg(
        array(*map(avg, HOURLY_METRICS)).alias("centre"),
        array(*stddevs).alias("spread"),
        F.count("*").alias(HOUR_COUNT),
    )


def _all_chunk_ids(config: IsolationForestConfig) -> Column:
    return sequence(lit(0), floor_divide(col(HOUR_COUNT) - 1, config.chunk_rows))


def _assign_chunks(df: DataFrame, config: IsolationForestConfig) -> DataFrame:
    """Split each series into chunks, replicating the rows sampled by any tree to every chunk."""

    @pandas_udf("boolean")
    def should_replicate(positions: pd.Series, hour_counts: pd.Series) -> pd.Series:
        mask = pd.Series(False, positions.index)
        for count in hour_counts[hour_counts > config.chunk_rows].unique():
            mask |= (hour_counts == count) & positions.isin(config.draws(count).ravel())
        return mask

    primary_chunk = array(floor_divide(col(POSITION), config.chunk_rows))
    chunk_ids = when(
        should_replicate(POSITION, HOUR_COUNT), _all_chunk_ids(config)
    ).otherwise(primary_chunk)
    return df.withColumn("chunk", explode(chunk_ids))


def compute_hourly_isolation_scores(
    hourly_df: DataFrame, config: IsolationForestConfig = DEFAULT_FOREST_CONFIG
) -> DataFrame:
    """Compute the isolation score for every hour of each valid series.

    Each tree samples from the whole series. When a series spans several chunks, the same forest is
    rebuilt in each chunk, which takes about 1% of the time needed to score that chunk.
    """
    output_cols = [SERIES, TIME, *HOURLY_METRICS]
    metric_cols = list(HOURLY_METRICS)

    def score_chunk(chunk_pdf: pd.DataFrame, stats: pd.DataFrame) -> pd.DataFrame:
        if chunk_pdf.empty:
            return pd.DataFrame()
        chunk_pdf = chunk_pdf.sort_values(POSITION)
        stats = stats.iloc[0]
        positions = chunk_pdf[POSITION].to_numpy()
        standardized = (chunk_pdf[metric_cols].to_numpy() - stats["centre"]) / stats[
            "spread"
        ]
        samples = standardized[
            np.searchsorted(positions, config.draws(stats[HOUR_COUNT]))
        ]
        in_chunk = positions // config.chunk_rows == stats["chunk"]
        scores = compute_isolation_scores(samples, standardized[in_chunk], config.seed)
        return chunk_pdf.loc[in_chunk, output_cols].assign(**{SCORE: scores})

    def score_series(df: DataFrame) -> DataFrame:
        schema = StructType(
            [*df.select(output_cols).schema, StructField(SCORE, DoubleType())]
        )
        scaling_stats = _compute_scaling_stats(hourly_df).withColumn(
            "chunk", explode(_all_chunk_ids(config))
        )
        chunks, scaling_stats = (
            repartition_for_parallelism(input_df, key, "chunk").groupBy(key, "chunk")
            for input_df, key in (
                (_assign_chunks(df, config), SERIES),
                (scaling_stats, "scaled"),
            )
        )
        return chunks.cogroup(scaling_stats).applyInPandas(score_chunk, schema)

    return apply_with_epoch_micros(get_valid_series_rows(hourly_df), TIME, score_series)


def flag_anomalies(scored_df: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Flag the highest-scoring ``contamination`` fraction of each series' hours.

    ``scored_df`` is read several times, so materialize it first.
    """
    thresholds_df = aggregate_with_quantiles(
        scored_df, [SERIES], SCORE, {"limit": 1 - contamination}
    )
    flagged_df = join_group_summary(scored_df, thresholds_df, [SERIES]).withColumn(
        FLAG, col(SCORE) > col("limit")
    )
    return flagged_df.drop("limit")


def score_and_flag_hours(
    hourly_df: DataFrame, config: IsolationForestConfig = DEFAULT_FOREST_CONFIG
) -> DataFrame:
    """Score every hour of each valid series and flag the highest-scoring hours as anomalies."""
    return flag_anomalies(
        checkpointed(compute_hourly_isolation_scores(hourly_df, config))
    )


def anomaly_rates(scored_df: DataFrame) -> DataFrame:
    """Compute the anomaly count, anomaly rate and lowest flagged score per series."""
    return scored_df.groupBy(SERIES).agg(
        F.count("*").alias("hour_count"),
        count_if(FLAG).alias("anomaly_count"),
        (count_if(FLAG) / F.count("*")).alias("anomaly_rate"),
        F.min(when(col(FLAG), col(SCORE))).alias("lowest_flagged_score"),
    )


def get_top_anomalies(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-scoring hours of each series."""
    output_cols = (
        TIME,
        COST,
        "resource_cost_index",
        "cpu_mean",
        "active_vms",
        SCORE,
        FLAG,
    )
    ranked_df = top_n_per_group(
        scored_df, [SERIES], [desc(SCORE), TIME], top_n, "anomaly_rank"
    )
    return ranked_df.select(SERIES, "anomaly_rank", *output_cols)


def compare_with_normal(scored_df: DataFrame) -> DataFrame:
    """Compute summary statistics per series and metric for normal and anomalous hours."""
    keys = [SERIES, "hour_type", "metric"]
    unpivoted_df = scored_df.withColumn(
        "hour_type", when(col(FLAG), "anomalous").otherwise("normal")
    ).unpivot(keys[:2], list(HOURLY_METRICS), "metric", "value")
    return aggregate_with_quantiles(
        unpivoted_df,
        keys,
        "value",
        {"median": 0.5},
        F.count("*").alias("hour_count"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        avg("value").alias("mean"),
    )
