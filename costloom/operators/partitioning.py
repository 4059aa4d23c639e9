"""Partitioning helpers for CPU-bound stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition the rows into a fixed number of partitions, at least one per core.

    Adaptive query execution coalesces shuffle partitions by size, which would concentrate the work
    in a few tasks when each row is expensive to process.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
