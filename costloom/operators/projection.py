"""Row-wise reshaping without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

_COMPUTED_COLUMN = "_computed"


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    Catalyst inlines a projected expression into every filter on it, so the same text would be
    parsed once for the filter and again for the output. Producing the columns from a single-row
    generator blocks that predicate pushdown. Filters on other columns are still pushed to the scan.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return (
        df.withColumn(_COMPUTED_COLUMN, explode(array(values)))
        .withColumns({name: col(_COMPUTED_COLUMN)[name] for name in columns})
        .drop(_COMPUTED_COLUMN)
    )


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Return a generator expression for ``select`` that expands each input row into ``rows``."""
    structs = [
        struct(*[value.alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def apply_with_epoch_micros(
    df: DataFrame, time_col: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a pandas-based ``transform`` with ``time_col`` converted to epoch microseconds.

    pandas' nanosecond timestamps overflow in 2262. The column is converted back afterwards.
    """
    result = transform(df.withColumn(time_col, unix_micros(time_col)))
    return result.withColumn(time_col, timestamp_micros(time_col))
