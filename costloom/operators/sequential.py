"""A streaming scan over sorted groups, for the few computations that can't be parallelised."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUTPUT_BATCH_ROWS = 10_000


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    inputs: Sequence[Column | str],
    scan: Callable[[Iterator[tuple]], Iterable[tuple]],
    outputs: str,
) -> DataFrame:
    """Apply ``scan`` to each group's sorted ``inputs`` and return its output with the group keys.

    ``outputs`` is the DDL schema of the yielded tuples. Spark sorts the rows, spilling to disk if
    needed, and streams them one Arrow batch at a time, so no group is materialised in memory.
    Each group is still processed by a single task, so filter or pre-aggregate as much as possible.
    """
    schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(outputs).fields
    )
    arrow_schema = to_arrow_schema(schema)
    num_keys = len(keys)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            key + result
            for key, group in groupby(rows, lambda row: row[:num_keys])
            for result in scan(row[num_keys:] for row in group)
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .select(*keys, *inputs)
        .mapInArrow(scan_partition, schema)
    )
