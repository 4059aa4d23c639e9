"""Record-level scoring of CSV files of any size. Each file has its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    when,
)

from costloom.functions.csv_text import has_unclosed_quote, simplify_quoted_fields
from costloom.functions.text import read_number
from costloom.operators.joins import join_group_summary, broadcast_if_small
from costloom.schemas import COST, SERIES
from costloom.serving.requests import CURRENT_COST, score_costs
from costloom.session import checkpointed
from costloom.sources.csv_records import FILE, RECORD_NUMBER

_SERIES_PARTITION_PATTERN = rf"/{SERIES}=([^/]*)/"


def score_records(
    files: DataFrame,
    records: DataFrame,
    deployments: DataFrame,
    series_id: int | None = None,
) -> DataFrame:
    """Return each record's ``outcome``, with the champion's forecast for ``scored`` records.

    The series is taken from ``series_id`` if given, then from a ``series_id=N`` partition directory
    in the file path, and otherwise from each record. If a file's series is not deployed or its
    header lacks a required column, the whole file is rejected and yields one row with record number
    0. A record is ``malformed`` if it has more fields than the header or an unclosed quote.
    """
    fields = split(simplify_quoted_fields("record"), ",")
    headers = records.filter(col(RECORD_NUMBER) == 0).select(
        FILE, fields.alias("header")
    )
    layouts = checkpointed(
        _resolve_file_layouts(files.join(headers, FILE, "full"), deployments, series_id)
    )

    accepted_files = broadcast_if_small(layouts.filter("refusal IS NULL"))
    data_rows = join_group_summary(
        records.filter(col(RECORD_NUMBER) > 0), accepted_files, [FILE]
    )
    is_well_formed = (size("fields") <= col("width")) & ~has_unclosed_quote("record")
    record_series_id = get("fields", "series_place").try_cast("long")
    parsed = data_rows.withColumn("fields", fields).select(
        FILE,
        RECORD_NUMBER,
        coalesce(SERIES, record_series_id).alias(SERIES),
        "record",
        is_well_formed.eqNullSafe(True).alias("is_sound"),
        when(is_well_formed, read_number(get("fields", "cost_place"))).alias(
            CURRENT_COST
        ),
    )
    outcome = (
        when(~col("is_sound"), "malformed")
        .when(col("outcome") == "invalid_input", "invalid_value")
        .otherwise(col("outcome"))
    )
    scored = (
        score_costs(parsed, deployments).withColumn("outcome", outcome).drop("is_sound")
    )
    rejected_files = layouts.dropna(subset="refusal").select(
        FILE, lit(0).alias(RECORD_NUMBER), SERIES, col("refusal").alias("outcome")
    )
    return scored.unionByName(rejected_files, allowMissingColumns=True)


def _resolve_file_layouts(
    files: DataFrame, deployments: DataFrame, series_id: int | None
) -> DataFrame:
    """Return each file's series, required column indexes and rejection reason (``refusal``), if any."""

    def column_index(name: str) -> Column:
        return (nullif(array_position("header", name), lit(0)) - 1).cast("int")

    has_file_level_series = lit(series_id is not None) | col(FILE).rlike(
        _SERIES_PARTITION_PATTERN
    )
    partition_series_id = regexp_extract(FILE, _SERIES_PARTITION_PATTERN, 1).try_cast(
        "long"
    )
    is_missing_column = column_index(COST).isNull() | (
        ~has_file_level_series & column_index(SERIES).isNull()
    )
    rejection_reason = when(
        has_file_level_series & col("model_version").isNull(), "no_deployment"
    )
    return (
        files.withColumn(SERIES, coalesce(lit(series_id), partition_series_id))
        .join(deployments.select(SERIES, "model_version"), SERIES, "left")
        .select(
            FILE,
            SERIES,
            size("header").alias("width"),
            column_index(COST).alias("cost_place"),
            column_index(SERIES).alias("series_place"),
            rejection_reason.when(is_missing_column, "missing_column").alias("refusal"),
        )
    )
