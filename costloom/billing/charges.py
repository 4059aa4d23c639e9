"""Billing export parsing and shared cost aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_date, unix_micros

from costloom.errors import require_columns
from costloom.functions.numeric import total
from costloom.functions.text import empty_to_null, read_number, read_time
from costloom.functions.times import MICROS_PER_SECOND
from costloom.operators.projection import with_columns_once
from costloom.schemas import TABLE_SCHEMAS
from costloom.sources.csv_files import read_csv

ACCOUNT = "account_id"
START = "charge_period_start"
END = "charge_period_end"
BILLED = "billed_cost"
DAY = "charge_date"

DIMENSIONS = ("service_name", "resource_id", "resource_type", "charge_category")
REQUIRED_COLUMNS = (START, END, BILLED, *DIMENSIONS)

_DATASET_LABEL = "The billing export"


def read_export(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read the export's CSV files as strings. Raises an error listing any missing required columns."""
    return read_csv(
        spark,
        path,
        TABLE_SCHEMAS["billing_charges"],
        REQUIRED_COLUMNS,
        _DATASET_LABEL,
        multi_line,
    )


def cast_charge_columns(raw_charges: DataFrame) -> DataFrame:
    """Parse the period and cost columns from strings. Malformed and empty values become null."""
    require_columns(raw_charges.columns, REQUIRED_COLUMNS, _DATASET_LABEL)
    parsers = {START: read_time, END: read_time, BILLED: read_number}
    return raw_charges.withColumns(
        {
            name: parsers.get(name, empty_to_null)(col(f"`{name}`"))
            for name, dtype in raw_charges.dtypes
            if dtype == "string"
        }
    )


def with_default_account(df: DataFrame) -> DataFrame:
    """Add an ``account_id`` column set to 0 if the input doesn't have one."""
    return df if ACCOUNT in df.columns else df.withColumn(ACCOUNT, lit(0).cast("long"))


def duration_micros() -> Column:
    """Return the charge duration in microseconds, negative if the end precedes the start."""
    return unix_micros(END) - unix_micros(START)


def enrich_charges(charges: DataFrame) -> DataFrame:
    """Add each charge's UTC date and its duration in seconds."""
    return with_default_account(charges).withColumns(
        {DAY: to_date(START), "duration_seconds": duration_micros() / MICROS_PER_SECOND}
    )


def filter_dated_charges(charges: DataFrame) -> DataFrame:
    """Add the UTC charge date and drop charges without a valid start timestamp."""
    return with_columns_once(charges, {DAY: to_date(START)}).filter(
        col(DAY).isNotNull()
    )


def net_cost() -> Column:
    """Sum all billed costs, including credits."""
    return total(BILLED)


def positive_cost() -> Column:
    """Sum the positive costs (gross spend before credits)."""
    return total(BILLED, col(BILLED) > 0).alias("positive_cost")


def negative_cost() -> Column:
    """Sum the negative costs (credits and refunds)."""
    return total(BILLED, col(BILLED) < 0).alias("negative_cost")


def record_count() -> Column:
    """Count all charges, including those with a null cost."""
    return count("*").alias("record_count")
