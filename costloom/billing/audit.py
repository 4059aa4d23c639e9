"""Data quality checks for the typed charges of a billing export."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    to_date,
    when,
)

from costloom.billing.charges import (
    ACCOUNT,
    BILLED,
    DAY,
    END,
    START,
    negative_cost,
    net_cost,
    positive_cost,
    record_count,
)
from costloom.errors import DataQualityError
from costloom.functions.numeric import sum_columns, total
from costloom.operators.profiling import row_digest
from costloom.session import checkpointed

ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5

_COPY_COUNT = "copies"


@dataclass(frozen=True)
class ExpectedShape:
    """Expected size and date range of an export. Fields left at ``None`` are not checked."""

    row_count: int | None = None
    column_count: int | None = None
    first_date: date | None = None
    last_date: date | None = None


def _count_charge_copies(charges: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per distinct charge, with its number of occurrences in ``copies``.

    Only the typed columns and ``extra_cols`` are shuffled in full. The rest are hashed,
    because their descriptions and tags make up most of an export's size.
    """
    typed_cols = (START, END, BILLED)
    digest_cols = row_digest(
        [f"`{name}`" for name in charges.columns if name not in typed_cols]
    )
    return charges.groupBy(*typed_cols, *extra_cols, *digest_cols).agg(
        count("*").alias(_COPY_COUNT)
    )


def _duplicate_row_count() -> Column:
    return total(col(_COPY_COUNT) - 1).alias("duplicate_rows")


def build_quality_report(
    charges: DataFrame, expected: ExpectedShape | None = None
) -> DataFrame:
    """Return a one-row report of row count, date coverage, nulls, duplicates and invalid values.

    Raises :class:`DataQualityError` if the export doesn't have the ``expected`` shape.
    """
    null_count = sum_columns(
        col(f"`{name}`").isNull().cast("int") for name in charges.columns
    )
    charge_date = to_date(START)
    report = _count_charge_copies(charges, null_count.alias("_nulls")).agg(
        total(_COPY_COUNT).alias("row_count"),
        total(col(_COPY_COUNT) * col("_nulls")).alias("missing_cells"),
        _duplicate_row_count(),
        total(_COPY_COUNT, col(START).isNull()).alias("invalid_starts"),
        total(_COPY_COUNT, col(END).isNull()).alias("invalid_ends"),
        total(_COPY_COUNT, col(BILLED).isNull()).alias("invalid_costs"),
        total(_COPY_COUNT, col(END) < col(START)).alias("invalid_periods"),
        F.min(charge_date).alias("first_date"),
        F.max(charge_date).alias("last_date"),
        count_distinct(charge_date).alias("distinct_dates"),
    )
    if expected is None:
        return report

    report = checkpointed(report)
    actual = {**report.first().asDict(), "column_count": len(charges.columns)}
    mismatches = [
        f"{name} is {actual[name]}, expected {expected_value}"
        for name, expected_value in asdict(expected).items()
        if expected_value is not None and actual[name] != expected_value
    ]
    if mismatches:
        raise DataQualityError(
            f"The billing export is not as expected: {'; '.join(mismatches)}"
        )
    return report


def find_duplicate_charges(charges: DataFrame) -> DataFrame:
    """Return charges that appear more than once, with the extra cost their duplicates add."""
    detail_cols = ("service_name", "resource_id")
    copy_count = col(_COPY_COUNT)
    surplus_cost = ((copy_count - 1) * col(BILLED)).alias("surplus_cost")
    return (
        _count_charge_copies(charges, ACCOUNT, *detail_cols)
        .filter(copy_count > 1)
        .select(ACCOUNT, START, BILLED, *detail_cols, copy_count, surplus_cost)
    )


def summarize_accounts(charges: DataFrame) -> DataFrame:
    """Return each account's date range, distinct counts, cost totals and duplicate row count."""
    cost = col(BILLED)
    resource_totals = charges.groupBy(
        ACCOUNT, "service_name", "resource_id", "resource_type"
    ).agg(
        count("*").alias("row_count"),
        F.min(START).alias("date_start"),
        F.max(START).alias("date_end"),
        net_cost().alias("total_billed_cost"),
        positive_cost(),
        negative_cost(),
        count_if(cost == 0).alias("zero_cost_records"),
    )
    sum_cols = (
        "total_billed_cost",
        "positive_cost",
        "negative_cost",
        "zero_cost_records",
    )
    # Multiple distinct counts expand their input rows, so run them on the pre-aggregated resources.
    account_totals = resource_totals.groupBy(ACCOUNT).agg(
        F.sum("row_count").alias("row_count"),
        F.min("date_start").alias("date_start"),
        F.max("date_end").alias("date_end"),
        count_distinct("service_name").alias("unique_services"),
        count_distinct("resource_id").alias("unique_resources"),
        count_distinct("resource_type").alias("unique_resource_types"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    duplicate_counts = (
        _count_charge_copies(charges, ACCOUNT)
        .groupBy(ACCOUNT)
        .agg(_duplicate_row_count())
    )
    return account_totals.join(duplicate_counts, ACCOUNT)


def find_exception_charges(charges: DataFrame) -> DataFrame:
    """Return non-usage charges and charges that end before they start, one row per reason."""
    reasons = array(
        when(~col("charge_category").eqNullSafe("Usage"), "non_usage"),
        when(col(END) < col(START), "invalid_period"),
    )
    output_cols = (
        ACCOUNT,
        START,
        END,
        BILLED,
        "service_name",
        "resource_id",
        "charge_category",
    )
    return charges.select(explode(reasons).alias("reason"), *output_cols).dropna(
        subset="reason"
    )


def totals_within_tolerance(derived_total: Column, source_total: Column) -> Column:
    """Check whether two cost totals are equal within floating-point tolerance."""
    return F.abs(
        derived_total - source_total
    ) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(source_total)


def reconcile_daily_totals(charges: DataFrame) -> DataFrame:
    """Reconcile each account's daily totals with its billed total and report undated charges."""
    is_undated = col(DAY).isNull()
    return (
        charges.groupBy(ACCOUNT, to_date(START).alias(DAY))
        .agg(net_cost().alias("cost"), record_count())
        .groupBy(ACCOUNT)
        .agg(
            total("cost").alias("raw_total"),
            total("cost", ~is_undated).alias("daily_total"),
            total("record_count", is_undated).alias("undated_records"),
            total("cost", is_undated).alias("undated_cost"),
        )
        .withColumn(
            "reconciled", totals_within_tolerance(col("daily_total"), col("raw_total"))
        )
    )
