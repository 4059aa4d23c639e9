"""Build supervised training datasets from completed production predictions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_format,
    lit,
    pandas_udf,
    replace,
    sort_array,
    struct,
    when,
)

from costloom.functions.numeric import is_quantity, total
from costloom.functions.text import strip_whitespace
from costloom.functions.times import floor_divide
from costloom.operators.ordering import RANK, rank_within_groups
from costloom.operators.sequential import scan_groups
from costloom.schemas import ACTUAL, COST, SERIES
from costloom.serving.log import (
    COMPLETED,
    LOGGED_ACTUAL,
    LOGGED_INPUT,
    LOGGED_VERSION,
    PREDICTED_AT,
    PREDICTION_ID,
)

MINIMUM_RECORDS = 200
RECORD_ORDER = (PREDICTED_AT, PREDICTION_ID)


def _get_validation_rules() -> dict[str, Column]:
    """Return the conditions a document must meet, by rejection reason, in evaluation order."""
    return {
        "incomplete_status": col("status") == COMPLETED,
        "model_version_mismatch": col(LOGGED_VERSION) == col("model_version"),
        "data_quality_failed": col("data_quality.passed"),
        "invalid_prediction_id": strip_whitespace(PREDICTION_ID) != "",
        "invalid_timestamp": col(PREDICTED_AT).isNotNull(),
        "invalid_feature": is_quantity(LOGGED_INPUT),
        "invalid_target": is_quantity(LOGGED_ACTUAL),
    }


def validate_and_deduplicate_documents(
    log: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Aggregate each deployed series' documents to one row per accepted id or rejection ``reason``.

    ``documents`` is the number of source documents in a row. For an accepted id, ``newest`` holds
    the latest document.
    """
    deployed_versions = deployments.select(
        SERIES, strip_whitespace("model_version").alias("model_version")
    )
    failures = [
        when(~rule.eqNullSafe(True), name)
        for name, rule in _get_validation_rules().items()
    ]
    accepted_id = when(col("reason").isNull(), strip_whitespace(PREDICTION_ID))
    return (
        log.join(deployed_versions, SERIES)
        .withColumn("reason", coalesce(*failures))
        .groupBy(SERIES, "model_version", "reason", accepted_id.alias("accepted_id"))
        .agg(
            count("*").alias("documents"),
            F.max(struct(*RECORD_ORDER, LOGGED_INPUT, LOGGED_ACTUAL)).alias("newest"),
        )
    )


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the training records: each accepted prediction's input and actual cost."""
    return validated.where(col("reason").isNull()).select(
        SERIES,
        col("accepted_id").alias(PREDICTION_ID),
        f"newest.{PREDICTED_AT}",
        f"newest.{COST}",
        f"newest.{ACTUAL}",
        "model_version",
    )


def build_acceptance_report(
    validated: DataFrame, deployments: DataFrame, minimum_records: int = MINIMUM_RECORDS
) -> DataFrame:
    """Count each deployment's rejected documents by reason and flag whether enough remain."""
    reason = col("reason")
    accepted_count = count_if(reason.isNull())
    counts = validated.groupBy(SERIES).agg(
        total("documents").alias("total_record_count"),
        accepted_count.alias("accepted_record_count"),
        (total("documents") - accepted_count).alias("rejected_record_count"),
        *[
            total("documents", reason == name).alias(name)
            for name in _get_validation_rules()
        ],
        (total("documents", reason.isNull()) - accepted_count).alias(
            "duplicate_prediction_id"
        ),
    )
    return (
        deployments.select(SERIES)
        .join(counts, SERIES, "left")
        .fillna(0)
        .withColumn("enough_records", col("accepted_record_count") >= minimum_records)
    )


def compute_dataset_fingerprints(
    records: DataFrame, deployments: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Compute the SHA-256 of each deployment's records, serialized as lines in ``RECORD_ORDER``.

    The fingerprint is reproducible from an export of the dataset. Sorting the records and
    serializing them into pages is distributed across all tasks. Only SHA-256 itself can't be
    parallelized, so each series' pages are streamed sequentially through a single hash.
    """
    iso_timestamp = date_format(PREDICTED_AT, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    # The JVM's formatter pads a double with zeros instead of giving its exact digits.
    format_double = pandas_udf(lambda values: values.map("{:.17g}".format), "string")
    line = concat_ws(
        "|",
        PREDICTION_ID,
        replace(iso_timestamp, lit(".000000"), lit("")),
        format_double(COST),
        format_double(ACTUAL),
        "model_version",
    )
    sorted_lines = sort_array(collect_list(struct(RANK, "line")))["line"]
    pages = (
        rank_within_groups(records, [SERIES], RECORD_ORDER)
        .withColumn("line", line)
        .groupBy(SERIES, floor_divide(col(RANK), page_size).alias("page"))
        .agg(
            count("*").alias("lines"),
            array_join(sorted_lines, "\n").cast("binary").alias("text"),
        )
    )
    output_schema = "record_count long, fingerprint string"
    digests = scan_groups(
        pages, [SERIES], ["page"], ["lines", "text"], _hash_pages, output_schema
    )
    empty_defaults = {"record_count": 0, "fingerprint": hashlib.sha256().hexdigest()}
    return (
        deployments.select(SERIES).join(digests, SERIES, "left").fillna(empty_defaults)
    )


def _hash_pages(pages: Iterator[tuple]) -> Iterator[tuple]:
    digest, record_count = hashlib.sha256(), 0
    for line_count, text in pages:
        digest.update(b"\n" + text if record_count else text)
        record_count += line_count
    yield record_count, digest.hexdigest()
