"""Model bundles: deployable artifacts stored in one folder per series and version.

A bundle contains ``deployment_manifest.json`` and, usually, ``model.json`` and
``reference_profile.json``. The manifest is written last and acts as the commit marker: a folder
without one is not a bundle. The series comes from the parent ``series_id=N`` folder and defaults
to 0.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    desc,
    format_string,
    from_json,
    greatest,
    isnull,
    json_object_keys,
    lit,
    map_from_arrays,
    regexp_extract,
    sha2,
    struct,
    to_json,
    transform,
    when,
)

from costloom.errors import DataQualityError
from costloom.functions.numeric import finite_or_null
from costloom.models.linear import predict_linear
from costloom.monitoring import profiles
from costloom.monitoring.profiles import PROFILE
from costloom.operators.ordering import top_n_per_group
from costloom.operators.partitioning import repartition_for_parallelism
from costloom.schemas import SERIES, TABLE_SCHEMAS
from costloom.serving.requests import FORECAST_HORIZON
from costloom.session import checkpointed
from costloom.sources.files import qualify_path, require_path
from costloom.sources.folders import arrow_file_system, decoded_path

MODEL_FILE = "model.json"
PROFILE_FILE = "reference_profile.json"
MANIFEST_FILE = "deployment_manifest.json"
VERSION_KEYS = (SERIES, "model_version")

# Cost index used as the input when smoke-testing a newly loaded model.
SMOKE_TEST_COST = 24.397998

_BUNDLE_FILES = (MODEL_FILE, PROFILE_FILE, MANIFEST_FILE)
_MODEL_SCHEMA = "intercept double, slope double"
_MANIFEST_SCHEMA = (
    "registered_model string, alias string, model_version string, input_schema string, "
    "output string, production_test_mae double, forecast_horizon string"
)
_REQUIRED_FIELDS = (*profiles.MODEL_IDENTITY_FIELDS, "input_features", "output_name")


def with_rebuilt_profiles(
    deployments: DataFrame, training_rows: DataFrame
) -> DataFrame:
    """Rebuild each reference profile from ``training_rows``, or set it to null if too few exist."""
    documents = profiles.build_profile_documents(
        profiles.build_profiles(training_rows), deployments
    )
    return deployments.drop(PROFILE).join(
        profiles.serialize_profiles(documents), SERIES, "left"
    )


def export_bundles(deployments: DataFrame, folder: str) -> DataFrame:
    """Write one bundle per row on the executors and return each row's ``export_status``.

    The status is ``written``, ``exists`` (the existing bundle is not overwritten) or
    ``no_version``.
    """
    root_uri = qualify_path(deployments.sparkSession, folder)
    file_system, base_path = arrow_file_system(root_uri)
    file_system.create_dir(base_path)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statuses = [
                (
                    _write_bundle(
                        file_system, f"{base_path}/{row['place']}", row["texts"]
                    )
                    if row["model_version"]
                    else "no_version"
                )
                for row in batch.to_pylist()
            ]
            versions = batch.select(list(VERSION_KEYS))
            yield versions.append_column(
                "export_status", pa.array(statuses, pa.string())
            )

    model_json = _to_pretty_json(col("intercept"), col("slope"))
    file_contents = array(model_json, PROFILE, _build_manifest()).alias("texts")
    bundles = repartition_for_parallelism(
        deployments.select(*VERSION_KEYS, _bundle_path(), file_contents), *VERSION_KEYS
    )
    schema = "series_id long, model_version string, export_status string"
    return checkpointed(bundles.mapInArrow(write_batches, schema))


def _bundle_path() -> Column:
    """Return a bundle's relative path, hashing versions that are not safe file names."""
    version = col("model_version")
    safe_name = when(version.rlike(r"\A[0-9a-z_.-]{1,60}\z"), version).otherwise(
        sha2(version, 256)
    )
    return format_string("series_id=%d/version=%s", col(SERIES), safe_name).alias(
        "place"
    )


def _to_pretty_json(*fields: Column) -> Column:
    return to_json(struct(*fields), {"pretty": "true", "ignoreNullFields": "false"})


def _build_manifest() -> Column:
    feature_names = array_distinct(array_compact("input_features"))
    return _to_pretty_json(
        col("registered_model"),
        col("model_alias").alias("alias"),
        col("model_version"),
        map_from_arrays(
            feature_names, transform(feature_names, lambda _: lit("float64"))
        ).alias("input_schema"),
        col("output_name").alias("output"),
        finite_or_null("production_test_mae").alias("production_test_mae"),
        lit(FORECAST_HORIZON).alias("forecast_horizon"),
    )


def _write_bundle(
    file_system: fs.FileSystem, folder: str, file_contents: list[str | None]
) -> str:
    if file_system.get_file_info(f"{folder}/{MANIFEST_FILE}").is_file:
        return "exists"
    file_system.create_dir(folder)
    for file_name, content in zip(_BUNDLE_FILES, file_contents):
        if content is not None:
            temp_path = f"{folder}/_{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.encode())
            file_system.move(temp_path, f"{folder}/{file_name}")
    return "written"


def load_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Load every ``bundle`` under a folder, with its deployment columns and forecast horizon.

    Without a model file, ``intercept`` and ``slope`` fall back to the manifest and then to the
    persistence baseline. An unreadable or incomplete manifest or model file raises an error,
    whereas an invalid profile is left for deployment validation to report.
    """
    require_path(spark, folder, "The folder of bundles")
    files = spark.read.text(
        folder,
        wholetext=True,
        pathGlobFilter=f"{{{','.join(_BUNDLE_FILES)}}}",
        recursiveFileLookup=True,
    ).withColumn("path", decoded_path())

    def get_content(file_name: str) -> Column:
        return F.max(when(col("path").endswith(file_name), col("value")))

    def parse_coefficient(name: str, default: float) -> Column:
        fallback = coalesce(
            from_json(get_content(MANIFEST_FILE), _MODEL_SCHEMA)[name], lit(default)
        )
        model_value = from_json(get_content(MODEL_FILE), _MODEL_SCHEMA)[name]
        return (
            when(get_content(MODEL_FILE).isNull(), fallback)
            .otherwise(model_value)
            .alias(name)
        )

    series_id = regexp_extract("bundle", r"/series_id=(-?\d+)/", 1).try_cast("long")
    bundles = checkpointed(
        files.groupBy(regexp_extract("path", r"\A.*/", 0).alias("bundle"))
        .agg(
            bool_or(col("path").endswith(MANIFEST_FILE)).alias("is_bundle"),
            from_json(get_content(MANIFEST_FILE), _MANIFEST_SCHEMA).alias("manifest"),
            get_content(PROFILE_FILE).alias(PROFILE),
            parse_coefficient("intercept", 0.0),
            parse_coefficient("slope", 1.0),
        )
        .filter("is_bundle")
        .select(
            "bundle",
            series_id.alias(SERIES),
            PROFILE,
            "intercept",
            "slope",
            "manifest.*",
        )
        .withColumn("input_features", json_object_keys("input_schema"))
        .withColumnsRenamed({"alias": "model_alias", "output": "output_name"})
        .fillna({SERIES: 0})
    )
    is_invalid = greatest(*map(isnull, [*_REQUIRED_FIELDS, "intercept", "slope"]))
    if invalid_row := bundles.filter(is_invalid).select("bundle").first():
        raise DataQualityError(
            f"The bundle {invalid_row.bundle} has no complete manifest and model"
        )
    return bundles


def read_latest_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' highest-version bundle, in the schema of the deployments table."""
    newest_first = [col("model_version").try_cast("long").desc(), desc("bundle")]
    latest_bundles = top_n_per_group(
        load_bundles(spark, folder), [SERIES], newest_first, 1
    )
    return latest_bundles.to(TABLE_SCHEMAS["deployments"])


def export_and_verify(deployments: DataFrame, folder: str) -> DataFrame:
    """Export the deployments, then load, validate and smoke-test each bundle as on deployment."""
    statuses = export_bundles(deployments, folder)
    loaded = load_bundles(deployments.sparkSession, folder).join(
        statuses, list(VERSION_KEYS)
    )
    validated = loaded.join(profiles.validate_deployment_profiles(loaded), SERIES)
    return (
        deployments.select(SERIES)
        .join(validated, SERIES, "left")
        .select(
            SERIES,
            col("bundle").isNotNull().alias("exported"),
            *_REQUIRED_FIELDS,
            "production_test_mae",
            "forecast_horizon",
            "problem",
            "bin_count",
            "reference_sample_count",
            finite_or_null(predict_linear(lit(SMOKE_TEST_COST))).alias(
                "test_prediction"
            ),
            "export_status",
        )
    )
