"""Build, serialize and parse training profiles: JSON documents of a model's input distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    forall,
    get,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from costloom.functions.json_values import (
    as_integer,
    as_number,
    as_double_array,
    is_object,
    get_json_field,
    parse_json_object,
)
from costloom.functions.numeric import all_of, is_finite, population_std
from costloom.monitoring.binning import (
    BIN,
    array_sum,
    count_bins,
    collect_bin_counts,
    share_in_bin,
)
from costloom.operators.joins import join_group_summary
from costloom.operators.projection import with_columns_once
from costloom.operators.quantiles import compute_distinct_deciles
from costloom.schemas import COST, SERIES
from costloom.session import checkpointed
from costloom.sources.store import StoredTable

PROFILE = "reference_profile"

# Defaults for new profiles, also used as fallbacks when a profile's setting is not numeric.
SCHEMA_VERSION = "1.0"
MINIMUM_SAMPLES = 30
PSI_THRESHOLDS = {"moderate": 0.10, "significant": 0.25}

MODEL_IDENTITY_FIELDS = ("registered_model", "model_alias", "model_version")
REQUIRED_SECTIONS = (
    "schema_version",
    "minimum_production_samples",
    "psi_thresholds",
    "features",
)
STATISTICS = (
    "training_sample_count",
    "minimum",
    "maximum",
    "mean",
    "standard_deviation",
)
SUM_TOLERANCE = 1e-5


def parse_profiles(deployments: DataFrame, feature: str = COST) -> DataFrame:
    """Parse each deployment's profile and report its first validation failure in ``problem``.

    Valid profiles include the feature's bin ``edges`` and ``expected`` proportions, and the
    ``minimum_samples``, ``moderate`` and ``significant`` settings.
    """
    document = col("document")
    edges = col("edges")
    expected = col("expected")
    feature_profile = get_json_field(document, "features", feature)
    parsed_df = with_columns_once(deployments, {"document": parse_json_object(PROFILE)})
    bins_df = with_columns_once(
        parsed_df,
        {
            "edges": as_double_array(
                get_json_field(feature_profile, "internal_bin_edges")
            ),
            "expected": as_double_array(
                get_json_field(feature_profile, "expected_bin_proportions")
            ),
        },
    )

    has_sections = all_of(
        get_json_field(document, name).isNotNull() for name in REQUIRED_SECTIONS
    )
    matches_model = all_of(
        get_json_field(document, name).cast("string").eqNullSafe(col(name))
        for name in ("registered_model", "model_version")
    )
    has_valid_bins = (
        forall(edges, is_finite)
        & (edges == sort_array(array_distinct(edges)))
        & (size(expected) == size(edges) + 1)
        & (F.abs(array_sum(expected) - 1) <= SUM_TOLERANCE)
    )
    problem = (
        when(col(PROFILE).isNull(), "missing_profile")
        .when(document.isNull(), "unreadable_profile")
        .when(
            ~(has_sections & is_object(get_json_field(document, "features"))),
            "missing_sections",
        )
        .when(~matches_model, "model_mismatch")
        .when(~is_object(feature_profile), "missing_feature")
        .when(~has_valid_bins.eqNullSafe(True), "bad_bins")
    )

    def get_setting(default: float, *keys: str) -> Column:
        return coalesce(as_number(get_json_field(document, *keys)), lit(default))

    return with_columns_once(bins_df, {"problem": problem}).select(
        SERIES,
        "model_version",
        "problem",
        edges,
        expected,
        as_integer(get_json_field(feature_profile, "training_sample_count")).alias(
            "training_sample_count"
        ),
        get_setting(MINIMUM_SAMPLES, "minimum_production_samples").alias(
            "minimum_samples"
        ),
        *[
            get_setting(threshold, "psi_thresholds", name).alias(name)
            for name, threshold in PSI_THRESHOLDS.items()
        ],
    )


def get_valid_profiles(deployments: DataFrame) -> DataFrame:
    """Return the valid profiles, checkpointed so that they are parsed only once."""
    valid_df = parse_profiles(deployments).filter(col("problem").isNull())
    return checkpointed(valid_df.drop("problem", "training_sample_count"))


def validate_deployment_profiles(deployments: DataFrame) -> DataFrame:
    """Report whether each deployment's profile is usable for drift monitoring, and if not, why."""
    is_usable = col("problem").isNull()
    return parse_profiles(deployments).select(
        SERIES,
        is_usable.alias("usable"),
        "problem",
        when(is_usable, size("expected")).alias("bin_count"),
        when(is_usable, col("training_sample_count")).alias("reference_sample_count"),
    )


def build_profiles(df: DataFrame, features: Sequence[str] = (COST,)) -> DataFrame:
    """Compute ``STATISTICS``, decile ``edges`` and bin proportions per series and feature.

    Features with fewer than ``MINIMUM_SAMPLES`` finite values are skipped. A near-constant feature
    gets one narrow bin around its mean instead of deciles.
    """
    keys, value = [SERIES, "feature"], col("value")
    df = checkpointed(df.select(SERIES, *features))
    feature_values = df.unpivot(SERIES, list(features), "feature", "value").filter(
        is_finite(value)
    )

    deciles, mean = col("deciles"), col("mean")
    margin = greatest(0.01 * F.abs(mean), lit(1e-6))
    edges = when(size(deciles) >= 3, F.slice(deciles, 2, size(deciles) - 2)).otherwise(
        array(mean - margin, mean + margin)
    )
    agg_exprs = (
        count("*"),
        F.min(value),
        F.max(value),
        avg(value),
        population_std(value),
    )
    statistics = [expr.alias(name) for name, expr in zip(STATISTICS, agg_exprs)]
    summaries = checkpointed(
        compute_distinct_deciles(feature_values, keys, "value", *statistics)
        .filter(col("training_sample_count") >= MINIMUM_SAMPLES)
        .select(*keys, *STATISTICS, edges.alias("edges"))
    )
    bin_counts = count_bins(
        join_group_summary(feature_values, summaries.select(*keys, "edges"), keys),
        keys,
        value,
    )
    proportions = transform(sequence(lit(0), size("edges")), share_in_bin)
    return summaries.join(collect_bin_counts(bin_counts, keys), keys).select(
        *summaries.columns, proportions.alias("expected")
    )


def explode_profile_bins(profiles: DataFrame) -> DataFrame:
    """Explode profiles into one row per bin. The outermost edges are null, meaning unbounded."""
    index = col(BIN)
    return profiles.select(
        "*", posexplode("expected").alias(BIN, "expected_proportion")
    ).withColumns(
        {"lower_edge": get("edges", index - 1), "upper_edge": get("edges", index)}
    )


def build_profile_documents(profiles: DataFrame, manifests: DataFrame) -> DataFrame:
    """Build one profile document per series, with a column for each section.

    ``manifests`` provides each series' ``registered_model``, ``model_alias`` and ``model_version``.
    """
    feature_profile = struct(
        lit("float64").alias("dtype"),
        *STATISTICS,
        col("edges").alias("internal_bin_edges"),
        col("expected").alias("expected_bin_proportions"),
    )
    features_df = profiles.groupBy(SERIES).agg(
        map_from_entries(
            sort_array(collect_list(struct("feature", feature_profile)))
        ).alias("features")
    )
    thresholds = struct(
        *[lit(threshold).alias(name) for name, threshold in PSI_THRESHOLDS.items()]
    )
    return manifests.join(features_df, SERIES).select(
        SERIES,
        lit(SCHEMA_VERSION).alias("schema_version"),
        *MODEL_IDENTITY_FIELDS,
        lit(MINIMUM_SAMPLES).alias("minimum_production_samples"),
        thresholds.alias("psi_thresholds"),
        "features",
    )


def serialize_profiles(documents: DataFrame) -> DataFrame:
    """Serialize :func:`build_profile_documents` output to JSON.

    Returns ``series_id`` and the JSON string ``reference_profile``.
    """
    profile_json = to_json(struct(*documents.drop(SERIES).columns), {"pretty": "true"})
    return documents.select(SERIES, profile_json.alias(PROFILE))


def get_profiles_table(
    spark: SparkSession, output_dir: str, as_files: bool = False
) -> StoredTable:
    """Return the table of exported profiles, stored as JSON Lines that include the series ID.

    With ``as_files``, the table is instead partitioned by series with one multi-line JSON file per
    partition, which is more convenient for a small number of series.
    """
    if as_files:
        return StoredTable(
            spark, f"{output_dir}/profile_files", (), "text", partition_by=[SERIES]
        )
    return StoredTable(spark, f"{output_dir}/profiles", file_format="json")
