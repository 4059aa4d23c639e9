"""Candidate pair generation and clustering over the buckets of a similarity index.

An index is a table of postings, one per item and bucket:

``bucket``    a numeric blocking key shared by similar items
``node``      the item's ID
``priority``  the item's suitability as the bucket's leader (representative)
``size``      the item's size
``reach``     the maximum size of an item that it can match through this bucket. For a given
              item, this must not increase with the bucket key.

A ``verify`` function takes candidate pairs of nodes ``a`` and ``b`` and returns the true matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from costloom.llm.components import (
    connected_components,
    update_components,
    with_component,
)
from costloom.llm.corpus import materialise, deterministic_uniform
from costloom.operators.joins import join_group_summary
from costloom.operators.partitioning import repartition_for_parallelism

# Large buckets are self-joined in tiles of about TILE_SIDE x TILE_SIDE members.
TILE_SIDE = 256

# Members sampled per bucket in the first round, and the growth factor for each later round.
INITIAL_SAMPLE_SIZE = 32
SAMPLE_GROWTH_FACTOR = 256

PairVerifier = Callable[[DataFrame], DataFrame]


class CandidateFilter(NamedTuple):
    """A cheap prefilter with no false negatives, for buckets with many non-matching pairs.

    ``traits`` has one row of features per ``node``. ``allows`` takes two structs, each containing a
    posting and its features.
    """

    traits: DataFrame
    allows: Callable[[Column, Column], Column]


def cluster_postings(
    postings: DataFrame, candidate_filter: CandidateFilter, verify: PairVerifier
) -> DataFrame:
    """Return the connected components of all matching pairs, without enumerating those pairs.

    Each member is first compared with its bucket's leader, which connects a cluster of
    near-duplicates in linear time. Members outside the bucket's largest component are then compared
    with random samples that grow until they cover the whole bucket, so a pair is skipped only if it
    cannot change the result. An item with many matches finds one in a small sample. Only the
    filtering of non-matching pairs is quadratic.
    """
    members = _assign_bucket_leaders(postings)
    leader_pairs = members.filter(_is_eligible_pair(col("member"), col("leader")))
    components = connected_components(
        verify(_distinct_node_pairs(leader_pairs, "member", "leader"))
    )

    sample_size = INITIAL_SAMPLE_SIZE
    while not members.isEmpty():
        labelled = with_component(
            members.select("bucket", "member", "member.node"), components
        )
        members = _filter_multi_component_buckets(materialise(labelled))
        edges = materialise(
            verify(_cross_component_pairs(members, candidate_filter, sample_size))
        )
        if not edges.isEmpty():
            components = update_components(components, edges)
        members = members.filter(col("members") > sample_size)
        sample_size *= SAMPLE_GROWTH_FACTOR
    return components


def generate_candidate_pairs(
    postings: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Return every pair ``a`` < ``b`` that passes the filters in at least one bucket.

    Use this when the individual pairs are needed, rather than just the components.
    """
    singletons = _assign_bucket_leaders(postings).withColumn(
        "component", col("member.node")
    )
    return _cross_component_pairs(
        _filter_multi_component_buckets(singletons), candidate_filter, math.inf
    )


def _is_eligible_pair(first: Column, second: Column) -> Column:
    sizes_compatible = (first["size"] <= second["reach"]) & (
        second["size"] <= first["reach"]
    )
    return (first["node"] != second["node"]) & sizes_compatible


def _distinct_node_pairs(rows: DataFrame, first: str, second: str) -> DataFrame:
    nodes = col(first)["node"], col(second)["node"]
    return rows.select(least(*nodes).alias("a"), greatest(*nodes).alias("b")).distinct()


def _assign_bucket_leaders(postings: DataFrame) -> DataFrame:
    """Return ``bucket``, ``member`` and ``leader`` for the postings that could produce a match.

    Buckets with identical members are deduplicated, keeping the lowest bucket key.
    """
    rows = postings.select(
        "bucket", struct("priority", "node", "size", "reach").alias("member")
    )
    bucket_stats = rows.groupBy("bucket").agg(
        count("*").alias("members"),
        bit_xor(xxhash64("member.node", "member.priority")).alias("roster"),
        F.max("member").alias("leader"),
        F.min("member.size").alias("least_size"),
        F.max("member.reach").alias("most_reach"),
    )
    distinct_buckets = (
        bucket_stats.filter("members > 1")
        .groupBy("leader.node", "members", "roster")
        .agg(
            F.min(struct("bucket", "leader", "least_size", "most_reach")).alias("first")
        )
        .select("first.*")
    )
    size_filter = "member.reach >= least_size AND member.size <= most_reach"
    members = join_group_summary(rows, distinct_buckets, ["bucket"]).filter(size_filter)
    return materialise(members.select("bucket", "member", "leader"))


def _filter_multi_component_buckets(labelled: DataFrame) -> DataFrame:
    """Return members of buckets with multiple components, flagging those ``inside`` the largest."""
    multi_component_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            F.max(struct("count", "component")).alias("main"),
        )
        .withColumn("outsiders", col("members") - col("main.count"))
        .filter("outsiders > 0")
    )
    members = join_group_summary(
        labelled.select("bucket", "member", "component"),
        multi_component_buckets,
        ["bucket"],
    )
    in_largest_component = col("component") == col("main.component")
    return materialise(members.withColumn("inside", in_largest_component).drop("main"))


def _cross_component_pairs(
    members: DataFrame, candidate_filter: CandidateFilter, sample_size: float
) -> DataFrame:
    """Return candidate pairs whose nodes belong to different components.

    Members outside each bucket's largest component are paired with a sample of about
    ``sample_size`` of the bucket's members.
    """
    tile_counts = {
        "row": ceil(col("outsiders") / TILE_SIDE),
        "column": ceil(least("members", lit(sample_size)) / TILE_SIDE),
    }

    def assign_tiles(
        rows: DataFrame, hash_axis: str, replicate_axis: str, alias: str
    ) -> DataFrame:
        with_features = rows.select("*", "member.node").join(
            candidate_filter.traits, "node"
        )
        replicated = with_features.select(
            "bucket",
            pmod(F.hash("member.node"), tile_counts[hash_axis]).alias(hash_axis),
            explode(
                sequence(lit(0).cast("long"), tile_counts[replicate_axis] - 1)
            ).alias(replicate_axis),
            struct(
                "member.*", "component", *candidate_filter.traits.drop("node").columns
            ).alias(alias),
        )
        return repartition_for_parallelism(replicated, "bucket", *tile_counts)

    is_sampled = deterministic_uniform("member.node") * col("members") <= sample_size
    pairs = assign_tiles(
        members.filter("NOT inside"), "row", "column", "outsider"
    ).join(
        assign_tiles(members.filter(is_sampled), "column", "row", "partner"),
        ["bucket", *tile_counts],
    )
    left, right = col("outsider"), col("partner")
    is_cross_component = left["component"] != right["component"]
    candidates = pairs.filter(
        is_cross_component
        & _is_eligible_pair(left, right)
        & candidate_filter.allows(left, right)
    )
    return _distinct_node_pairs(candidates, "outsider", "partner")
