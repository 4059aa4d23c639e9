"""Tests for connected components and clustering within buckets."""

import random

from pyspark.sql.functions import lit

from costloom.llm import linking
from costloom.llm.components import connected_components, update_components
from tests.llm.corpora import brute_force_components


def make_edges(spark, edges):
    return spark.createDataFrame(edges, "a long, b long")


def expected_components(edges):
    nodes = {node for edge in edges for node in edge}
    edge_set = set(edges)
    labels = brute_force_components(
        nodes, lambda a, b: (a, b) in edge_set or (b, a) in edge_set
    )
    return sorted((node, label) for node, label in labels.items() if node != label)


def test_handles_shuffled_chain_star_self_loop_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-40, 40), 80)
    star = [(999, leaf) for leaf in range(900, 930)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (500, 500),
        (601, 600),
        (600, 601),
        (601, 600),
    ]
    assert sorted(
        connected_components(make_edges(spark, edges)).collect()
    ) == expected_components(edges)


def test_query_planning_stays_cheap_across_iterations_on_long_chain(spark):
    edges_df = spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    assert connected_components(edges_df).groupBy("component").count().collect() == [
        (0, 5000)
    ]


def test_new_edges_merge_existing_components(spark):
    old_edges = [(5, 6), (6, 7), (2, 9), (20, 21)]
    new_edges = [(7, 9), (30, 21), (41, 40)]
    merged_df = update_components(
        connected_components(make_edges(spark, old_edges)), make_edges(spark, new_edges)
    )
    assert sorted(merged_df.collect()) == expected_components(old_edges + new_edges)


def make_single_bucket(spark, num_nodes):
    constants = {"bucket": 1, "priority": 0, "size": 1, "reach": 1}
    nodes_df = spark.range(num_nodes).toDF("node")
    postings_df = nodes_df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    return postings_df, linking.CandidateFilter(nodes_df, lambda left, right: lit(True))


def test_large_matching_bucket_needs_one_comparison_per_member(spark):
    pair_counts = []

    def match_all(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    components_df = linking.cluster_postings(
        *make_single_bucket(spark, 3000), match_all
    )
    assert sum(pair_counts) == 2999
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 3000)]


def test_large_bucket_with_unmatched_leader_avoids_all_pairs_comparison(spark):
    pair_counts = []

    def match_all_except_leader(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("b < 1999")

    components_df = linking.cluster_postings(
        *make_single_bucket(spark, 2000), match_all_except_leader
    )
    assert sum(pair_counts) < 100 * 2000
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 1999)]


def test_finds_edges_between_non_leaders_in_every_tile(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SIDE", 7)
    components_df = linking.cluster_postings(
        *make_single_bucket(spark, 60), lambda df: df.filter("b - a = 30")
    )
    assert sorted(components_df.collect()) == [(node + 30, node) for node in range(30)]
