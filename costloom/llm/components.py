"""Connected components of a graph, implemented with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from costloom.operators.joins import join_group_summary
from costloom.session import make_scratch_path


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable over edges ``a`` - ``b``.

    The root (smallest node) of each component is omitted; see :func:`with_component`.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star, which takes a logarithmic number of iterations even for chains. Neighbours are aggregated
    to their minimum rather than collected, so nodes may have any degree.
    """
    edges_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges_df = _truncate_lineage(edges_df.filter("node != other"))
    while not _is_star_forest(edges_df):
        edges_df = _truncate_lineage(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("other", "component")


def with_component(
    df: DataFrame,
    components_df: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    """Add the component ID of ``node_col`` as ``output_col``, defaulting to the node's own ID."""
    joined_df = join_group_summary(
        df,
        components_df.select("node", "component").toDF(node_col, output_col),
        [node_col],
        "left",
    )
    return joined_df.withColumn(output_col, coalesce(output_col, node_col))


def update_components(components_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Incrementally update the components with new edges, searching only the contracted graph."""
    endpoints_df = with_component(
        with_component(pairs_df, components_df, "a", "from"), components_df, "b", "to"
    )
    merges_df = connected_components(
        endpoints_df.select("from", "to").toDF("a", "b").distinct()
    )
    relabelled_df = with_component(components_df, merges_df, "component", "merged")
    return _truncate_lineage(merges_df.union(relabelled_df.select("node", "merged")))


def _truncate_lineage(edges_df: DataFrame) -> DataFrame:
    """Truncate the lineage by writing to Parquet in the shared scratch directory and reading it back.

    A checkpoint would preserve Spark's size estimate, which each iteration raises to the fourth
    power, until query planning spends minutes multiplying huge integers.
    """
    spark = edges_df.sparkSession
    path = make_scratch_path(spark, "edges")
    edges_df.write.parquet(path)
    return spark.read.schema(edges_df.schema).parquet(path)


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges_df.select(inline(array(struct("node", "other"), reversed_edge)))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    edges_by_node = _symmetrize_edges(edges_df).groupBy("node")
    is_unconverged = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        edges_by_node.agg(is_unconverged.alias("untidy")).filter("untidy").count() == 0
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("other").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "other")
    joined_df = join_group_summary(edges_df, min_neighbours_df, ["other"], "left")
    return joined_df.select("node", coalesce("smallest", "other").alias("other"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined_df = join_group_summary(edges_df, _min_neighbours(edges_df), ["node"])
    new_edges_df = joined_df.select(explode(array("node", "other")), "smallest").toDF(
        "node", "other"
    )
    return new_edges_df.filter("node != other").distinct()
