"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cashweir.operators.skew import salted_lookup_join
from cashweir.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two integer columns. The number of steps is logarithmic in the component size. Each step uses
    an aggregation and a salted join to avoid skew from high-degree nodes, and is materialized to shared storage.
    """
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = materialize(directed_edges.where(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = salted_lookup_join(
        edges, min_neighbours, "root", spread_by="node", how="left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = salted_lookup_join(
        edges, _min_neighbours(edges), "node", spread_by="root"
    )
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        bool_or(col("end") == 0).alias("points"), count("*").alias("degree")
    )
    return degrees.where(col("points") & (col("degree") > 1)).count() == 0
