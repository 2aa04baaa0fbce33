"""Connected components using alternating large-star/small-star steps (Kiveris et al., SoCC 2014).

A chain of n edges takes about log n iterations. Each step is a map-side minimum and a join, so no
task holds a node's full adjacency list, and skew join handling splits a high-degree node's edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gridtally.sources.scratch import Materializer, materialize


def group_by_shared_attributes(
    df: DataFrame, id_col: str, attribute_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the smallest id reachable from each row's id through shared attribute values.

    Two ids are connected if they have the same non-null value in one of `attribute_cols`.
    Each is linked only to the smallest id with that value, which avoids generating all pairs.
    `df` is scanned several times and should be materialized.
    """
    attributes = df.unpivot(id_col, list(attribute_cols), "_kind", "_mark").dropna()
    min_ids = attributes.groupBy("_kind", "_mark").agg(F.min(id_col).alias("low"))
    edges = attributes.join(min_ids, ["_kind", "_mark"]).select(
        col(id_col).alias("high"), "low"
    )
    roots = connected_components(edges).toDF(id_col, output_col)
    return df.join(roots, id_col, "left").withColumn(
        output_col, coalesce(output_col, id_col)
    )


def connected_components(
    pairs: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest reachable node.

    The component roots themselves are omitted. `materializer` persists edges between iterations.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materializer(edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materializer(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_get_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.where((col("is_high") == 1) & (col("links") > 1)).isEmpty()
