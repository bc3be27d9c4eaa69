"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from barloom.operators.skew import join_side_table
from barloom.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    joined = join_side_table(edges, min_neighbours, ["root"], "left")
    return materialize(joined.select("node", coalesce("lowest", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_side_table(edges, min_neighbours, ["node"])
        .select(source, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another root."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(1), "root", lit(0)).alias("end", "is_node")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("has_root"), count("*").alias("degree")
    )
    return degrees.where((col("has_root") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (node, root) for every non-root node, where root is the smallest node in its component.

    The number of iterations grows logarithmically with component size rather than with path length.
    A node's neighbours are only aggregated, never collected into a single task.
    """
    endpoints = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("root"),
    ]
    edges = materialize(
        input_edges.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
