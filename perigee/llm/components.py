"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from perigee.operators.joins import join_aggregate
from perigee.session import materialise


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to the minimum node of its connected component.

    The result has `node` and `root` columns and omits the roots themselves. The number of
    iterations is logarithmic in the length of the longest path. No iteration increases the edge
    count or collects a node's neighbours. Each is materialised to shared storage, so losing an
    executor recomputes at most one iteration.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialise(edges.filter(col("node") != col("root")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "links")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (node, down)")
    degrees = nodes.groupBy("node").agg(
        count("*").alias("degree"), F.max("down").alias("down")
    )
    return degrees.filter(col("down") & (col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    joined = join_aggregate(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_aggregate(edges, min_neighbours, ["node"])
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()
