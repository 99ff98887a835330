"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.steps import Steps


def find_connected_components(pairs: DataFrame, steps: Steps) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no output row of their own. The edge count never grows, and the number of iterations
    is roughly logarithmic in the longest path. Iterations use only aggregations and joins, so no
    task collects a node's adjacency list. Each iteration is materialised in ``steps``.
    """
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "root"
    )
    edges = steps.store(pairs.select(*endpoints).filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = steps.store(
            _small_star_step(steps.store(_large_star_step(edges, steps)), steps)
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star_step(edges: DataFrame, steps: Steps) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = steps.join_back(edges, min_by_root, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star_step(edges: DataFrame, steps: Steps) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = steps.join_back(edges, _min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_greater", "end")
    )
    degrees = nodes.groupBy("end").agg(
        F.max("is_greater").alias("hangs"), F.count("*").alias("n")
    )
    return degrees.filter("hangs = 1 AND n > 1").count() == 0
