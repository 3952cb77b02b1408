"""Connected components by the alternating large-star and small-star steps of Kiveris et al."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    posexplode,
)

from ratelab.llm import scratch


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges ``(a, b)``.

    Roots have no row of their own. Each iteration is materialized, and a node's neighbours are
    never collected into a single task.
    """
    edges = _orient_edges(pairs, "a", "b").distinct()
    while True:
        edges = scratch.materialize(edges, "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _orient_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.filter(col(a) != col(b)).select(
        greatest(a, b).alias("node"), least(a, b).alias("root")
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = scratch.skew_aware_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = scratch.skew_aware_join(edges, _smallest_neighbours(edges), ["node"])
    endpoints = joined.select(explode(array("node", "root")).alias("end"), "smallest")
    return _orient_edges(endpoints, "end", "smallest").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no node with a root is itself a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    counts = endpoints.groupBy("end").agg(
        (F.sum(1 - col("is_root")) + F.max("is_root")).alias("n")
    )
    return counts.filter("n > 1").count() == 0
