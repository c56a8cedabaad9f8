"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.llm.hot_keys import skew_safe_join
from wattcurve.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) edges to the smallest node in its component.

    That node, the ``root``, has no row of its own. The edge count never grows, the iteration count
    is logarithmic in component size, and each step is materialised in the shared directory.
    """
    directed_edges = input_edges.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges = materialize(directed_edges.distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_safe_join(edges, root_neighbours, ["root"], "node", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_safe_join(edges, _min_neighbours(edges), ["node"], "root")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to a single root that has no outgoing edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    role_counts = endpoints.groupBy("id").agg(
        (F.count_if(F.col("end") == 0) + F.max("end")).alias("roles"),
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()
