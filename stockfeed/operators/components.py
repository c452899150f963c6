"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
is logarithmic in the length of the longest chain, and the edge count never grows. Neighbourhoods
are reduced with aggregations and joins, never collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockfeed.operators.skew import skew_aware_join
from stockfeed.storage.workspace import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with its ``component``, the minimum node in it.

    ``input_edges`` must have two non-null columns of the same orderable type.
    """
    pairs = input_edges.toDF("a", "b").where("a != b")
    edges = checkpoint(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(checkpoint(_small_star(edges))))
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").union(roots)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = skew_aware_join(edges, _get_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_aware_join(edges, parents, ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, has_lesser)")
    nodes = endpoints.groupBy("node").agg(
        expr("max(has_lesser) = 1 AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
