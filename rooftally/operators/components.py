"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It never increases
the edge count, roughly halves path lengths in each iteration, and needs only each node's minimum neighbour, which is
an aggregation. As a result, neither long paths nor nodes with millions of edges are concentrated in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.groups import lookup_join
from rooftally.sources.folders import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = lookup_join(
        edges, _get_min_parents(edges).withColumnRenamed("child", "parent"), ["parent"]
    )
    return joined.selectExpr(
        "child", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and reattach its other parents to that one."""
    joined = lookup_join(edges, _get_min_parents(edges), ["child"])
    updated_edges = joined.selectExpr(
        "if(parent = lowest, child, parent) AS child",
        "lowest AS parent",
        "moved OR parent != lowest AS moved",
    )
    return updated_edges.groupBy("child", "parent").agg(F.max("moved").alias("moved"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the minimum node in its component, given edges from a ``child`` to a smaller ``parent``.

    These root nodes appear only as parents in the result.
    """
    edges = materialize(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
