"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``, both long).

    ``root`` is one node of the component.  In each pass every node points to its
    smallest neighbour, if that is smaller.  Pointers are followed to their ends, which
    replace the nodes in all edges, and edges within one node go.  Each pass leaves half
    of the nodes at most.
    """
    edges = cut_lineage(edges.select("a", "b").where("a <> b").distinct())
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("to"))
        # Following the pointers' pointers doubles their reach until all lead to an end.
        moving = True
        while moving:
            to = cut_lineage(to)
            nxt = to.select(F.col("node").alias("to"), F.col("to").alias("next"))
            to = cut_lineage(to.join(nxt, "to").select("node", F.col("next").alias("to"), (F.col("next") < F.col("to")).alias("moved")))
            moving = not to.where("moved").isEmpty()
            to = to.drop("moved")
        if labels is None:
            labels = to.withColumnRenamed("to", "root")
        else:
            moved = to.withColumnRenamed("node", "root")
            labels = (labels.join(moved, "root", "left")
                      .select("node", F.coalesce("to", "root").alias("root")))
        labels = cut_lineage(labels)
        for end in ("a", "b"):
            edges = edges.join(to.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = cut_lineage(edges.select("a", "b").where("a <> b").distinct())
    return labels
