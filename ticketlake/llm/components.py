"""Connected components of a large graph, as repeated joins.

Each round points every node at the smallest neighbour it knows, first for
larger and then for smaller neighbours, until each component is a star around
its smallest node.  The number of rounds grows with the logarithm of the
longest path, and no node's neighbours are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.sources.tables import work_path


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    ``edges`` has two columns of one type.  Loops and repeated edges are
    allowed; nodes without an edge to another node are left out, and so are
    edges with a NULL end.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    pairs = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    while True:
        path = work_path(spark, "components")
        pairs.write.parquet(path)
        pairs = spark.read.parquet(path)
        if _are_stars(pairs):
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        pairs = _towards_smaller(_towards_larger(pairs))


def _are_stars(pairs: DataFrame) -> bool:
    """Whether each node either is a smallest node or points at one, and at nothing else."""
    ends = pairs.select(F.col("u").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("target"))
    ends = ends.unionByName(pairs.select(F.col("v").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("target")))
    nodes = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("target").alias("target"))
    return nodes.agg(F.count_if(F.col("points") + F.col("target") > 1)).first()[0] == 0


def _towards_larger(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour, or to itself."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least"))
    moved = pairs.select(F.col("v").alias("u"), F.col("u").alias("larger")).join(least, "u")
    return moved.select(F.col("larger").alias("u"), F.least("u", "least").alias("v"))


def _towards_smaller(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    moved = pairs.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.withColumnRenamed("least", "v")).distinct()
