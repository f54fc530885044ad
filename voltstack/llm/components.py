"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.llm.storage import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Re-attach each node's neighbours to the smallest node around it.

    ``larger`` moves the neighbours above the node, otherwise the node and those below it.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    # The smallest neighbour is gathered with map-side sums; a node with very many
    # neighbours meets its one row in a join, which adaptive execution can split.
    moved = near.join(least, "a").select(F.col("b").alias("x"), "m", F.lit(larger).alias("up"), F.col("a").alias("n"))
    moved = moved.where("x > n").select("x", "m") if larger else moved.select("x", "m").unionByName(
        least.select(F.col("a").alias("x"), "m")
    )
    return moved.where("x <> m").select(F.col("x").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type; the result has ``node`` and ``root``.
    Links are re-attached to ever smaller nodes until every component is a star, in a
    number of passes that grows with the logarithm of the longest chain. Each pass is
    written to shared storage. Self links and repeated links do no harm; nodes without a
    link to another node do not appear.
    """
    a, b = links.columns
    now = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    now = written(now.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).alias("mark")
    seen = now.agg(mark).first()
    while True:
        now = written(_star(_star(now, larger=True), larger=False), "links")
        after = now.agg(mark).first()
        if after == seen:
            break
        seen = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
