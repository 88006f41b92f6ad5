"""Connected components of links, with every step a Spark job over the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: (node, component).

    ``links`` has columns a and b.  Every round ties each node's larger
    neighbours to its smallest one, then its smaller neighbours and itself, until
    every node hangs on the smallest of its component.  Neighbour lists are never gathered:
    only their smallest member is.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = materialize(links.filter("a != b").select(larger, smaller).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        spread = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = spread.groupBy("a").agg(F.min("b").alias("least"))
        tied = spread.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        following = materialize(tied.filter("a != b").distinct(), "links")
        settled = following.join(following.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty() \
            and following.groupBy("a").count().filter("count > 1").isEmpty()
        links = following
        if settled:
            roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
