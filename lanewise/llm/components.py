"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.plans_support import materialize


def _state(links: DataFrame) -> tuple[int, int]:
    """Size and content hash of a table of distinct links, whatever their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `least`, the smallest node reachable, for every linked node but that one.

    `links` has two columns of ids; their direction, repeats and links of a node to
    itself don't matter.  Each round hangs all larger neighbours of a node on its
    smallest one, then a node's smaller neighbours, until every component is a
    star around its smallest node.  The rounds needed grow with the logarithm of
    the number of nodes.
    """
    one, other = (F.col(name) for name in links.columns)
    links = materialize(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("least")).where("node > least").distinct())
    before = None
    while (state := _state(links)) != before and state[0]:
        before = state
        both = links.unionAll(links.select("least", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        large = both.join(least, "node").where("next > node").select(F.col("next").alias("node"), F.least("node", "least").alias("least")).distinct()
        least = large.groupBy("node").agg(F.min("least").alias("root"))
        small = large.join(least, "node")
        hung = small.select("node", F.col("root").alias("least")).unionAll(small.where("least > root").select(F.col("least").alias("node"), F.col("root").alias("least")))
        links = materialize(hung.distinct())
    return links
