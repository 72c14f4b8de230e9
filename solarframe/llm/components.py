"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarframe.llm.stage import stored

#: Links in each file that a pass writes, once there are many; a pass writes a few files in any case.
LINKS_PER_FILE = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a`` and ``b``, longs).

    The component is its smallest node. Each pass links every node to the smallest neighbour it knows
    (large star, then small star), until the graph is a star around each component's smallest node, after
    a number of passes that grows with the logarithm of the longest path. Links stay distributed, and a
    node with very many links costs rows, not one large group. Links of a node to itself, repeated links
    and nulls don't matter.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38)"))).first()
        if state == before:
            return stars.union(stars.select("low", "low").distinct()).toDF("node", "component")
        before = state
        ways = stars.union(stars.select("low", "node")).toDF("hub", "other")
        hubs = ways.groupBy("hub").agg(F.least(F.min("other"), "hub").alias("low"))
        large = ways.where("other > hub").join(hubs, "hub").select(F.col("other").alias("node"), "low")
        lowest = large.groupBy("node").agg(F.min("low").alias("to"))
        small = large.join(lowest, "node").where("low <> to").select(F.col("low").alias("node"), F.col("to").alias("low"))
        files = 16 + before[0] // LINKS_PER_FILE
        stars = stored(small.union(lowest).distinct().coalesce(files), "links")
