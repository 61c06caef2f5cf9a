"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.frames import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours, larger or not larger than itself, to its smallest neighbour or itself."""
    if larger:
        sided = links.union(links.select("high", "low")).toDF("node", "next")
        smallest = sided.groupBy("node").agg(F.min(F.least("node", "next")).alias("least"))
        moved = sided.where("next > node").join(smallest, "node").select("least", "next")
    else:
        smallest = links.groupBy("high").agg(F.min("low").alias("least"))
        moved = (links.join(smallest, "high")
                 .select("least", F.explode(F.array("low", "high")).alias("next")))
    return moved.toDF("low", "high").where("low < high").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable), for nodes with links.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until
    nothing changes; each round is a pair of joins whose result is written to
    the shared work folder. A link of a node to itself or to null has no effect.
    """
    low, high = links.columns
    links = stored(links.select(F.least(low, high).alias("low"), F.greatest(low, high).alias("high"))
                   .where(f"`{low}` is not null and `{high}` is not null and low < high").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        state = now
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
