"""Who works with whom: groups of people who keep making films together, and how central each person is."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.operators.solver import solve
from reelsync.sinks import kept

# A mining task holds the trees of its share of the people in memory, so their number follows the documents.
DOCUMENTS_PER_TASK = 5_000


def people_of(docs: DataFrame) -> DataFrame:
    """One row per document and person: the distinct non-null names in its cast and directors."""
    none = F.array().cast("array<string>")
    names = F.array_union(F.coalesce("cast", none), F.coalesce("directors", none))
    return docs.select(F.col("_id").alias("document"), F.explode(names).alias("person")).where("person is not null")


def frequent_groups(members: DataFrame, least: int) -> DataFrame:
    """Groups of two or more people who share at least ``least`` documents, with the number of these documents.

    ``members`` has distinct columns document and person. A group is left out if
    a further person is in all its documents. People with exactly the same
    documents are taken as one from the start, as no such group can part them;
    this keeps the mining small where a whole crew always works together.
    """
    marks = [F.sum(F.xxhash64("document", F.lit(seed)).cast("decimal(38,0)")).alias(f"mark{seed}") for seed in (1, 2)]
    people = members.groupBy("person").agg(F.count(F.lit(1)).alias("n"), *marks).where(F.col("n") >= least)
    crews = kept(people.groupBy("n", "mark1", "mark2").agg(F.sort_array(F.collect_list("person")).alias("people"))
                  .withColumn("crew", F.col("people")[0]), "crews")
    # one member stands for each crew
    baskets = kept(members.join(crews.select(F.col("crew").alias("person")), "person")
                    .groupBy("document").agg(F.collect_list("person").alias("crews")), "baskets")
    total = baskets.count()
    if not total:
        return crews.select("people", F.col("n").alias("documents")).limit(0)
    mined = FPGrowth(itemsCol="crews", minSupport=max(0.0, (least - 0.5) / total),
                     numPartitions=math.ceil(total / DOCUMENTS_PER_TASK)).fit(baskets).freqItemsets
    sets = kept(mined.select(F.sort_array("items").alias("crews"), F.col("freq").alias("documents")), "sets")
    # a set is complete unless one more crew leaves its number of documents as it is
    smaller = sets.where(F.size("crews") > 1).select(
        F.explode(F.transform("crews", lambda crew: F.array_remove("crews", crew))).alias("crews"), "documents").distinct()
    complete = sets.join(smaller, ["crews", "documents"], "left_anti").withColumn("set", F.monotonically_increasing_id())
    complete = kept(complete, "complete")
    named = complete.select("set", "documents", F.explode("crews").alias("crew")).join(crews.select("crew", "people"), "crew")
    return (named.groupBy("set", "documents").agg(F.sort_array(F.flatten(F.collect_list("people"))).alias("people"))
            .where(F.size("people") > 1).select("people", "documents"))


def centrality(members: DataFrame, follow: float = 0.85, accuracy: float = 1e-7) -> DataFrame:
    """The long-run share of steps that a random walk over shared documents spends at each person.

    ``members`` has distinct columns document and person. With probability
    ``follow`` a step leads to a random person of a random document of the
    current one, else to anybody. Divided by each person's documents, the scores
    solve a symmetric system; its products are passed through the documents, so
    pairs of people are never formed.
    """
    sizes = members.groupBy("document").agg(F.count(F.lit(1)).alias("size"))
    links = kept(members.join(sizes.hint("rebalance"), "document"), "links")
    people = kept(links.groupBy("person").agg(F.count(F.lit(1)).alias("documents")), "people")
    everyone = max(people.count(), 1)

    def times(scores: DataFrame) -> DataFrame:
        shares = links.join(scores.select("person", "p").hint("rebalance"), "person").groupBy("document", "size").agg(
            (F.sum("p") / F.col("size")).alias("share"))
        reached = links.join(shares.select("document", "share").hint("rebalance"), "document").groupBy("person").agg(
            F.sum("share").alias("reached"))
        return scores.join(reached, "person").withColumn("q", F.col("scale") * F.col("p") - follow * F.col("reached")).drop("reached")

    system = people.select("person", F.col("documents").cast("double").alias("scale"), F.lit((1 - follow) / everyone).alias("r"))
    return solve(system, times, accuracy).select(
        "person", F.col("scale").cast("bigint").alias("documents"), (F.col("scale") * F.col("x")).alias("score"))
