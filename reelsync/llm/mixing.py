"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis-Spirakis): the documents with the smallest keys of a source are a
weighted sample. A source's budget is spent on complete epochs first; the rest
goes to the head of its documents in key order, up to the point where the sum
of sizes comes nearest to the budget.

That point is found without sorting a source as a whole: sizes are summed per
source and key range, and only the range in which the budget ends is sorted.
Ranges grow with the keys, so that each holds under 1% of a source's documents,
whatever their weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.llm.frames import stored

WORD = r"[^ \t-\r]+"
SYMBOL = r"[#*$%&|<>]"
RANGES_PER_DOUBLING = 64


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def quality_weight(text: str = "text") -> Column:
    """Between 0.1 and 1: less for texts with more symbols than words."""
    symbols = F.coalesce(F.regexp_count(F.col(text), F.lit(SYMBOL)), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - symbols / F.greatest(word_count(text), F.lit(1)))


def sampling_key(identity: Column, weight: Column, seed: int) -> Column:
    """-ln(u) / weight, with u uniform in (0, 1] and fixed by the identity and the seed."""
    draw = F.shiftrightunsigned(F.xxhash64(identity, F.lit(seed)), 11)
    return -F.log((draw + 1) / F.lit(float(1 << 53))) / weight


def key_range(key: Column) -> Column:
    """The number of the range a key lies in, with RANGES_PER_DOUBLING ranges from any key to its double."""
    return F.floor(F.log2(F.greatest(key, F.lit(2.0 ** -60))) * RANGES_PER_DOUBLING)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                   max_epochs: float = 3.0) -> DataFrame:
    """Target size per source, from columns source and source_size.

    Sources in order of their name (null last) weigh ``weights`` in turn and
    share the total size in proportion. No target exceeds ``max_epochs`` times
    its source; what exceeds it is shared among the others by weight. This
    equals one common level, target = min(limit, level * weight), which is
    found by one pass over the sources, from the first to reach its limit on.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    filled = (sizes.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("fill", F.col("limit") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything).cast("double"))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level")))
                          .over(everything)["level"]))
    return filled.select("source", "source_size", F.least(
        "limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def sampling_plan(documents: DataFrame, **options) -> DataFrame:
    """Per source: source_size, target, epochs and the key below which one more copy is taken.

    ``documents`` has columns source, size and key.
    """
    ranged = documents.select("source", "size", "key", key_range(F.col("key")).alias("key_range"))
    ranges = ranged.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"), F.min("key").alias("least_key"))
    ranges = stored(ranges, "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), **options)
    targets = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = stored(targets.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")
    # the key range in which each source's budget ends
    upto = Window.partitionBy("source").orderBy("key_range")
    ends = (ranges.withColumn("through", F.sum("range_size").over(upto))
            .withColumn("following", F.coalesce(F.lead("least_key").over(upto), F.lit(math.inf)))
            .join(targets.select(F.col("source").alias("of"), "budget"), F.expr("source <=> of"))
            .where("through >= budget").groupBy("source", "budget")
            .agg(F.min(F.struct("key_range", (F.col("through") - F.col("range_size")).alias("before"), "following")).alias("end"))
            .select(F.col("source").alias("of"), "budget", "end.*").withColumnRenamed("key_range", "end_range"))
    inside = Window.partitionBy("of").orderBy("key")
    reached = F.col("before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    cuts = (ranged.join(ends, F.expr("source <=> of and key_range = end_range"))
            .select("of", "budget", "size", "key", reached.alias("reached"),
                    F.coalesce(F.lead("key").over(inside), F.col("following")).alias("next_key"))
            .select("of", F.least(
                F.struct(F.abs(F.col("reached") - F.col("size") - F.col("budget")).alias("off"), F.col("key").alias("cut")),
                F.struct(F.abs(F.col("reached") - F.col("budget")).alias("off"), F.col("next_key").alias("cut"))).alias("near"))
            .groupBy("of").agg(F.min("near.off").alias("off"), F.min("near").alias("near")))
    return (targets.join(cuts, F.expr("source <=> of"), "left")
            .select("source", "source_size", "target", "epochs", F.coalesce("near.cut", F.lit(0.0)).alias("cut")))


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies to documents that have columns source and key."""
    plan = plan.withColumnRenamed("source", "planned")
    return (documents.join(plan, F.expr("source <=> planned"), "left")
            .withColumn("copies", F.col("epochs") + (F.col("key") < F.col("cut")).cast("int"))
            .drop("planned", "epochs", "cut"))


def mix(documents: DataFrame, seed: int = 7, **options) -> DataFrame:
    """One row per document: doc_id, source, size in words, source_size, target and copies.

    A null text has size 0, a null source is a source of its own, repeated rows
    are drawn alike, an empty table gives an empty result. Columns other than
    doc_id, source and text are ignored.
    """
    sized = stored(documents.select(
        "doc_id", "source", word_count().alias("size"),
        sampling_key(F.col("doc_id"), quality_weight(), seed).alias("key")), "sizes")
    return with_copies(sized, stored(sampling_plan(sized, **options), "plan")).drop("key")


def apply_mix(documents: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns."""
    key = sampling_key(F.col("doc_id"), quality_weight(), seed)
    sized = stored(documents.select("source", word_count().alias("size"), key.alias("key")), "sizes")
    plan = stored(sampling_plan(sized, **options), "plan")
    rows = documents.select(F.struct("*").alias("document"), "source", key.alias("key"))
    return (with_copies(rows, plan).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))
