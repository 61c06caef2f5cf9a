"""Find the keys on which two tables disagree, comparing rows only where digests of key ranges differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _range_of(key: str, ranges: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges))


def range_digests(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    """Per range of hashed keys, the number of rows and the sum of two hashes of each row.

    The sums do not depend on the order of rows, so they add up partially before
    the shuffle, and equal ranges of any two tables have equal digests.
    """
    # a hash skips nulls, so each column also says whether it is null
    whole = [part for name in rows.columns for part in (F.col(name), F.col(name).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *whole).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return rows.groupBy(_range_of(key, ranges).alias("range")).agg(F.count(F.lit(1)).alias("rows"), *sums)


def differing_ranges(left: DataFrame, right: DataFrame, key: str, ranges: int) -> DataFrame:
    """The ranges whose digests differ, in column ``range``."""
    digests = range_digests(left, key, ranges).unionByName(range_digests(right, key, ranges))
    return digests.groupBy("range").agg(
        F.count(F.lit(1)).alias("sides"), *[F.countDistinct(name).alias(name) for name in ("rows", "sum1", "sum2")]).where(
        "sides < 2 or rows > 1 or sum1 > 1 or sum2 > 1").select("range")


def disagreements(table: DataFrame, right: DataFrame, key: str, ranges: int) -> DataFrame:
    """Keys for which ``table`` does not hold exactly the one row of ``right``.

    Columns: the key, in_collection (whether ``right`` has it), table_rows, and
    equal_rows, those of them that equal the right row, nulls included. ``right``
    has at most one row per key.
    """
    suspects = differing_ranges(table, right, key, ranges)

    def within(rows: DataFrame) -> DataFrame:
        return rows.withColumn("range", _range_of(key, ranges)).join(suspects, "range", "left_semi").drop("range")

    row = F.struct(*right.columns)
    ours = within(table).groupBy(key, row.alias("row")).agg(F.count(F.lit(1)).alias("n"), F.lit(0).alias("right"))
    theirs = within(right).select(key, row.alias("row"), F.lit(0).alias("n"), F.lit(1).alias("right"))
    met = ours.unionByName(theirs).groupBy(key, "row").agg(F.sum("n").alias("n"), F.max("right").alias("right"))
    found = met.groupBy(key).agg((F.max("right") == 1).alias("in_collection"), F.sum("n").alias("table_rows"),
                                 F.sum(F.col("n") * F.col("right")).alias("equal_rows"))
    return found.where("not (in_collection and table_rows = 1 and equal_rows = 1)")
