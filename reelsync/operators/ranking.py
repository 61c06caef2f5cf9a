"""Exact positions of all rows in an order, without ever sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.session import new_run_dir

ROW_BITS = 33  # Spark numbers the rows of a task in the low bits of monotonically_increasing_id


def number_rows(rows: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """Add each row's position from 1 in ``order``, which must leave no ties.

    Rows are dealt into ranges and sorted within them, then stored with their
    position in the range. The sizes of the ranges before it complete the
    position; there is one size per task, so they are few.
    """
    within = F.monotonically_increasing_id()
    path = new_run_dir(rows.sparkSession, "ranges") + "/table"
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("*", F.shiftright(within, ROW_BITS).alias("_range"), within.bitwiseAND((1 << ROW_BITS) - 1).alias("_row"))
     .write.parquet(path))
    ranges = rows.sparkSession.read.parquet(path)
    sizes = sorted(map(tuple, ranges.groupBy("_range").count().collect()))
    starts, start = [], 1
    for number, size in sizes:
        starts.append((number, start))
        start += size
    offsets = rows.sparkSession.createDataFrame(starts, "_range bigint, _start bigint")
    return ranges.join(F.broadcast(offsets), "_range").select(
        (F.col("_start") + F.col("_row")).alias(name), *[F.col(f"`{c}`") for c in rows.columns])
