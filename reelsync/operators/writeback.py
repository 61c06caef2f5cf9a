"""Keyed write-back: reduce updates to one winner per key, then set a field on every match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reduce_updates(updates: DataFrame, key: str = "title", value: str = "numLoc",
                   order: str = "publish_time", ident: str = "message_id") -> DataFrame:
    """One winning update per key: the latest ``order``; among equal times the largest value.

    ``max`` of a struct led by the order column is a partial aggregate, so a
    key with many messages is combined in each partition before the shuffle.
    """
    win = F.max(F.struct(F.col(order), F.col(value))).alias("w")
    return (updates.groupBy(key)
            .agg(win, F.count_distinct(ident).alias("messages"))
            .select(key, F.col(f"w.{value}").alias(value), F.col(f"w.{order}").alias(order),
                    "messages"))


def update_by_key(target: DataFrame, updates: DataFrame, on: str, set_col: str,
                  value_col: str | None = None) -> DataFrame:
    """Set ``set_col`` on every target row whose ``on`` equals an update's key.

    ``updates`` must hold at most one row per key (see :func:`reduce_updates`),
    so the left join never multiplies target rows. Rows without a match, and
    every other column, are returned unchanged; a key with no target row adds
    nothing. A NULL key never matches.
    """
    value_col = value_col or set_col
    u = updates.select(F.col(on).alias("__key"), F.col(value_col).alias("__new"))
    joined = target.join(u.hint("rebalance"), target[on] == u["__key"], "left")
    cols = [F.when(F.col("__key").isNotNull(), F.col("__new").cast(target.schema[set_col].dataType))
            .otherwise(F.col(set_col)).alias(set_col) if c == set_col else F.col(c)
            for c in target.columns]
    if set_col not in target.columns:
        cols.append(F.col("__new").alias(set_col))
    return joined.select(*cols)
