"""Relational steps: keyed counts, title joins, ordering and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str, alias: str) -> DataFrame:
    """``count(*)`` per key. Counts rows, so repeated rows and NULL values count.

    Spark aggregates each partition before the shuffle, so a key holding a
    large share of the rows costs one partial count per partition, not a hot task.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def join_counts(entities: DataFrame, counts: DataFrame, on: str) -> DataFrame:
    """Inner equi-join of entities with per-key counts: NULL never matches, every entity
    sharing a key gets the same count. The counts side has one row per key.

    It is rebalanced first: only a join whose two sides come straight from a
    shuffle lets AQE split a key that many entities share.
    """
    return entities.join(counts.hint("rebalance"), on=on, how="inner")


def order_by_count(df: DataFrame, column: str, tie_breaker: str) -> DataFrame:
    """Descending sort on ``column``, ties broken by ``tie_breaker`` ascending."""
    return df.orderBy(F.col(column).desc(), F.col(tie_breaker).asc())


def lookup_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; the column name is matched
    case-insensitively. A NULL value matches nothing."""
    matches = [c for c in df.columns if c.lower() == column.lower()]
    if not matches:
        raise ValueError(f"no column {column!r} in {df.columns}")
    return df.where(F.col(matches[0]) == F.lit(value))


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows, made deterministic by an explicit order when given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def field_exists(docs: DataFrame, column: str) -> DataFrame:
    """Documents that carry ``column``.

    On a typed table an absent field reads as NULL. Read with
    :func:`reelsync.sources.scan_json_field`, a field set to an explicit null is
    a VARIANT null, not NULL, and counts as present.
    """
    return docs.where(F.col(column).isNotNull())


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The k first rows under ``order``, numbered 1..k.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by one
    small merge of at most k rows per partition, so no task sees the whole input.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
