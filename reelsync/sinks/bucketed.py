"""Keyed tables that are updated in place one hash bucket at a time.

Plain Parquet tables have no MERGE. A keyed table is therefore partitioned
by ``bucket = pmod(xxhash64(key), buckets)``; an update recomputes only the
buckets its keys fall in, writes them to a new folder and then points exactly
those partitions to it. Other buckets are never read or rewritten, so the cost
of an update follows the size of the change, not of the table, and a crash
leaves every bucket whole, old or new.

Updates must be idempotent (setting values, or a max over a version column):
a replayed batch, or one interrupted after some partitions were swapped,
then converges to the same table when run again.
"""

from __future__ import annotations

import math
import threading
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsync.session import new_run_dir

BUCKET = "bucket"
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def bucket_of(key, buckets: int) -> Column:
    """Hash bucket of a key column; a NULL key gets a bucket too."""
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


BUCKETS_PROPERTY = "reelsync.buckets"


def create_bucketed_table(spark: SparkSession, table: str, schema: T.StructType, buckets: int,
                          comment: str | None = None) -> int:
    """Create a Parquet table partitioned by ``bucket`` unless it exists.

    The bucket count is recorded as a table property when the table is made;
    the count of an existing table wins, so restarts keep every key in its
    bucket whatever the session settings are. Returns the count in force.
    """
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        desc = f" COMMENT '{comment}'" if comment else ""
        spark.sql(f"CREATE TABLE {table} ({cols}, `{BUCKET}` int) USING parquet "
                  f"PARTITIONED BY ({BUCKET}){desc} TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{int(buckets)}')")
    return table_buckets(spark, table)


def table_buckets(spark: SparkSession, table: str) -> int:
    """The bucket count recorded on a bucketed table."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return int(props[BUCKETS_PROPERTY])


def default_buckets(spark: SparkSession, rows: int, rows_per_bucket: int = 200_000) -> int:
    """A bucket count for a keyed table of ``rows`` rows.

    About ``rows_per_bucket`` rows per bucket at any table size, so a
    micro-batch touching few keys rewrites little.
    """
    return max(1, math.ceil(rows / rows_per_bucket))


_MODE_LOCK = threading.Lock()


def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwriting insert replaces only the partitions it writes."""
    return partition_overwrite(spark, "dynamic")


@contextmanager
def partition_overwrite(spark: SparkSession, mode: str):
    """Within the block, an overwriting insert replaces all partitions (static) or those it writes (dynamic).

    ``insertInto`` takes the mode from the session, so it is switched for the
    block; a lock keeps concurrent jobs of this library (for example two
    streams' batch functions) from seeing each other's switch.
    """
    with _MODE_LOCK:
        previous = spark.conf.get(_OVERWRITE_MODE, None)
        spark.conf.set(_OVERWRITE_MODE, mode)
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(_OVERWRITE_MODE)
            else:
                spark.conf.set(_OVERWRITE_MODE, previous)


def load_buckets(rows: DataFrame, table: str, key: str, buckets: int, comment: str | None = None) -> None:
    """Create a keyed table if it is missing and replace all its rows.

    Rows are brought together by bucket first, so a bucket gets a few files and
    not one from every task; a bucket with a large share of the rows is written
    by several tasks.
    """
    spark = rows.sparkSession
    buckets = create_bucketed_table(spark, table, rows.schema, buckets, comment)
    placed = rows.withColumn(BUCKET, bucket_of(key, buckets)).select(*spark.table(table).columns)
    with partition_overwrite(spark, "static"):
        placed.hint("rebalance", BUCKET).write.insertInto(table, overwrite=True)


def rewrite_buckets(rows: DataFrame, table: str, buckets: list[int]) -> None:
    """Replace the given buckets of ``table`` by ``rows``, which lie in them and may derive from the same table.

    The rows are written beside the table first, a large bucket by several tasks. Each bucket is then switched
    by one change of its partition's location; the files it had are left to the
    operator's clean-up, since running readers may still use them.
    """
    if not buckets:
        return
    spark = rows.sparkSession
    version = new_run_dir(spark, table) + "/rows"
    columns = spark.table(table).columns
    rows.select(*columns).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(version)
    places = [f"PARTITION ({BUCKET} = {b}) LOCATION '{version}/{BUCKET}={b}'" for b in buckets]
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(places)}")
    for b in buckets:
        spark.sql(f"ALTER TABLE {table} PARTITION ({BUCKET} = {b}) SET LOCATION '{version}/{BUCKET}={b}'")


def touched_buckets(keys: DataFrame, key: str, buckets: int) -> list[int]:
    """Buckets hit by the keys of a change.

    The list holds at most ``buckets`` small integers, a bound fixed by the
    table's layout and independent of the data, so it is brought to the driver.
    """
    hit = keys.select(bucket_of(key, buckets).alias(BUCKET)).distinct()
    return sorted(r[BUCKET] for r in hit.collect())


def read_buckets(table: DataFrame, buckets: list[int]) -> DataFrame:
    """Rows of the given buckets only: the literal list prunes the scan to those partitions."""
    return table.where(F.col(BUCKET).isin(buckets))
