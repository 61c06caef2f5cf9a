"""Batch writers for the warehouse (the Spark catalog), topics and CSV hand-offs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsync.session import new_run_dir
from reelsync.sinks.bucketed import partition_overwrite


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def ensure_table(spark: SparkSession, table: str, schema: T.StructType, comment: str | None = None):
    """Create an empty Parquet table with ``schema`` unless it exists."""
    if table_exists(spark, table):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    desc = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{desc}")


def ensure_partitioned_table(spark: SparkSession, table: str, schema: T.StructType,
                             partition: str, comment: str | None = None):
    """Create an empty Parquet table with ``schema`` plus a string ``partition`` column."""
    if table_exists(spark, table):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    desc = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, `{partition}` string) USING parquet "
              f"PARTITIONED BY ({partition}){desc}")


def overwrite_table(df: DataFrame, table: str, schema: T.StructType | None = None) -> None:
    """Create ``table`` if missing, then replace all of its rows with ``df``.

    The table keeps its definition; the rows are swapped by ``INSERT OVERWRITE``,
    so a second run over the same input leaves the same rows, whichever
    partition overwrite mode the session has. Columns are
    bound by name, in the table's order.
    """
    spark = df.sparkSession
    ensure_table(spark, table, schema or df.schema)
    target_cols = spark.table(table).columns
    with partition_overwrite(spark, "static"):
        df.select(*target_cols).write.insertInto(table, overwrite=True)


def append_to_existing_table(df: DataFrame, table: str) -> None:
    """Append rows to a table that must already exist; never creates one."""
    spark = df.sparkSession
    if not table_exists(spark, table):
        raise RuntimeError(f"table {table} does not exist; load it before appending")
    df.select(*spark.table(table).columns).write.insertInto(table, overwrite=False)


def create_table_as(df: DataFrame, table: str, comment: str) -> bool:
    """Store ``df`` as a described Parquet table unless the table exists already.

    Returns True when the table was created. An existing table keeps its rows,
    even when the sources changed since (use :func:`overwrite_table` to refresh).
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        return False
    view = f"__ctas_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet COMMENT '{escaped}' "
                  f"AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return True


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Define (or redefine) a view of this session over ``df`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def store_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Define (or redefine) a view in the catalog, which other sessions can read too, and return its rows."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def external_table(spark: SparkSession, table: str, path: str) -> str:
    """Give Parquet data a name in the catalog unless it has one; returns the name."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    return table


def publish_table(df: DataFrame, topic: str, value: str = "value") -> None:
    """Publish one message per row to a topic folder; each run appends every row again."""
    df.select(value).write.mode("append").parquet(topic)


def kept(frame: DataFrame, label: str, seen: Observation | None = None, *sums) -> DataFrame:
    """Store a table in the shared work folder and read it back; ``sums`` are taken on the way."""
    path = new_run_dir(frame.sparkSession, label) + "/table"
    (frame.observe(seen, *sums) if seen else frame).write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def keep_mapped(mapped: DataFrame, text: str, label: str, path: str | None = None) -> DataFrame:
    """Store mapped rows once, with column ``payload`` holding the ``text`` of rejects; return them without it.

    ``path`` defaults to a new folder in the shared work folder.
    """
    path = path or new_run_dir(mapped.sparkSession, label) + "/mapped"
    payload = F.when(F.col("reason").isNotNull(), F.col(text)).alias("payload")
    mapped.select(*[c for c in mapped.columns if c != text], payload).write.parquet(path)
    return mapped.sparkSession.read.parquet(path).drop("payload")


# Marker written for NULL in CSV, so that NULL and the empty string stay apart.
CSV_NULL = "\\N"


def export_csv(df: DataFrame, fields: list[str], path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``fields`` in order as CSV with a header, at most ``rows_per_file`` rows a file.

    Every text value is quoted, quotes are doubled, NULL is written as ``\\N``, a text
    of that form gets one more backslash, and nothing is trimmed, so commas, quotes, newlines, padding and empty
    strings survive a read with :func:`reelsync.sources.import_csv`. The
    target folder must not exist yet; nothing there is replaced.
    """
    kinds = {f.name: f.dataType for f in df.select(*fields).schema.fields}
    texts = [F.when(F.col(c).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)).alias(c)
             if kinds[c] == T.StringType() else F.col(c) for c in fields]
    (df.select(*texts).write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
     .options(header="true", quoteAll="true", escape='"', quote='"', nullValue=CSV_NULL,
              emptyValue='""', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
              encoding="UTF-8")
     .csv(path))
