"""Batch and streaming readers.

A collection, a feed or a topic is a Parquet location (a file or a folder of
files); a warehouse table is a Spark catalog table. Every reader declares its
schema, so nothing is inferred at run time and the scan only reads the columns
and row groups a query asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsync import schemas
from reelsync.functions.json import as_string_array
from reelsync.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Batch read of table ``name`` stored as Parquet in ``data_dir``."""
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def scan_documents(spark: SparkSession, path: str, schema: T.StructType = schemas.MOVIE_DOCS,
                   fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Full parallel scan of a document collection with its nested schema declared up front.

    ``fmt`` may be ``json`` for a collection exported as JSON lines; nested
    structs and arrays are then parsed against the same schema.
    """
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)


ARRAY_FIELDS = ("cast", "directors", "genres", "languages", "countries")


def scan_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Scan a collection exported as JSON lines in extended JSON.

    Keys come as ``{"$oid": "<24 hex>"}`` and are read into the 24-digit text.
    The array fields are read as VARIANT first, so a scalar where an array is
    expected becomes a one-element array, as an unwind treats it; every other
    field is declared as in :data:`reelsync.schemas.MOVIE_DOCS`.
    """
    fields = [T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())]))] + [
        T.StructField(f.name, T.VariantType()) if f.name in ARRAY_FIELDS else f
        for f in schemas.MOVIE_DOCS.fields if f.name != "_id"]
    raw = spark.read.schema(T.StructType(fields)).option("mode", "PERMISSIVE").json(path)
    return raw.select(*[
        F.col("_id").getField("$oid").alias("_id") if c == "_id"
        else as_string_array(F.col(c)).alias(c) if c in ARRAY_FIELDS else F.col(c)
        for c in schemas.MOVIE_DOCS.fieldNames()])


def scan_json_field(spark: SparkSession, path: str, field: str) -> DataFrame:
    """``_id`` and one top-level field of a JSON collection, the field kept as VARIANT.

    A field present with an explicit null stays non-NULL here (a VARIANT null),
    so a presence check counts it, while an absent field reads as NULL.
    """
    schema = T.StructType([T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
                           T.StructField(field, T.VariantType())])
    raw = spark.read.schema(schema).json(path)
    return raw.select(F.col("_id").getField("$oid").alias("_id"), field)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a warehouse (catalog) table."""
    return spark.table(name)


def _is_local_file(path: str) -> bool:
    return "://" not in path and os.path.isfile(path)


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Unbounded read of the files at ``path``.

    New files dropped into the folder arrive in later micro-batches; the
    stream's checkpoint remembers which files were taken, so a restart neither
    repeats nor loses rows. A single file is read through its parent folder
    with a name filter, since a file stream needs a folder.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_local_file(path):
        parent, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def read_change_feed(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """Change events of the collection as a stream, with the declared envelope schema."""
    return stream_files(spark, path, schemas.MOVIE_CHANGES, **kwargs)


def read_topic(spark: SparkSession, path: str, schema: T.StructType = schemas.INSIGHT_MESSAGES,
               **kwargs) -> DataFrame:
    """Messages of a topic as a stream. Each subscriber keeps its own checkpoint."""
    return stream_files(spark, path, schema, **kwargs)


def import_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`reelsync.sinks.export_csv` back with an explicit schema.

    Values are not trimmed, a quoted empty string stays an empty string and
    the null marker reads as null, so the round trip is exact.
    """
    rows = (spark.read.schema(schema)
            .options(header="true", multiLine="true", escape='"', quote='"',
                     nullValue="\\N", emptyValue="", ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false", mode="FAILFAST", encoding="UTF-8")
            .csv(path))
    return rows.select(*[
        F.when(F.col(f.name).rlike(r"^\\{2,}N\z"), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType == T.StringType() else F.col(f.name) for f in schema.fields])
