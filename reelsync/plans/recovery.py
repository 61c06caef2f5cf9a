"""Recovery of the document collection from its last snapshot and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.json import is_json_object, parse_json
from reelsync.operators import restore
from reelsync.operators.changes import UPSERT_OPS, dedupe_events
from reelsync.operators.mapping import accepted, documents_to_rows
from reelsync.operators.reconcile import disagreements
from reelsync.plans.streams import replicated_table
from reelsync.sinks import kept, overwrite_table, table_exists
from reelsync.sources import read_table
from reelsync.streaming.replication import LOAD_ID, movies_rows
from reelsync.workspace import Workspace


def restore_documents(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild the whole collection as it stands after all changes and store it as table ``movie_docs``.

    Post-images that are no JSON objects change nothing and go to table ``rejected_post_images``.
    """
    ws = workspace or Workspace.create(spark, "restore_documents")
    events = dedupe_events(read_table(spark, data_dir, "movie_changes")).persist()
    try:
        bad = events.where(F.col("op").isin(*UPSERT_OPS) & ~is_json_object(parse_json("full_document")))
        overwrite_table(bad.select("seq", "doc_key", F.col("full_document").alias("payload")), ws.table("rejected_post_images"))
        overwrite_table(restore.restore_documents(read_table(spark, data_dir, "movie_docs"), events), ws.table("movie_docs"))
    finally:
        events.unpersist()
    return spark.table(ws.table("movie_docs"))


def reconcile_movies(spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                     rows_per_range: int = 1_000) -> DataFrame:
    """List every movie on which the replicated table ``movies`` and the collection disagree, then repair the table.

    The list is kept as table ``movie_disagreements``. Of the listed movies, the
    table gets the collection's row, or none if the collection has none; other
    movies keep their rows. Tables ``movies`` and ``movie_docs`` of a given
    workspace are taken as they are; missing ones are made first.
    """
    ws = workspace or Workspace.create(spark, "reconcile_movies")
    movies, found = ws.table("movies"), ws.table("movie_disagreements")
    if not table_exists(spark, movies):
        replicated_table(spark, data_dir, ws)
    if not table_exists(spark, ws.table("movie_docs")):
        restore_documents(spark, data_dir, ws)
    right = accepted(documents_to_rows(spark.table(ws.table("movie_docs"))))
    ranges = -(-right.count() // rows_per_range) or 1
    overwrite_table(disagreements(movies_rows(spark, movies), right, "movie_id", ranges), found)
    wrong = spark.table(found).select("movie_id")
    repaired = (spark.table(movies).join(wrong, "movie_id", "left_anti")
                .unionByName(right.join(wrong, "movie_id", "left_semi").withColumn(LOAD_ID, F.lit("repair"))))
    if not wrong.isEmpty():
        overwrite_table(kept(repaired, "repaired"), movies)
    return spark.table(found)
