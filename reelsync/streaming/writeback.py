"""Write-back: apply insight messages to the document collection, keyed on exact title.

Both the collection copy and the per-title winners are bucketed by title, so
a micro-batch rewrites only the buckets of the titles it carries. The winner
of a title is the ``max`` of (publish_time, numLoc) over all its messages:
redelivered, replayed or older messages leave the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsync import schemas
from reelsync.operators.mapping import accepted, messages_to_updates, rejected
from reelsync.operators.writeback import update_by_key
from reelsync.sinks.bucketed import (
    BUCKET, bucket_of, create_bucketed_table, load_buckets, read_buckets, rewrite_buckets, table_buckets,
    touched_buckets,
)
from reelsync.sources import read_topic
from reelsync.streaming.runner import run_to_end, start

WINNER_TYPE = T.StructType([T.StructField("publish_time", T.TimestampType()),
                            T.StructField("numLoc", T.DoubleType())])
WINNERS = T.StructType([T.StructField("title", T.StringType()), T.StructField("w", WINNER_TYPE)])


def load_collection(docs: DataFrame, table: str, buckets: int) -> None:
    """Copy the collection into a table bucketed by title, replacing earlier contents."""
    load_buckets(docs, table, "title", buckets)


def batch_winners(updates: DataFrame) -> DataFrame:
    """Per title, the winning update of a set of accepted updates."""
    return updates.groupBy("title").agg(F.max(F.struct("publish_time", "numLoc")).alias("w"))


def apply_updates_batch(collection: str, winners: str, rejects: str):
    """``foreachBatch`` function: fold a batch of messages into the winners, then set numLoc
    on every document of the titles whose winner changed.

    Titles whose winner stays the same (older, repeated or replayed messages)
    touch no bucket of the collection. After an interruption between the two
    rewrites, the replay finds the winners already updated; the collection is
    therefore brought in line for every title of the batch whose document
    numLoc differs from its winner, not only for changed winners.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = messages_to_updates(batch, keep=("message_id", "publish_time", "value")).persist()
        try:
            if parsed.isEmpty():
                return
            buckets = table_buckets(spark, winners)
            (rejected(parsed).select("message_id", "publish_time", F.col("value").alias("payload"),
                                     "reason")
             .write.mode("overwrite").parquet(f"{rejects}/batch={batch_id:010d}"))
            new = batch_winners(accepted(parsed))
            touched = touched_buckets(new, "title", buckets)
            merged = (read_buckets(spark.table(winners), touched).select("title", "w")
                      .unionByName(new).groupBy("title").agg(F.max("w").alias("w"))
                      .withColumn(BUCKET, bucket_of("title", buckets)))
            rewrite_buckets(merged, winners, touched)
            batch_titles = read_buckets(spark.table(winners), touched).join(new.select("title"), "title", "left_semi")
            docs = read_buckets(spark.table(collection), touched).select("title", "numLoc")
            stale = touched_buckets(
                docs.join(batch_titles, "title").where(~F.col("numLoc").eqNullSafe(F.col("w.numLoc"))),
                "title", buckets)
            values = batch_titles.select("title", F.col("w.numLoc").alias("numLoc"))
            target = read_buckets(spark.table(collection), stale)
            rewrite_buckets(update_by_key(target, values, on="title", set_col="numLoc"), collection, stale)
        finally:
            parsed.unpersist()
    return handle


def apply_insight_messages(spark: SparkSession, topic: str, collection: str, winners: str,
                           rejects: str, checkpoint: str, trigger: str | None = None):
    """Subscribe to the write-back topic and apply its messages to the collection table.

    The collection table must have been made by :func:`load_collection`; the
    winners table is created with the same bucket count when missing.
    """
    create_bucketed_table(spark, winners, WINNERS, table_buckets(spark, collection))
    stream = read_topic(spark, topic, schemas.INSIGHT_MESSAGES)
    writer = stream.writeStream.foreachBatch(apply_updates_batch(collection, winners, rejects))
    return run_to_end(writer, checkpoint) if trigger is None else start(writer, checkpoint, trigger)


def collection_numloc(spark: SparkSession, collection: str) -> DataFrame:
    """One row per document of the collection table: _id, title and numLoc."""
    return spark.table(collection).select("_id", "title", "numLoc")
