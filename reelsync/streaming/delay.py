"""Measure how long changed movies wait for their first write-back message, from two independent streams.

Each stream keeps its side in a table bucketed by title, and recomputes the
delays of the titles that a batch touches. Nothing expires, so it doesn't matter
how late a row arrives or which stream is ahead; a replayed batch adds nothing.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.operators.changes import dedupe_events, utc_day
from reelsync.operators.mapping import accepted, messages_to_rows, messages_to_updates
from reelsync.sinks.bucketed import (
    BUCKET, bucket_of, create_bucketed_table, read_buckets, rewrite_buckets, table_buckets, touched_buckets,
)
from reelsync.sources import read_change_feed, read_topic
from reelsync.streaming.ledger import record_events, without_known_events
from reelsync.streaming.runner import run_to_end, start
from reelsync.workspace import Workspace

IMAGES, MESSAGES, DELAYS = "changed_movies", "message_times", "write_back_delays"
SIDES = {IMAGES: "seq bigint, ts timestamp, movie_id string, title string", MESSAGES: "title string, publish_time timestamp",
         DELAYS: "seq bigint, ts timestamp, movie_id string, title string, delay_s double"}
LONGEST_S = 7 * 86_400
_ONE_BATCH = threading.RLock()


def first_delays(images: DataFrame, messages: DataFrame, longest_s: int = LONGEST_S) -> DataFrame:
    """Add to each changed movie the seconds to the next message of its title, or null if there is none in time.

    The next message is looked for among those of the same title and UTC day;
    failing that, it is the first of a later day. So no task holds more than one
    day of a title that has a large share of the rows.
    """
    times = messages.select("title", F.col("publish_time").alias("at"), F.lit(1).alias("message"))
    rows = images.select("*", F.col("ts").alias("at"), F.lit(0).alias("message")).unionByName(times, allowMissingColumns=True)
    rows = rows.withColumn("day", utc_day(F.col("at")))
    published = F.min(F.when(F.col("message") == 1, F.col("at")))
    from_here = Window.partitionBy("title", "day").orderBy(F.desc("at"), F.desc("message")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("title").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("title", "day").agg(published.alias("first")).select("title", "day", F.min("first").over(after).alias("later"))
    found = rows.withColumn("same_day", published.over(from_here)).where("message = 0").join(days.hint("rebalance"), ["title", "day"])
    delay = (F.unix_micros(F.coalesce("same_day", "later")) - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return found.select("seq", "ts", "movie_id", "title", F.when(delay <= longest_s, delay).alias("delay_s"))


def create_tables(ws: Workspace, buckets: int) -> None:
    for name, columns in SIDES.items():
        create_bucketed_table(ws.spark, ws.table(name), ws.spark.createDataFrame([], columns).schema, buckets)


def _add(ws: Workspace, name: str, rows: DataFrame) -> None:
    """Add rows to one side, each once, and recompute the delays of their titles' buckets."""
    spark, buckets = ws.spark, table_buckets(ws.spark, ws.table(name))
    rows = rows.persist()
    try:
        with _ONE_BATCH:
            touched = touched_buckets(rows, "title", buckets)
            both = read_buckets(spark.table(ws.table(name)), touched).drop(BUCKET).unionByName(rows).distinct()
            rewrite_buckets(both.withColumn(BUCKET, bucket_of("title", buckets)), ws.table(name), touched)
            delays = first_delays(*(read_buckets(spark.table(ws.table(side)), touched).drop(BUCKET) for side in (IMAGES, MESSAGES)))
            rewrite_buckets(delays.withColumn(BUCKET, bucket_of("title", buckets)), ws.table(DELAYS), touched)
    finally:
        rows.unpersist()


def follow_changes(ws: Workspace, feed: str, trigger: str | None = None, **options):
    """Note every accepted post-image once, also if its event is delivered again later."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = dedupe_events(batch).persist()
        record_events(events, ws.path("ledger"), batch_id)
        fresh = without_known_events(events, ws.path("ledger"), batch_id)
        _add(ws, IMAGES, accepted(messages_to_rows(fresh, keep=("seq", "ts"))).select("seq", "ts", "movie_id", "title"))
        events.unpersist()

    return _started(read_change_feed(ws.spark, feed, **options), handle, ws.checkpoint("delay-changes"), trigger)


def follow_messages(ws: Workspace, topic: str, trigger: str | None = None, **options):
    """Note when each title had a valid write-back message."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _add(ws, MESSAGES, accepted(messages_to_updates(batch)).select("title", "publish_time").distinct())

    return _started(read_topic(ws.spark, topic, schemas.INSIGHT_MESSAGES, **options), handle, ws.checkpoint("delay-messages"), trigger)


def _started(stream: DataFrame, handler, checkpoint: str, trigger: str | None):
    writer = stream.writeStream.foreachBatch(handler)
    return run_to_end(writer, checkpoint) if trigger is None else start(writer, checkpoint, trigger)


def delays(ws: Workspace) -> DataFrame:
    """The delays as they stand."""
    return ws.spark.table(ws.table(DELAYS)).drop(BUCKET)
