"""Feed monitoring as a stream: change events per hour of change time and operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.operators.changes import dedupe_events
from reelsync.sources import read_change_feed
from reelsync.streaming.ledger import record_events, recorded_events
from reelsync.streaming.runner import run_to_end, start


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events per one-hour UTC window of ``ts`` and operation; ``events`` has one row per event."""
    return (events.groupBy(F.window("ts", "1 hour").alias("w"), "op")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), "op", "events"))


def latest_counts(spark: SparkSession, ledger: str) -> DataFrame:
    """The hourly counts of all events that the stream has received so far."""
    return hourly_counts(recorded_events(spark, ledger))


def change_counts_by_hour(spark: SparkSession, feed: str, ledger: str, checkpoint: str,
                          trigger: str | None = None):
    """Read the feed as a stream into ``ledger``, from which :func:`latest_counts` counts.

    An event counts in the hour of its ``ts`` however late it arrives, and once
    however often and in whatever order its copies do.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        record_events(dedupe_events(batch), ledger, batch_id)

    stream = read_change_feed(spark, feed).select("seq", "ts", "op", "doc_key", "ingested_at")
    writer = stream.writeStream.foreachBatch(handle)
    return run_to_end(writer, checkpoint) if trigger is None else start(writer, checkpoint, trigger)
