"""Replication from the change feed: relay post-images to a topic, append them to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.operators.mapping import MOVIE_COLUMNS, accepted, messages_to_rows, rejected
from reelsync.sinks.bucketed import dynamic_partition_overwrite
from reelsync.sinks.writers import table_exists
from reelsync.sources import read_change_feed, read_topic
from reelsync.streaming.runner import file_sink, run_to_end, start

LOAD_ID = "load_id"
SNAPSHOT_LOAD = "snapshot"


def post_images(changes: DataFrame) -> DataFrame:
    """Each delivered event that carries a post-image, as the message text, byte for byte.

    Updates and deletes carry none and are skipped without stopping the stream.
    """
    return changes.where(F.col("full_document").isNotNull()).select(F.col("full_document").alias("value"))


def publish_changes(spark: SparkSession, feed: str, topic: str, checkpoint: str) -> None:
    """Relay the change feed to ``topic``: one message per delivered event with a post-image."""
    run_to_end(file_sink(post_images(read_change_feed(spark, feed)), topic), checkpoint)


def read_topic_messages(spark: SparkSession, topic: str) -> DataFrame:
    """A topic's committed messages, as a batch."""
    return spark.read.schema(schemas.TOPIC).parquet(topic)


def _require_table(spark: SparkSession, table: str) -> None:
    if not table_exists(spark, table):
        raise RuntimeError(f"table {table} does not exist; run the snapshot load first")


def append_batch(table: str, load_id: str):
    """Writer of one micro-batch's accepted rows into partition ``load_id`` of ``table``.

    Overwriting that one partition makes a replay of the batch replace its own
    rows instead of adding them again; all other partitions stay untouched.
    """
    def write(rows: DataFrame) -> None:
        spark = rows.sparkSession
        _require_table(spark, table)
        out = rows.select(*MOVIE_COLUMNS).withColumn(LOAD_ID, F.lit(load_id))
        with dynamic_partition_overwrite(spark):
            out.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return write


def _load_batch(load_id: str) -> int:
    return int(load_id.rsplit("-", 1)[1])


def _loads(spark: SparkSession, table: str) -> list[str]:
    return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def _folded(loads: list[str]) -> list[str]:
    """The partitions whose rows a compacted partition holds too, until they are dropped."""
    compacted = [load.rsplit("-compacted-", 1) for load in loads if "-compacted-" in load]
    return [load for load in loads if any(
        load.startswith(f"{prefix}-") and _load_batch(load) < int(upto) for prefix, upto in compacted)]


def compact_loads(spark: SparkSession, table: str, prefix: str, upto: int) -> None:
    """Fold the partitions that micro-batches before ``upto`` appended into one partition.

    Spark starts batch ``upto`` only after the earlier ones are committed, so
    none of them is replayed any more. The folded partition is written whole
    or not at all; a replay that finds it already there only drops the
    partitions it replaced, so no row is lost or counted twice. Readers that use
    :func:`movies_rows` change over to the folded partition as soon as it is there.
    """
    loads = _loads(spark, table)
    target = f"{prefix}-compacted-{upto:010d}"
    older = [p for p in loads if p != target and p.startswith(f"{prefix}-") and _load_batch(p) < upto]
    if not older:
        return
    if target not in loads:
        rows = (spark.table(table).where(F.col(LOAD_ID).isin(older)).select(*MOVIE_COLUMNS)
                .withColumn(LOAD_ID, F.lit(target)).checkpoint(eager=True))
        with dynamic_partition_overwrite(spark):
            rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    dropped = ", ".join(f"PARTITION ({LOAD_ID} = '{load}')" for load in older)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {dropped}")


def replicate_batch(table: str, rejects: str, prefix: str, compact_every: int = 0,
                    text: str = "full_document", on_error: str = "reject"):
    """``foreachBatch`` function: map the messages in ``text``, append accepted rows, quarantine rejects.

    With ``on_error="fail"`` a bad message stops the stream before anything of
    its batch is written; a restart meets the message again.
    With ``compact_every``, every that many batches the partitions of the
    earlier batches are folded into one, so a long-running stream does not
    leave one small partition per micro-batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ident = [c for c in batch.columns if c == "seq"]
        mapped = messages_to_rows(batch, text, keep=(*ident, text)).persist()
        try:
            bad = rejected(mapped).select(*ident, F.col(text).alias("payload"), "reason")
            first = bad.first() if on_error == "fail" else None
            if first:
                raise ValueError(f"bad message in batch {batch_id}: {first.reason}: {first.payload[:200]}")
            append_batch(table, f"{prefix}-{batch_id:010d}")(accepted(mapped).drop(text))
            (bad
             .write.mode("overwrite").parquet(f"{rejects}/batch={batch_id:010d}"))
        finally:
            mapped.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_loads(spark, table, prefix, batch_id)
    return handle


def replicate_changes(spark: SparkSession, feed: str, table: str, rejects: str, checkpoint: str,
                      prefix: str = "replication", trigger: str | None = None, compact_every: int = 0,
                      max_files_per_trigger: int | None = None, on_error: str = "reject"):
    """Stream accepted post-images from the change feed into the existing movies ``table``.

    Append only: a replaced document or a redelivered event adds another row.
    The table must exist (see :func:`reelsync.plans.documents.load_snapshot`);
    otherwise the job fails before starting and creates nothing.
    """
    _require_table(spark, table)
    stream = read_change_feed(spark, feed, max_files_per_trigger=max_files_per_trigger).select(
        "seq", "full_document").where(F.col("full_document").isNotNull())
    return _append_stream(stream, replicate_batch(table, rejects, prefix, compact_every, on_error=on_error),
                          checkpoint, trigger)


def replicate_topic(spark: SparkSession, topic: str, table: str, rejects: str, checkpoint: str,
                    prefix: str = "topic", trigger: str | None = None, compact_every: int = 0,
                    max_files_per_trigger: int | None = None, on_error: str = "reject"):
    """:func:`replicate_changes` from a topic that :func:`publish_changes` fills, by the message texts alone."""
    _require_table(spark, table)
    stream = read_topic(spark, topic, schemas.TOPIC, max_files_per_trigger=max_files_per_trigger)
    handler = replicate_batch(table, rejects, prefix, compact_every, text="value", on_error=on_error)
    return _append_stream(stream, handler, checkpoint, trigger)


def _append_stream(stream: DataFrame, handler, checkpoint: str, trigger: str | None):
    writer = stream.writeStream.foreachBatch(handler)
    return run_to_end(writer, checkpoint) if trigger is None else start(writer, checkpoint, trigger)


def movies_rows(spark: SparkSession, table: str) -> DataFrame:
    """The warehouse movies rows, without the load bookkeeping column; each once, also during a compaction."""
    rows, folded = spark.table(table), _folded(_loads(spark, table))
    return (rows.where(~F.col(LOAD_ID).isin(folded)) if folded else rows).select(*MOVIE_COLUMNS)
