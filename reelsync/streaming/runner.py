"""Starting streaming queries with a checkpoint and an explicit trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(writer, checkpoint: str, trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` (a ``DataStreamWriter``) with its checkpoint.

    ``trigger=None`` processes everything available and stops
    (``availableNow``); otherwise it is a processing-time interval such as
    ``"1 minute"`` for a continuously running job. A query with state keeps the
    session's number of shuffle partitions in its checkpoint for good.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return (w.queryName(name) if name else w).start()


def run_to_end(writer, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process all available input, then stop; errors in the stream are raised here."""
    q = start(writer, checkpoint, None, name)
    q.awaitTermination()
    return q


def file_sink(stream: DataFrame, path: str, fmt: str = "parquet"):
    """Exactly-once file sink: its commit log lets readers see only committed files."""
    return stream.writeStream.format(fmt).option("path", path).outputMode("append")
