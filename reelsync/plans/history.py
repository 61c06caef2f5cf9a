"""What the change feed tells over time: every version of each movie, and the fields documents carry."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.operators.changes import UPSERT_OPS, dedupe_events, plot_update
from reelsync.operators.mapping import map_post_images
from reelsync.plans.insights import snapshot_movies
from reelsync.sinks import kept, overwrite_table
from reelsync.sources import read_table
from reelsync.workspace import Workspace

# Task functions travel to the executors by value, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUES = ["title", "lead_actor", "year", "plot"]


def movie_versions(snapshot: DataFrame, changes: DataFrame, ranges: int = 1000) -> DataFrame:
    """Every version of each movie with the events that started and ended it.

    Events are cut into ``ranges`` of their numbers. What a range needs from
    earlier ones (the last write and plot) and later ones (the next change) is
    summed up per movie and range, so a movie with a large share of all events
    is worked on by many tasks.
    """
    mapped = map_post_images(dedupe_events(changes), "full_document",
                             keep=("seq", "ts", "op", "doc_key", "update_description"))
    upsert = F.col("op").isin(*UPSERT_OPS) & F.col("reason").isNull()
    write = F.when(upsert | (F.col("op") == "delete"), F.struct("seq", upsert.alias("present"), *VALUES))
    plot = F.when(F.col("op") == "update", plot_update(F.col("update_description")))
    bounds = changes.agg(F.min("seq").alias("low"), F.max("seq").alias("high")).first()
    low, width = bounds.low or 0, ((bounds.high or 0) - (bounds.low or 0)) // ranges + 1
    events = mapped.select(
        F.col("doc_key").alias("movie_id"), F.expr(f"1 + (seq - {low}) div {width}").alias("part"), "seq", "ts",
        write.alias("write"), F.when(plot.isNotNull(), F.struct("seq", plot.alias("plot"))).alias("new_plot"))
    start = snapshot.select("movie_id", F.lit(0).cast("bigint").alias("part"), F.lit(None).cast("bigint").alias("seq"),
                            F.lit(None).cast("timestamp").alias("ts"), *VALUES)
    start = start.select("movie_id", "part", "seq", "ts", F.struct("seq", F.lit(True).alias("present"), *VALUES).alias("write"),
                         F.lit(None).cast(events.schema["new_plot"].dataType).alias("new_plot"))
    # stored, as every later step reads them again and their texts take longest to read
    events = kept(start.union(events.where("write is not null or new_plot is not null")), "events")

    earlier = Window.partitionBy("movie_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    known = (events.groupBy("movie_id", "part").agg(F.max("write").alias("w"), F.max("new_plot").alias("p"))
             .select("movie_id", "part", F.max("w").over(earlier).alias("known_write"),
                     F.max("p").over(earlier).alias("known_plot")))
    inside = Window.partitionBy("movie_id", "part").orderBy("seq")
    state = "case when {0}.present then struct({0}.title, {0}.lead_actor, {0}.year, " \
            "case when {1}.seq > {0}.seq or {1}.seq is not null and {0}.seq is null then {1}.plot else {0}.plot end as plot) end"
    # struct fields of a null write are null, so a movie that is absent has no state
    states = (events.join(known, ["movie_id", "part"])
              .withColumn("write", F.greatest("known_write", F.max("write").over(inside)))
              .withColumn("new_plot", F.greatest("known_plot", F.max("new_plot").over(inside)))
              .withColumn("state", F.expr(state.format("write", "new_plot")))
              .withColumn("before", F.when(F.row_number().over(inside) == 1, F.expr(state.format("known_write", "known_plot")))
                          .otherwise(F.lag("state").over(inside))))
    turns = kept(states.where("not state <=> before").select("movie_id", "part", "seq", "ts", "state"), "turns")

    by_part = Window.partitionBy("movie_id").orderBy("part")
    around = (turns.groupBy("movie_id", "part").agg(F.count("state").alias("n"), F.min(F.struct("seq", "ts")).alias("first"))
              .select("movie_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions_before"),
                      F.lead("first").over(by_part).alias("later")))
    ended = F.coalesce(F.lead(F.struct("seq", "ts")).over(inside), F.col("later"))
    count = F.count("state").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (turns.join(around, ["movie_id", "part"])
            .withColumns({"ended": ended, "version": (F.col("versions_before") + count).cast("int")})
            .where("state is not null")
            .select("movie_id", "version", "state.*", F.col("seq").alias("from_seq"), F.col("ts").alias("valid_from"),
                    F.col("ended.seq").alias("to_seq"), F.col("ended.ts").alias("valid_to")))


def movie_history(spark: SparkSession, data_dir: str, warehouse: Workspace | None = None) -> DataFrame:
    """Every version of each movie with the span in which it was current, stored as table movie_history."""
    ws = warehouse or Workspace.create(spark, "movie_history")
    versions = movie_versions(snapshot_movies(spark, data_dir), read_table(spark, data_dir, "movie_changes"))
    overwrite_table(versions, ws.table("movie_history"))
    return spark.table(ws.table("movie_history"))


def value_paths(text: str) -> set[tuple[str, str]]:
    """(path, type) of every value inside a JSON object; empty for any other or malformed text."""
    def no_constant(name: str):
        raise ValueError(name)

    try:
        # only the kind of a number counts, not its value
        document = json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=no_constant)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(document, dict):
        return set()
    kinds = {dict: "object", list: "array", str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null"}
    found, todo = set(), list(document.items())
    while todo:
        path, value = todo.pop()
        found.add((path, kinds[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return found


def field_profile(events: DataFrame) -> DataFrame:
    """Per path and type of the values in ``full_document``: how many events have it, and since and until when."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list[int]] = {}
            for at, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for key in value_paths(text):
                    known = seen.setdefault(key, [0, at, at])
                    known[:] = known[0] + 1, min(known[1], at), max(known[2], at)
            rows = [(*key, *known) for key, known in seen.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                                 names=["path", "type", "documents", "first", "last"])

    texts = events.where("full_document is not null").select(F.unix_micros("ts"), "full_document")
    return (texts.mapInArrow(profile, "path string, type string, documents bigint, first bigint, last bigint")
            .groupBy("path", "type").agg(F.sum("documents").alias("documents"),
                                         F.timestamp_micros(F.min("first")).alias("first_ts"),
                                         F.timestamp_micros(F.max("last")).alias("last_ts")))


def profile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields and types the changed documents carry, so that new or retyped ones are noticed."""
    return field_profile(dedupe_events(read_table(spark, data_dir, "movie_changes")))
