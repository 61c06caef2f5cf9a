"""Change-feed logic: redelivery, per-document history and the current state of the table.

Events are first reduced to one row per ``seq`` (its earliest-ingested copy).
Every later rule is an aggregate led by ``seq`` (``max`` of a struct, counts)
that combines partially before its shuffle, so a document receiving a large
share of the events never becomes one hot task, and a replayed event cannot
change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.json import json_string, parse_json
from reelsync.operators.mapping import MOVIE_COLUMNS, map_post_images

UPSERT_OPS = ("insert", "replace")


def dedupe_events(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: the copy with the earliest ``ingested_at``, all columns from it.

    This copy is the event wherever "each seq is one event" is meant. Ties on
    ``ingested_at`` fall to the smallest remaining fields, so the choice is
    deterministic. ``min`` of a struct is a partial aggregate: no group is
    ever collected in one place.
    """
    rest = [c for c in changes.columns if c not in ("seq", "ingested_at")]
    first = F.min(F.struct("ingested_at", *rest)).alias("e")
    return changes.groupBy("seq").agg(first).select(
        *[F.col("seq") if c == "seq" else F.col(f"e.{c}") for c in changes.columns])


def arrival_lag_seconds(ts: Column, arrived: Column) -> Column:
    """Fractional seconds from ``ts`` to ``arrived``."""
    return (F.unix_micros(arrived) - F.unix_micros(ts)) / F.lit(1_000_000.0)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def event_arrivals(changes: DataFrame) -> DataFrame:
    """One row per event: ``seq``, ``ts``, ``op``, ``doc_key`` and its first arrival."""
    return dedupe_events(changes.select("seq", "ts", "op", "doc_key", "ingested_at")).select(
        "seq", "ts", "op", "doc_key", F.col("ingested_at").alias("arrived_at"))


def change_history(events: DataFrame) -> DataFrame:
    """Per document: event counts by operation, the last operation and its time.

    ``events`` holds one row per event (see :func:`dedupe_events`).
    """
    def n(op):
        return F.count(F.when(F.col("op") == op, 1)).alias(f"{op}s")

    last = F.max(F.struct("seq", "op", "ts")).alias("last")
    return (events.groupBy("doc_key")
            .agg(n("insert"), n("replace"), n("update"), n("delete"), last)
            .select("doc_key", "inserts", "replaces", "updates", "deletes",
                    F.col("last.op").alias("last_op"), F.col("last.ts").alias("last_ts"),
                    (F.col("last.op") == "delete").alias("deleted")))


def plot_update(update_description: Column) -> Column:
    return json_string(parse_json(update_description), "$.updatedFields.plot")


WRITE_FIELDS = [("movie_id", "string"), ("title", "string"), ("lead_actor", "string"),
                ("year", "bigint"), ("plot", "string")]


def change_effects(events: DataFrame) -> DataFrame:
    """Per document, the two facts that decide its final state, from one row per event.

    ``last_write``: the highest-seq accepted insert/replace or delete, with the
    mapped row. ``last_plot``: the highest-seq update that sets a string plot.
    Rejected post-images and other updates have no effect. Each event row is
    mapped in place (no shuffle); then one ``max`` per document of a struct
    led by ``seq``, whose partial results merge again by ``max``, so order of
    arrival, replays and late events cannot change the outcome.
    """
    return effects_of_mapped(map_post_images(
        events, "full_document", keep=("seq", "op", "doc_key", "update_description", "ingested_at")))


def effects_of_mapped(mapped: DataFrame, *also: str) -> DataFrame:
    """:func:`change_effects` of change rows already passed through ``map_post_images``, per document and columns ``also``.

    Each struct is led by ``seq`` and then by the negated ingest time, so among
    copies of one event the earliest-ingested copy wins: the rows need no
    dedup pass, and a copy arriving later changes nothing. Documents without any
    effect are dropped after the aggregate: a filter before it would be pushed
    below the mapping, with a copy of the parsing for every field it looks at.
    """
    op = F.col("op")
    order = [F.col("seq"), (-F.unix_micros("ingested_at")).alias("ingest_rank")]
    upsert = op.isin(*UPSERT_OPS) & F.col("reason").isNull()
    write = (F.when(upsert, F.struct(*order, F.lit("upsert").alias("kind"),
                                     *[F.col(c) for c, _ in WRITE_FIELDS]))
             .when(op == "delete", F.struct(*order, F.lit("delete").alias("kind"),
                                            *[F.lit(None).cast(t).alias(c) for c, t in WRITE_FIELDS])))
    plot = plot_update(F.col("update_description"))
    new_plot = F.when((op == "update") & plot.isNotNull(), F.struct(*order, plot.alias("plot")))
    return (mapped.select(*also, "doc_key", write.alias("write"), new_plot.alias("plot_update"))
            .groupBy(*also, "doc_key")
            .agg(F.max("write").alias("last_write"), F.max("plot_update").alias("last_plot"))
            .where(F.col("last_write").isNotNull() | F.col("last_plot").isNotNull()))


def apply_effects(snapshot: DataFrame, effects: DataFrame) -> DataFrame:
    """Current rows: the snapshot overlaid with per-document change effects.

    A document's row is its last accepted upsert, or its snapshot row when no
    upsert or delete followed; a delete removes it. A plot update newer than
    the row's base applies to a present row. Updates of absent keys do nothing.
    """
    s = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in MOVIE_COLUMNS])
    joined = s.join(effects, s["s_movie_id"] == effects["doc_key"], "full_outer")
    w, p = F.col("last_write"), F.col("last_plot")
    has_write = w.isNotNull()
    present = F.when(has_write, w["kind"] == "upsert").otherwise(F.col("s_movie_id").isNotNull())
    base_seq = F.when(has_write, w["seq"])
    newer_plot = p.isNotNull() & (base_seq.isNull() | (p["seq"] > base_seq))

    def pick(c):
        return F.when(has_write, w[c]).otherwise(F.col(f"s_{c}"))

    return joined.where(present).select(
        pick("movie_id").alias("movie_id"), pick("title").alias("title"),
        pick("lead_actor").alias("lead_actor"), pick("year").alias("year"),
        F.when(newer_plot, p["plot"]).otherwise(pick("plot")).alias("plot"))


def current_state(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The movies table after the snapshot and every change event, deletes removed."""
    return apply_effects(snapshot, change_effects(dedupe_events(changes)))


def diff_states(old: DataFrame, new: DataFrame, key: str = "movie_id",
                compare=("title", "lead_actor", "year", "plot")) -> DataFrame:
    """Rows added, removed or changed (null-safely) between two keyed tables."""
    o = old.select(F.col(key).alias("o_key"), *[F.col(c).alias(f"old_{c}") for c in compare])
    n = new.select(F.col(key).alias("n_key"), *[F.col(c).alias(f"new_{c}") for c in compare])
    j = o.join(n, o["o_key"] == n["n_key"], "full_outer")
    differs = None
    for c in compare:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("o_key").isNull(), "added").when(F.col("n_key").isNull(), "removed")
              .when(differs, "changed"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .withColumn(key, F.coalesce("o_key", "n_key")))
