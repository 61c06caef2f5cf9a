"""Streaming jobs over the change feed and the write-back topic.

Each job runs its stream to the end of the available input with a checkpoint
in its own workspace, then returns what the sink holds. The ``resume_*`` jobs
also interrupt the stream right after a micro-batch was written and before
Spark recorded its progress, then restart it from the checkpoint, showing that
a replayed batch leaves the same result.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.operators.mapping import accepted, messages_to_rows, rows_to_messages
from reelsync.plans.documents import load_snapshot
from reelsync.plans.feed import CURRENT_STATE_CTE, EVENTS_CTE, MAPPED_POST_IMAGES_CTE
from reelsync.plans.insights import current_insights, insights_of, snapshot_movies
from reelsync.plans.messages import PARSED_UPDATES_CTE
from reelsync.session import table_path
from reelsync.sinks.bucketed import create_bucketed_table, default_buckets
from reelsync.sources import read_change_feed, read_table, read_topic, scan_documents
from reelsync.streaming import delay, live, merge, monitoring, replication, writeback
from reelsync.streaming.runner import file_sink, run_to_end
from reelsync.workspace import Workspace

# Hash buckets of the keyed tables; each micro-batch rewrites only the buckets it touches.
# None sizes them to the data (see default_buckets).
DEFAULT_BUCKETS = None


class InterruptedAfterWrite(RuntimeError):
    """Raised on purpose by a restart drill once a micro-batch has been written."""


def _interrupt_once(handler, state: dict):
    """Wrap a ``foreachBatch`` function so that its first batch fails after writing."""
    def wrapped(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)
        if not state.get("interrupted"):
            state["interrupted"] = True
            raise InterruptedAfterWrite(f"interrupted after writing batch {batch_id}")
    return wrapped


def _run_with_restarts(make_writer, checkpoint: str, restarts: int = 2) -> None:
    """Run a stream that is interrupted once after a write, then restart it ``restarts`` times."""
    state: dict = {}
    try:
        run_to_end(make_writer(state), checkpoint)
    except StreamingQueryException as e:
        if "InterruptedAfterWrite" not in str(e) and "interrupted after writing" not in str(e):
            raise
    for _ in range(restarts):
        run_to_end(make_writer({"interrupted": True}), checkpoint)


def _feed(data_dir: str) -> str:
    return table_path(data_dir, "movie_changes")


def _topic(data_dir: str) -> str:
    return table_path(data_dir, "insight_messages")


def read_change_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change event read as a stream with the declared schema, as the sink received it."""
    ws = Workspace.create(spark, "read_change_feed")
    out = ws.path("feed_copy")
    run_to_end(file_sink(read_change_feed(spark, _feed(data_dir)), out), ws.checkpoint("feed"))
    return spark.read.schema(schemas.MOVIE_CHANGES).parquet(out)


READ_CHANGE_FEED_SQL = """
SELECT seq, ts, op, doc_key, full_document, update_description, ingested_at FROM movie_changes
"""


def read_topic_query(spark: SparkSession, data_dir: str, subscriber: str = "insights") -> DataFrame:
    """Every topic message read as a stream by one subscriber with its own checkpoint."""
    ws = Workspace.create(spark, "read_topic")
    out = ws.path("received", subscriber)
    stream = read_topic(spark, _topic(data_dir), schemas.INSIGHT_MESSAGES)
    run_to_end(file_sink(stream, out), ws.checkpoint(f"subscriber-{subscriber}"))
    return spark.read.schema(schemas.INSIGHT_MESSAGES).parquet(out)


READ_TOPIC_SQL = """
SELECT message_id, publish_time, value FROM insight_messages
"""


def publish_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the change feed to a topic; return the topic's messages."""
    ws = Workspace.create(spark, "publish_changes")
    topic = ws.topic("movie_changes")
    replication.publish_changes(spark, _feed(data_dir), topic, ws.checkpoint("relay"))
    return replication.read_topic_messages(spark, topic)


PUBLISH_CHANGES_SQL = """
SELECT full_document AS value FROM movie_changes WHERE full_document IS NOT NULL
"""


def replicated_table(spark: SparkSession, data_dir: str, ws: Workspace, restarts: bool = False) -> str:
    table = ws.table("movies")
    load_snapshot(scan_documents(spark, table_path(data_dir, "movie_docs")), table, ws.table("rejected_docs"))
    rejects, ckpt = ws.path("rejects", "movie_changes"), ws.checkpoint("replication")
    if not restarts:
        replication.replicate_changes(spark, _feed(data_dir), table, rejects, ckpt)
        return table

    def writer(state):
        stream = read_change_feed(spark, _feed(data_dir)).select("seq", "full_document").where(
            F.col("full_document").isNotNull())
        handler = replication.replicate_batch(table, rejects, "replication")
        return stream.writeStream.foreachBatch(_interrupt_once(handler, state))

    _run_with_restarts(writer, ckpt)
    return table


def replicate_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot load, then stream accepted post-images into the movies table (append only)."""
    ws = Workspace.create(spark, "replicate_changes")
    return replication.movies_rows(spark, replicated_table(spark, data_dir, ws))


def resume_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replication interrupted after a write and restarted: each post-image still lands once."""
    ws = Workspace.create(spark, "resume_replication")
    return replication.movies_rows(spark, replicated_table(spark, data_dir, ws, restarts=True))


def replicate_topic(spark: SparkSession, data_dir: str, on_error: str = "reject") -> DataFrame:
    """Snapshot load, relay of the change feed to a topic, then that topic streamed into the movies table."""
    ws = Workspace.create(spark, "replicate_topic")
    table, topic = ws.table("movies"), ws.topic("movie_changes")
    load_snapshot(scan_documents(spark, table_path(data_dir, "movie_docs")), table, ws.table("rejected_docs"))
    replication.publish_changes(spark, _feed(data_dir), topic, ws.checkpoint("relay"))
    replication.replicate_topic(spark, topic, table, ws.path("rejects", "topic"), ws.checkpoint("reader"),
                                on_error=on_error)
    return replication.movies_rows(spark, table)


REPLICATED_MOVIES_SQL = f"""
WITH {MAPPED_POST_IMAGES_CTE.strip()}
SELECT _id AS movie_id, title, "cast"[1] AS lead_actor, CAST(year AS BIGINT) AS year, plot
FROM movie_docs WHERE regexp_full_match(_id, '[0-9a-fA-F]{{24}}')
UNION ALL
SELECT f_id, f_title, f_lead, f_year, f_plot FROM mapped WHERE reason IS NULL
"""

INCREMENTAL_INSIGHTS_SQL = f"""
WITH {MAPPED_POST_IMAGES_CTE.strip()},
movies AS (
  SELECT _id AS movie_id, title, plot FROM movie_docs WHERE regexp_full_match(_id, '[0-9a-fA-F]{{24}}')
  UNION ALL
  SELECT f_id, f_title, f_plot FROM mapped WHERE reason IS NULL),
counts AS (SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title)
SELECT m.movie_id, m.title, c.numLoc, m.plot
FROM movies m JOIN counts c ON m.title = c.title
ORDER BY c.numLoc DESC, m.movie_id
"""

CHANGE_COUNTS_BY_HOUR_SQL = f"""
WITH {EVENTS_CTE.strip()}
SELECT date_trunc('hour', ts) AS window_start, op, count(*) AS events FROM ev GROUP BY 1, 2
"""


EARLIEST_INSERT = object()


def find_movie_by_title(spark: SparkSession, data_dir: str, title: str | None | object = EARLIEST_INSERT) -> DataFrame:
    """Look up one movie of the replicated table by exact title (the smallest movie_id wins).

    A null title matches nothing. By default, the title of the earliest accepted insert in the feed is
    looked up, as when checking that a newly inserted document arrived.
    """
    ws = Workspace.create(spark, "find_movie_by_title")
    movies = replication.movies_rows(spark, replicated_table(spark, data_dir, ws))
    if title is not EARLIEST_INSERT:
        probe = spark.createDataFrame([(title,)], "title string")
    else:
        inserts = read_table(spark, data_dir, "movie_changes").where(F.col("op") == "insert")
        probe = (accepted(messages_to_rows(inserts, keep=("seq",)))
                 .orderBy("seq").limit(1).select("title"))
    return movies.join(probe, "title", "left_semi").orderBy("movie_id").limit(1).select(
        "movie_id", "title", "lead_actor", "year", "plot")


def incremental_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location insights over the replicated movies table: snapshot plus appended changes."""
    ws = Workspace.create(spark, "incremental_insights")
    movies = replication.movies_rows(spark, replicated_table(spark, data_dir, ws))
    return insights_of(movies, read_table(spark, data_dir, "film_locations"))


def change_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct change events per UTC hour of change time and operation, counted as a stream."""
    ws = Workspace.create(spark, "change_counts_by_hour")
    ledger = ws.path("ledger")
    monitoring.change_counts_by_hour(spark, _feed(data_dir), ledger, ws.checkpoint("hourly"))
    return monitoring.latest_counts(spark, ledger)


def merge_changes(spark: SparkSession, data_dir: str, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Snapshot load, then merge every change micro-batch into the keyed movies state."""
    ws = Workspace.create(spark, "merge_changes")
    state = ws.table("movies_state")
    snapshot = snapshot_movies(spark, data_dir)
    merge.init_state(snapshot, state, buckets or default_buckets(spark, snapshot.count()))
    rejects, ckpt = ws.path("rejects", "movie_changes"), ws.checkpoint("merge")
    merge.merge_changes(spark, _feed(data_dir), state, rejects, ws.path("ledger"), ckpt)
    return merge.state_to_movies(spark.table(state))


def live_insights(spark: SparkSession, data_dir: str, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """The location insights, kept current while both the movies and the listing change."""
    ws = Workspace.create(spark, "live_insights")
    movies = snapshot_movies(spark, data_dir)
    live.load_tables(ws, movies, read_table(spark, data_dir, "film_locations"), buckets or default_buckets(spark, movies.count()))
    live.follow_changes(ws, _feed(data_dir))
    live.follow_edits(ws, table_path(data_dir, "listing_edits"))
    return live.insights(ws)


LIVE_INSIGHTS_SQL = f"""
WITH {CURRENT_STATE_CTE.strip()},
steps AS (SELECT title, 1 AS step FROM film_locations
          UNION ALL SELECT title, CASE action WHEN 'add' THEN 1 ELSE -1 END FROM listing_edits),
listed AS (SELECT title, CAST(sum(step) AS BIGINT) AS numLoc FROM steps GROUP BY title HAVING sum(step) > 0)
SELECT c.movie_id, c.title, l.numLoc, c.plot FROM cur c JOIN listed l ON c.title = l.title
"""


def _apply_topic(spark: SparkSession, data_dir: str, ws: Workspace, topic: str,
                 buckets: int | None, restarts: bool = False) -> str:
    collection, winners = ws.table("movie_docs"), ws.table("numloc_winners")
    docs = read_table(spark, data_dir, "movie_docs")
    buckets = buckets or default_buckets(spark, docs.count())
    writeback.load_collection(docs, collection, buckets)
    rejects, ckpt = ws.path("rejects", "messages"), ws.checkpoint("writeback")
    if not restarts:
        writeback.apply_insight_messages(spark, topic, collection, winners, rejects, ckpt)
        return collection

    create_bucketed_table(spark, winners, writeback.WINNERS, buckets)

    def writer(state):
        stream = read_topic(spark, topic, schemas.INSIGHT_MESSAGES)
        handler = writeback.apply_updates_batch(collection, winners, rejects)
        return stream.writeStream.foreachBatch(_interrupt_once(handler, state))

    _run_with_restarts(writer, ckpt)
    return collection


def apply_insight_messages(spark: SparkSession, data_dir: str, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Apply the write-back topic to the documents: set numLoc on every document of the title."""
    ws = Workspace.create(spark, "apply_insight_messages")
    return writeback.collection_numloc(spark, _apply_topic(spark, data_dir, ws, _topic(data_dir), buckets))


def resume_write_back(spark: SparkSession, data_dir: str, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Write-back interrupted after a write and restarted: the documents end the same."""
    ws = Workspace.create(spark, "resume_write_back")
    collection = _apply_topic(spark, data_dir, ws, _topic(data_dir), buckets, restarts=True)
    return writeback.collection_numloc(spark, collection)


APPLY_INSIGHT_MESSAGES_SQL = f"""
WITH {PARSED_UPDATES_CTE.strip()},
w AS (SELECT t AS title, max(publish_time) AS pt FROM u WHERE reason IS NULL GROUP BY t),
wn AS (SELECT w.title, max(u.n) AS numLoc FROM w JOIN u ON u.t = w.title AND u.publish_time = w.pt
       WHERE u.reason IS NULL GROUP BY w.title)
SELECT d._id, d.title, coalesce(wn.numLoc, d.numLoc) AS numLoc
FROM movie_docs d LEFT JOIN wn ON d.title = wn.title
"""


def write_back_delay(spark: SparkSession, data_dir: str, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """How long each new or replaced movie waits for the first write-back message of its title."""
    ws = Workspace.create(spark, "write_back_delay")
    delay.create_tables(ws, buckets or default_buckets(spark, read_table(spark, data_dir, "movie_changes").count()))
    delay.follow_changes(ws, _feed(data_dir))
    delay.follow_messages(ws, _topic(data_dir))
    return delay.delays(ws)


WRITE_BACK_DELAY_SQL = f"""
WITH {EVENTS_CTE.strip()},
{MAPPED_POST_IMAGES_CTE.replace("FROM movie_changes", "FROM ev").strip()},
{PARSED_UPDATES_CTE.strip()},
sent AS (SELECT DISTINCT t, publish_time FROM u WHERE reason IS NULL)
SELECT m.seq, m.ts, m.f_id AS movie_id, m.f_title AS title,
       min(epoch_us(s.publish_time) - epoch_us(m.ts)) / 1000000.0 AS delay_s
FROM mapped m LEFT JOIN sent s ON s.t = m.f_title AND s.publish_time BETWEEN m.ts AND m.ts + INTERVAL 7 DAY
WHERE m.reason IS NULL GROUP BY ALL
"""


def publish_insight_messages(insights: DataFrame, topic: str) -> None:
    """Publish insight rows as topic messages with an id and a publish time each."""
    (rows_to_messages(insights)
     .select(F.expr("uuid()").alias("message_id"), F.current_timestamp().alias("publish_time"), "value")
     .write.mode("append").parquet(topic))


def write_back_insights(spark: SparkSession, data_dir: str, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Publish the location insights to a topic, then apply the topic to the documents."""
    ws = Workspace.create(spark, "write_back_insights")
    topic = ws.topic("insights")
    publish_insight_messages(current_insights(spark, data_dir), topic)
    return writeback.collection_numloc(spark, _apply_topic(spark, data_dir, ws, topic, buckets))


WRITE_BACK_SQL = """
WITH c AS (SELECT title, count(*) AS n FROM film_locations GROUP BY title),
m AS (SELECT DISTINCT title FROM movie_docs
      WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}') AND title IN (SELECT title FROM c))
SELECT d._id, d.title, CASE WHEN m.title IS NOT NULL THEN CAST(c.n AS DOUBLE) ELSE d.numLoc END AS numLoc
FROM movie_docs d LEFT JOIN m ON d.title = m.title LEFT JOIN c ON d.title = c.title
"""


def verify_write_back(spark: SparkSession, data_dir: str, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Check the write-back: matching documents carry their title's count, nothing else changed."""
    before = read_table(spark, data_dir, "movie_docs").select("_id", "title", F.col("numLoc").alias("before"))
    after = write_back_insights(spark, data_dir, buckets).select(
        F.col("_id").alias("after_id"), F.col("numLoc").alias("after"))
    counts = (read_table(spark, data_dir, "film_locations").groupBy("title")
              .agg(F.count(F.lit(1)).cast("double").alias("expected")))
    j = (before.join(after, before["_id"] == after["after_id"], "full_outer")
         .join(counts.hint("rebalance"), "title", "left"))
    kept = F.col("after_id").isNotNull()
    matched = kept & F.col("expected").isNotNull()
    unmatched = kept & F.col("expected").isNull()
    return j.agg(
        F.count("after_id").alias("documents"),
        F.count(F.when(kept & F.col("after").isNotNull(), 1)).alias("with_numloc"),
        F.count(F.when(matched, 1)).alias("matched"),
        F.count(F.when(matched & ~F.col("after").eqNullSafe(F.col("expected")), 1)).alias("wrong"),
        F.count(F.when(unmatched & ~F.col("after").eqNullSafe(F.col("before")), 1)).alias("stale"))


VERIFY_WRITE_BACK_SQL = """
WITH c AS (SELECT DISTINCT title FROM film_locations)
SELECT count(*) AS documents,
       count(*) FILTER (WHERE numLoc IS NOT NULL OR title IN (SELECT title FROM c)) AS with_numloc,
       count(*) FILTER (WHERE title IN (SELECT title FROM c)) AS matched,
       CAST(0 AS BIGINT) AS wrong, CAST(0 AS BIGINT) AS stale
FROM movie_docs
"""
