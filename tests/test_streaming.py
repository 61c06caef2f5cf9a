"""Streaming sinks: the table guard, append semantics, replayed batches and restarts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.plans.documents import load_snapshot
from reelsync.sources import read_table
from reelsync.streaming import replication, writeback
from reelsync.workspace import Workspace

OID1, OID2 = "a" * 24, "b" * 24
T0 = dt.datetime(2026, 3, 1, 12, 0)


def post_image(oid, title, plot="p"):
    return json.dumps({"_id": {"$oid": oid}, "title": title, "cast": ["A"], "year": 2000, "plot": plot})


def changes(spark, rows):
    """Change events made up for these tests: (seq, op, doc_key, full_document, update)."""
    data = [(seq, T0 + dt.timedelta(minutes=seq), op, key, doc, upd, T0 + dt.timedelta(minutes=seq, seconds=1))
            for seq, op, key, doc, upd in rows]
    return spark.createDataFrame(data, schemas.MOVIE_CHANGES)


def empty_docs(spark):
    return spark.createDataFrame([], schemas.MOVIE_DOCS)


def test_replication_needs_existing_table(spark):
    ws = Workspace.create(spark, "guard_test")
    with pytest.raises(RuntimeError):
        replication.replicate_changes(spark, ws.path("nofeed"), ws.table("movies"), ws.path("rej"),
                                      ws.checkpoint("c"))
    assert not spark.catalog.tableExists(ws.table("movies"))


def test_append_keeps_every_post_image_and_replay_adds_nothing(spark):
    ws = Workspace.create(spark, "append_test")
    table = ws.table("movies")
    load_snapshot(empty_docs(spark), table)
    batch = changes(spark, [(1, "insert", OID1, post_image(OID1, "T"), None),
                            (2, "replace", OID1, post_image(OID1, "T2"), None),
                            (3, "update", OID1, None, '{"updatedFields": {"plot": "x"}}'),
                            (4, "insert", OID2, "{broken", None)])
    handle = replication.replicate_batch(table, ws.path("rejects"), "test")
    handle(batch, 0)
    handle(batch, 0)
    rows = replication.movies_rows(spark, table).collect()
    assert sorted(r.title for r in rows) == ["T", "T2"]
    rejects = spark.read.parquet(ws.path("rejects"))
    assert [r.payload for r in rejects.collect()] == ["{broken"]
    handle(batch, 1)
    assert replication.movies_rows(spark, table).count() == 4


def test_stream_restart_reads_only_new_files(spark):
    ws = Workspace.create(spark, "restart_test")
    table, feed = ws.table("movies"), ws.path("feed")
    load_snapshot(empty_docs(spark), table)
    changes(spark, [(1, "insert", OID1, post_image(OID1, "T"), None)]).write.parquet(feed + "/part=1")
    args = (spark, feed, table, ws.path("rej"), ws.checkpoint("c"))
    replication.replicate_changes(*args)
    replication.replicate_changes(*args)
    assert replication.movies_rows(spark, table).count() == 1
    changes(spark, [(2, "insert", OID2, post_image(OID2, "U"), None)]).write.parquet(feed + "/part=2")
    replication.replicate_changes(*args)
    assert sorted(r.title for r in replication.movies_rows(spark, table).collect()) == ["T", "U"]


def test_write_back_ignores_older_and_replayed_messages(spark):
    ws = Workspace.create(spark, "writeback_test")
    # Documents and messages made up for this test.
    docs = spark.createDataFrame([("1" * 24, "T", 1.0), ("2" * 24, "T", None), ("3" * 24, "U", 8.0),
                                  ("4" * 24, None, None)], "_id string, title string, numLoc double")
    collection, winners = ws.table("docs"), ws.table("winners")
    writeback.load_collection(docs, collection, 4)
    from reelsync.sinks.bucketed import create_bucketed_table
    create_bucketed_table(spark, winners, writeback.WINNERS, 4)
    handle = writeback.apply_updates_batch(collection, winners, ws.path("rej"))

    def msgs(rows):
        return spark.createDataFrame([(str(i), T0 + dt.timedelta(hours=h), json.dumps(v))
                                      for i, h, v in rows], schemas.INSIGHT_MESSAGES)

    new = msgs([("1", 5, {"title": "T", "numLoc": 3}), ("2", 5, {"title": "Nope", "numLoc": 4})])
    old = msgs([("3", 1, {"title": "T", "numLoc": 99}), ("4", 2, {"title": "T", "numLoc": "bad"})])
    handle(new, 0)
    handle(old, 1)
    handle(new, 0)
    out = {r["_id"]: r.numLoc for r in writeback.collection_numloc(spark, collection).collect()}
    assert out == {"1" * 24: 3.0, "2" * 24: 3.0, "3" * 24: 8.0, "4" * 24: None}


def test_hourly_counts_stream_counts_each_seq_once(spark, sf001):
    from reelsync.plans.streams import change_counts_by_hour
    got = change_counts_by_hour(spark, sf001).agg(F.sum("events")).first()[0]
    assert got == read_table(spark, sf001, "movie_changes").select("seq").distinct().count()


def test_find_movie_by_title_matches_brute_force(spark, sf001):
    from reelsync.operators.mapping import accepted, messages_to_rows
    from reelsync.plans.streams import find_movie_by_title, replicate_changes_query

    replicated = [r.asDict() for r in replicate_changes_query(spark, sf001).collect()]
    inserts = read_table(spark, sf001, "movie_changes").where(F.col("op") == "insert")
    first = accepted(messages_to_rows(inserts)).orderBy("seq").first()
    got = find_movie_by_title(spark, sf001).collect()
    expected_id = min(r["movie_id"] for r in replicated if r["title"] == first.title)
    assert len(got) == 1 and got[0].movie_id == expected_id and got[0].title == first.title
    assert find_movie_by_title(spark, sf001, title=first.title.upper() + " (no such)").count() == 0


def test_replication_compacts_committed_batches_without_losing_rows(spark):
    ws = Workspace.create(spark, "compact_test")
    table, feed = ws.table("movies"), ws.path("feed")
    load_snapshot(empty_docs(spark), table)
    keys = ["%024x" % (i + 1) for i in range(5)]
    for i, key in enumerate(keys):
        changes(spark, [(i + 1, "insert", key, post_image(key, f"T{i}"), None)]).coalesce(1).write.mode(
            "append").parquet(feed)
    replication.replicate_changes(spark, feed, table, ws.path("rej"), ws.checkpoint("c"),
                                  compact_every=2, max_files_per_trigger=1)
    assert sorted(r.title for r in replication.movies_rows(spark, table).collect()) == [f"T{i}" for i in range(5)]
    loads = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert len(loads) <= 3
    replication.compact_loads(spark, table, "replication", 3)
    replication.compact_loads(spark, table, "replication", 3)
    assert replication.movies_rows(spark, table).count() == 5


def test_bad_message_stops_the_topic_reader_on_request(spark):
    from pyspark.errors import StreamingQueryException
    ws = Workspace.create(spark, "topic_test")
    table, topic = ws.table("movies"), ws.topic("t")
    load_snapshot(empty_docs(spark), table)
    messages = [(post_image(OID1, "T"),), ("{broken",)]
    spark.createDataFrame(messages, schemas.TOPIC).coalesce(1).write.parquet(topic)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="not a JSON object"):
            replication.replicate_topic(spark, topic, table, ws.path("rej"), ws.checkpoint("c"), on_error="fail")
        assert replication.movies_rows(spark, table).count() == 0
    replication.replicate_topic(spark, topic, table, ws.path("rej"), ws.checkpoint("c"))
    assert [row.title for row in replication.movies_rows(spark, table).collect()] == ["T"]
    assert [row.payload for row in spark.read.parquet(ws.path("rej")).collect()] == ["{broken"]
