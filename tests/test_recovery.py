"""The restored collection against a plain replay of the events, one after the other."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.json import parse_json, truncate_to_int
from reelsync.operators import reconcile
from reelsync.operators.changes import dedupe_events
from reelsync.operators.mapping import accepted, documents_to_rows
from reelsync.operators.restore import restore_documents
from reelsync.plans import recovery
from reelsync.plans.streams import replicate_changes_query
from reelsync.sources import read_table
from reelsync.streaming.replication import movies_rows
from reelsync.workspace import Workspace
from tests.test_streaming import OID1, OID2, changes


def replay(docs, events):
    """The documents after the events in order; handles the fields and paths that the feed carries."""
    state = {}
    for doc in docs:
        state.setdefault(doc["_id"], []).append(doc)
    for event in sorted(events, key=lambda event: event.seq):
        if event.op == "delete":
            state.pop(event.doc_key, None)
        elif event.op in ("insert", "replace"):
            try:
                new = json.loads(event.full_document)
            except (TypeError, ValueError):
                continue
            if isinstance(new, dict):
                doc = {field.name: new.get(field.name) for field in schemas.MOVIE_DOCS}
                title = doc["title"]
                doc |= {"_id": event.doc_key, "year": event.year, "title": title if title is None else str(title)}
                if not isinstance(doc["cast"], list):
                    doc["cast"] = None
                state[event.doc_key] = [doc]
        elif event.op == "update":
            change = {"updatedFields": {}, "removedFields": []} | json.loads(event.update_description or "{}")
            for doc in state.get(event.doc_key, []):
                for path, value in change["updatedFields"].items():
                    if path == "imdb.votes":
                        doc["imdb"] = (doc["imdb"] or {"rating": None}) | {"votes": value}
                    else:
                        doc[path] = value
                for path in change["removedFields"]:
                    doc[path] = None
    return sorted(json.dumps(doc, sort_keys=True) for docs in state.values() for doc in docs)


@pytest.mark.parametrize("name", ["tiny", "odd"])
def test_restored_documents_equal_a_replay(spark, request, name):
    data = request.getfixturevalue(name)
    events = dedupe_events(read_table(spark, data, "movie_changes")).withColumn(
        "year", truncate_to_int(parse_json("full_document"), "$.year"))
    docs = [row.asDict(recursive=True) for row in read_table(spark, data, "movie_docs").collect()]
    got = recovery.restore_documents(spark, data)
    assert got.columns == schemas.MOVIE_DOCS.names
    assert sorted(json.dumps(row.asDict(recursive=True), sort_keys=True) for row in got.collect()) == replay(docs, events.collect())


def test_nested_updates(spark):
    # Documents and events made up for this test.
    snapshot = spark.createDataFrame([(OID1, "T", {"rating": 5.0, "votes": 1}), (OID2, "U", None)],
                                     "_id string, title string, imdb struct<rating:double,votes:int>")
    for field in schemas.MOVIE_DOCS:
        if field.name not in snapshot.columns:
            snapshot = snapshot.withColumn(field.name, F.lit(None).cast(field.dataType))

    def update(seq, key, fields, removed=()):
        return seq, "update", key, None, json.dumps({"updatedFields": fields, "removedFields": list(removed)})

    events = [update(1, OID1, {"imdb": {"rating": 7, "votes": "many"}, "runtime": 90.5, "genres": ["a", 1]}),
              update(2, OID1, {"tomatoes.critic.meter": 80, "numLoc": 3, "unknown": 1}),
              update(3, OID2, {}, ["imdb.votes", "title"]),
              update(4, OID2, {"languages": ["x"], "awards.wins": 2}),
              update(5, OID2, {"awards.wins": 3, "tomatoes.fresh": 1}),
              update(6, OID2, {}, ["tomatoes"]),
              (7, "replace", OID2, "[]", None)]
    feed = changes(spark, events)
    got = {row["_id"]: row.asDict(recursive=True) for row in restore_documents(snapshot, feed).collect()}
    nothing = dict.fromkeys(schemas.MOVIE_DOCS.names)
    critic = {"rating": None, "numReviews": None, "meter": 80}
    assert got[OID1] == nothing | {"_id": OID1, "title": "T", "imdb": {"rating": 7.0, "votes": None}, "numLoc": 3.0,
                                   "tomatoes": {"fresh": None, "rotten": None, "viewer": None, "critic": critic}}
    assert got[OID2] == nothing | {"_id": OID2, "languages": ["x"], "awards": {"wins": 3, "nominations": None}}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_reconciled_table_equals_the_collection(spark, data_root, table):
    data, ws = f"{data_root}/{table}", Workspace.create(spark, "reconcile_test")
    before = recovery.reconcile_movies(spark, data, ws).collect()
    right = sorted(map(tuple, accepted(documents_to_rows(spark.table(ws.table("movie_docs")))).collect()), key=str)
    assert sorted(map(tuple, movies_rows(spark, ws.table("movies")).collect()), key=str) == right
    table_rows = Counter(tuple(row) for row in replicate_changes_query(spark, data).collect())
    good, want = {row[0]: row for row in right}, {}
    for key in {row[0] for row in table_rows} | set(good):
        own = {row: n for row, n in table_rows.items() if row[0] == key}
        counts = (key in good, sum(own.values()), own.get(good.get(key), 0))
        if counts != (True, 1, 1):
            want[key] = counts
    assert {row.movie_id: tuple(row)[1:] for row in before} == want and want
    assert recovery.reconcile_movies(spark, data, ws).count() == 0


def test_only_ranges_with_other_digests_are_compared(spark):
    rows = spark.createDataFrame([(f"k{at}", None if at % 3 else "x", None) for at in range(500)], "movie_id string, a string, b string")
    other = rows.withColumn("b", F.when(F.col("movie_id") == "k7", "y"))
    swapped = rows.withColumns({"a": F.col("b"), "b": F.col("a")})
    assert reconcile.differing_ranges(rows, rows.repartition(7), "movie_id", 50).count() == 0
    assert reconcile.differing_ranges(rows, other, "movie_id", 50).count() == 1
    uneven = rows.where("a is not null").select(reconcile._range_of("movie_id", 50)).distinct()
    assert reconcile.differing_ranges(rows, swapped, "movie_id", 50).count() == uneven.count() > 40
    assert [tuple(row) for row in reconcile.disagreements(rows, other, "movie_id", 50).collect()] == [("k7", True, 1, 0)]
