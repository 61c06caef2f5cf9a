"""Versions of movies and the profile of document fields."""

import datetime as dt
import json

from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.plans import history
from reelsync.plans.feed import current_movie_state
from tests.test_streaming import OID1, OID2, T0, changes, post_image


def test_versions_follow_the_events_in_order(spark):
    snapshot = spark.createDataFrame([(OID2, "Old", "A", 1990, "p0")], schemas.MOVIES)
    events = changes(spark, [(1, "insert", OID1, post_image(OID1, "T", "p1"), None),
                             (2, "replace", OID1, post_image(OID1, "T", "p1"), None),
                             (3, "update", OID1, None, '{"updatedFields": {"plot": "p3"}}'),
                             (4, "delete", OID1, None, None),
                             (5, "update", OID1, None, '{"updatedFields": {"plot": "ghost"}}'),
                             (6, "insert", OID1, post_image(OID1, "T", "p3"), None),
                             (7, "update", OID2, None, '{"updatedFields": {"plot": "p7"}}'),
                             (8, "replace", OID2, "{broken", None)])
    want = [(OID1, 1, "p1", 1, 3), (OID1, 2, "p3", 3, 4), (OID1, 3, "p3", 6, None),
            (OID2, 1, "p0", None, 7), (OID2, 2, "p7", 7, None)]
    for ranges in (1, 3, 1000):
        got = history.movie_versions(snapshot, events.union(events), ranges).collect()
        assert sorted((r.movie_id, r.version, r.plot, r.from_seq, r.to_seq) for r in got) == sorted(want, key=lambda r: r[:2])
        assert all((r.valid_from is None) == (r.from_seq is None) for r in got)
        assert {r.valid_to for r in got if r.to_seq == 7} == {T0 + dt.timedelta(minutes=7)}


def test_post_images_are_read_once(spark):
    snapshot = spark.createDataFrame([(OID2, "Old", "A", 1990, "p0")], schemas.MOVIES)
    events = changes(spark, [(1, "insert", OID1, post_image(OID1, "T", "p1"), None)])
    plan = history.movie_versions(snapshot, events)._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json" not in plan.lower() and "full_document" not in plan


def test_open_versions_are_the_current_movies(spark, odd, sf001):
    for data in (odd, sf001):
        versions = history.movie_history(spark, data)
        current = current_movie_state(spark, data)
        latest = versions.where(F.col("to_seq").isNull()).select(*current.columns)
        assert latest.exceptAll(current).isEmpty() and current.exceptAll(latest).isEmpty()


def test_field_profile_tells_types_apart(spark):
    # Documents made up for this test.
    texts = ['{"a": 1, "b": {"c": [1, 1.0, null, {"d": true}]}}', '{"a": 1e2, "b": []}', '{"a": NaN}', "[1]", "{", None]
    rows = spark.createDataFrame([(T0 + dt.timedelta(hours=i), text) for i, text in enumerate(texts)],
                                 "ts timestamp, full_document string")
    got = {(r.path, r.type): (r.documents, r.first_ts, r.last_ts) for r in history.field_profile(rows).collect()}
    first, second = T0, T0 + dt.timedelta(hours=1)
    assert got == {key: (1, at, at) for key, at in [
        (("a", "integer"), first), (("a", "number"), second), (("b", "object"), first), (("b", "array"), second),
        (("b.c", "array"), first), (("b.c[]", "integer"), first), (("b.c[]", "number"), first), (("b.c[]", "null"), first),
        (("b.c[]", "object"), first), (("b.c[].d", "boolean"), first)]}
    assert history.value_paths(json.dumps({"k": "v"})) == {("k", "string")}
