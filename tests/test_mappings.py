"""Edge cases of the row mappings and column functions, on small rows built here."""

import json

import pytest
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions import (
    coerce_types, first_element, object_id_hex, parse_json, to_json_message, truncate_to_int,
    utf8_decode, utf8_encode,
)
from reelsync.operators.mapping import (
    accepted, documents_to_rows, messages_to_rows, messages_to_updates, rejected, rows_to_messages,
)

OID = "5f1a2b3c4d5e6f7a8b9c0d1e"


def doc(**fields):
    """A post-image made up for these tests; ``...`` leaves a field out."""
    base = {"_id": {"$oid": OID}, "title": "T", "cast": ["A", "B"], "year": 1999, "plot": "P"}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def mapped(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, full_document string")
    return {r.seq: r for r in messages_to_rows(df).collect()}


def test_strict_mapping_edge_cases(spark):
    cases = [
        doc(),                                   # complete
        doc(cast=[]),                            # empty cast rejects
        doc(cast=...),                           # missing cast rejects
        doc(title=...),                          # missing title rejects
        doc(plot=...),                           # missing plot rejects
        doc(year=...),                           # missing year rejects
        doc(year="1999"),                        # numeric text
        doc(year=1999.9),                        # fraction truncates
        doc(year="2012è"),                  # junk text rejects
        doc(year={"$numberLong": "1999"}),       # 64-bit wrapper
        doc(title=1984),                         # numeric title
        doc(title=1984.0),                       # whole double title
        doc(_id="short"),                        # not an ObjectId
        doc(_id=...),                            # missing key
        '{"_id": {"$oid": "' + OID + '"}, "title": "T", "ca',  # cut-off JSON
        "[1, 2]",                                # not an object
        doc(plot=""),                            # empty plot allowed
        doc(cast=[None, "B"]),                   # first element not a string
        doc(title=None),                         # null title rejects
        doc(year=-1999.9),                       # truncates toward zero
        doc(extra={"nested": [1, 2]}),           # unknown keys ignored
        doc(title="café"),                  # non-ASCII text
        doc(_id={"$oid": OID.upper()}),          # upper-case hex is lower-cased
    ]
    rows = mapped(spark, cases)
    ok = {i for i, r in rows.items() if r.reason is None}
    assert ok == {0, 6, 7, 9, 10, 11, 16, 19, 20, 21, 22}
    assert rows[0].lead_actor == "A" and rows[0].year == 1999 and rows[0].movie_id == OID
    assert rows[6].year == 1999 and rows[7].year == 1999 and rows[9].year == 1999
    assert rows[10].title == "1984" and rows[11].title == "1984"
    assert rows[19].year == -1999
    assert rows[21].title == "café"
    assert rows[22].movie_id == OID
    for i, r in rows.items():
        if r.reason is not None:
            assert r.reason and r.movie_id is None and r.title is None and r.year is None


def test_escaped_and_raw_non_ascii_parse_alike(spark):
    raw = '{"plot": "café"}'
    escaped = '{"plot": "caf\\u00e9"}'
    df = spark.createDataFrame([(raw,), (escaped,)], "t string")
    v = parse_json("t")
    out = [r.p for r in df.select(F.try_variant_get(v, "$.plot", "string").alias("p")).collect()]
    assert out == ["café", "café"]


def test_truncate_and_object_id(spark):
    df = spark.createDataFrame([
        ('{"year": 2001.99, "_id": {"$oid": "ABCDEF0123456789abcdef01"}}',),
        ('{"year": "abc", "_id": {"$oid": 123456789012345678901234}}',),
        ('{"year": null, "_id": "abcdef0123456789abcdef01"}',),
        ("not json",),
    ], "t string")
    v = parse_json("t")
    rows = df.select(truncate_to_int(v, "$.year").alias("y"), object_id_hex(v).alias("o")).collect()
    assert [r.y for r in rows] == [2001, None, None, None]
    assert [r.o for r in rows] == ["abcdef0123456789abcdef01", None, None, None]


def test_snapshot_mapping_keeps_nulls_and_rejects_bad_keys(spark):
    docs = spark.createDataFrame([
        (OID, None, None, None, None),
        (OID[:-1] + "f", "  Padded  ", 2001, [], "p"),
        ("zz", "T", 2001, ["X"], "p"),
    ], "_id string, title string, year int, cast array<string>, plot string")
    out = documents_to_rows(docs)
    good = {r.movie_id: r for r in accepted(out).collect()}
    assert set(good) == {OID, OID[:-1] + "f"}
    assert good[OID].lead_actor is None and good[OID].title is None
    assert good[OID[:-1] + "f"].title == "  Padded  " and good[OID[:-1] + "f"].lead_actor is None
    assert [r.reason for r in rejected(out).collect()] == ["_id is not 24 hex digits"]


def test_first_element_never_fails(spark):
    df = spark.createDataFrame([(None,), ([],), ([None, "b"],), (["a"],)], "c array<string>")
    assert [r.x for r in df.select(first_element("c").alias("x")).collect()] == [None, None, None, "a"]


def test_update_messages(spark):
    texts = [
        '{"title": "T", "numLoc": 3}', '{"title": "T", "numLoc": "12"}', '{"title": "T", "numLoc": 2.5}',
        '{"title": "T", "numLoc": "n/a"}', '{"title": null, "numLoc": 1}', '{"numLoc": 1}',
        '{"title": 5, "numLoc": 1}', '{"title": "", "numLoc": 1}', '{"title": "T", "numLoc": 1',
        '{"title": "T"}',
    ]
    df = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(texts)],
                               "message_id string, publish_time timestamp, value string")
    rows = {r.message_id: r for r in messages_to_updates(df).collect()}
    assert {k for k, r in rows.items() if r.reason is None} == {"0", "1", "2", "7"}
    assert rows["1"].numLoc == 12.0 and rows["2"].numLoc == 2.5 and rows["7"].title == ""


def test_coerce_types(spark):
    df = spark.createDataFrame([('{"title": 1984, "numLoc": "7"}',), ('{"title": "x", "numLoc": 2.5}',),
                                ('{"title": [1], "numLoc": "n/a"}',)], "value string")
    title, num, whole = coerce_types("value")
    rows = df.select(title.alias("t"), num.alias("n"), whole.alias("w")).collect()
    assert [tuple(r) for r in rows] == [("1984", 7.0, 7), ("x", 2.5, None), (None, None, None)]


def test_messages_keep_nulls_and_order(spark):
    df = spark.createDataFrame([("m1", None, None, None, "pé\n\"q\"")],
                               "movie_id string, title string, lead_actor string, year bigint, plot string")
    value = df.select(to_json_message("movie_id", "title", "lead_actor", "year", "plot").alias("v")).first().v
    parsed = json.loads(value)
    assert list(parsed) == ["movie_id", "title", "lead_actor", "year", "plot"]
    assert parsed["title"] is None and parsed["plot"] == "pé\n\"q\""


def test_insight_messages_defaults_and_required_key(spark):
    ok = spark.createDataFrame([("m", None, None, None)], schemas.MOVIE_INSIGHTS)
    msg = json.loads(rows_to_messages(ok).first().value)
    assert msg == {"movie_id": "m", "title": "", "numLoc": 0, "plot": ""}
    assert list(msg) == ["movie_id", "title", "numLoc", "plot"]
    bad = spark.createDataFrame([(None, "t", 1, "p")], schemas.MOVIE_INSIGHTS)
    with pytest.raises(Exception):
        rows_to_messages(bad).collect()


def test_utf8_round_trip(spark):
    texts = ["plain", "café 日本", "esc \\u00e9", ""]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(utf8_encode("v").alias("b"), utf8_decode(utf8_encode("v")).alias("d")).collect()
    assert [r.d for r in rows] == texts
    assert [len(r.b) for r in rows] == [len(t.encode("utf-8")) for t in texts]
