"""Relational, reshaping, write-back and sink operators on small rows built here."""

from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.operators.relational import count_by_key, join_counts, lookup_equal, order_by_count, top_k
from reelsync.operators.writeback import reduce_updates, update_by_key
from reelsync.sinks import create_table_as, export_csv, overwrite_table
from reelsync.sources import import_csv
from reelsync.workspace import Workspace


def test_count_by_key_counts_rows(spark):
    df = spark.createDataFrame([("T", "x"), ("T", "x"), ("T", None), ("U", "y")], "title string, locations string")
    assert {r.title: r.n for r in count_by_key(df, "title", "n").collect()} == {"T": 3, "U": 1}


def test_join_counts_exact_titles(spark):
    movies = spark.createDataFrame([("1", "T"), ("2", "T"), ("3", None), ("4", "t"), ("5", "T ")],
                                   "movie_id string, title string")
    counts = spark.createDataFrame([("T", 3), (None, 9)], "title string, numLoc long")
    out = order_by_count(join_counts(movies, counts, "title"), "numLoc", "movie_id")
    assert [(r.movie_id, r.numLoc) for r in out.collect()] == [("1", 3), ("2", 3)]


def test_lookup_and_top_k(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1)], "Title string, n long")
    assert [r.Title for r in lookup_equal(df, "title", "b").collect()] == ["b"]
    assert lookup_equal(df, "title", None).count() == 0
    top = top_k(df, 3, [F.col("n").desc(), F.col("Title").asc()]).collect()
    assert [(r["rank"], r.Title) for r in top] == [(1, "c"), (2, "a"), (3, "b")]


def test_update_by_key_sets_every_match_and_inserts_nothing(spark):
    docs = spark.createDataFrame([("1", "T", None, "x"), ("2", "T", 7.0, "y"), ("3", "U", 1.0, "z"),
                                  ("4", None, None, "w")],
                                 "_id string, title string, numLoc double, other string")
    ups = spark.createDataFrame([("T", None, 3.0, "a"), ("T", None, 5.0, "b"), ("V", None, 2.0, "c")],
                                "title string, publish_time timestamp, numLoc double, message_id string")
    winners = reduce_updates(ups)
    assert {r.title: (r.numLoc, r.messages) for r in winners.collect()} == {"T": (5.0, 2), "V": (2.0, 1)}
    out = {r["_id"]: r for r in update_by_key(docs, winners, on="title", set_col="numLoc").collect()}
    assert set(out) == {"1", "2", "3", "4"}
    assert out["1"].numLoc == 5.0 and out["2"].numLoc == 5.0
    assert out["3"].numLoc == 1.0 and out["4"].numLoc is None and out["2"].other == "y"


def test_reduce_updates_latest_then_largest(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2026, 4, 1, 0, 0), dt.datetime(2026, 4, 2, 0, 0)
    ups = spark.createDataFrame([("T", t1, 1.0, "a"), ("T", t0, 9.0, "b"), ("T", t1, 4.0, "c"),
                                 ("T", t1, 4.0, "c")],
                                "title string, publish_time timestamp, numLoc double, message_id string")
    r = reduce_updates(ups).first()
    assert (r.numLoc, r.messages) == (4.0, 3)


def test_create_table_as_keeps_existing_table(spark):
    ws = Workspace.create(spark, "ctas_test")
    t = ws.table("insights")
    first = spark.createDataFrame([("1", "T", 3, "p")], schemas.MOVIE_INSIGHTS)
    second = spark.createDataFrame([("2", "U", 4, "q")], schemas.MOVIE_INSIGHTS)
    assert create_table_as(first, t, "described") is True
    assert create_table_as(second, t, "described") is False
    assert [r.movie_id for r in spark.table(t).collect()] == ["1"]
    comment = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {t}").collect() if r.col_name == "Comment"]
    assert comment and comment[0].data_type == "described"


def test_overwrite_table_replaces_rows(spark):
    ws = Workspace.create(spark, "overwrite_test")
    t = ws.table("insights")
    rows = spark.createDataFrame([("1", "T", 3, "p"), ("2", "U", 4, "q")], schemas.MOVIE_INSIGHTS)
    overwrite_table(rows, t, schemas.MOVIE_INSIGHTS)
    overwrite_table(rows, t, schemas.MOVIE_INSIGHTS)
    assert spark.table(t).count() == 2


def test_csv_round_trip_is_exact(spark):
    ws = Workspace.create(spark, "csv_test")
    # Awkward text made up for this test: separators, quotes, line breaks, padding, empties.
    texts = ["a,b", 'say "hi"', "line1\nline2", "  padded  ", "", None, "café", "\\N?", "\\N", "\\\\N", "\t"]
    rows = [(t, i, float(i) / 3) for i, t in enumerate(texts)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "title string, year int, imdb_rating double")
    path = ws.path("csv")
    export_csv(df, ["title", "year", "imdb_rating"], path)
    back = import_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_json_collection_scan_reads_object_ids(spark, tmp_path):
    from reelsync.sources import scan_json_documents
    # Two documents made up for this test, in extended JSON as a document store exports them.
    lines = ['{"_id": {"$oid": "5f1a2b3c4d5e6f7a8b9c0d1e"}, "title": "T", "year": 1999, "cast": ["A"],'
             ' "imdb": {"rating": 7.5, "votes": 10}, "tomatoes": {"viewer": {"rating": 3.5}}}',
             '{"_id": {"$oid": "5f1a2b3c4d5e6f7a8b9c0d1f"}, "title": null, "cast": []}']
    path = tmp_path / "docs.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = {r["_id"]: r for r in scan_json_documents(spark, str(path)).collect()}
    assert set(rows) == {"5f1a2b3c4d5e6f7a8b9c0d1e", "5f1a2b3c4d5e6f7a8b9c0d1f"}
    first = rows["5f1a2b3c4d5e6f7a8b9c0d1e"]
    assert first.imdb.rating == 7.5 and first.tomatoes.viewer.rating == 3.5 and first.cast == ["A"]
    assert rows["5f1a2b3c4d5e6f7a8b9c0d1f"].cast == []


def test_json_field_presence_counts_explicit_nulls(spark, tmp_path):
    from reelsync.operators.relational import field_exists
    from reelsync.sources import scan_json_field
    # Three documents made up for this test: a value, an explicit null, no field.
    lines = ['{"_id": {"$oid": "a"}, "numLoc": 2}', '{"_id": {"$oid": "b"}, "numLoc": null}',
             '{"_id": {"$oid": "c"}}']
    path = tmp_path / "docs.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    found = sorted(r["_id"] for r in field_exists(scan_json_field(spark, str(path), "numLoc"), "numLoc").collect())
    assert found == ["a", "b"]


def test_table_helpers(spark):
    import pytest as _pytest

    from reelsync.operators.relational import limit_rows
    from reelsync.sinks import append_to_existing_table
    from reelsync.sources import scan_table

    ws = Workspace.create(spark, "helpers_test")
    t = ws.table("insights")
    rows = spark.createDataFrame([("2", "U", 4, "q"), ("1", "T", 4, "p")], schemas.MOVIE_INSIGHTS)
    with _pytest.raises(RuntimeError):
        append_to_existing_table(rows, t)
    assert not spark.catalog.tableExists(t)
    overwrite_table(rows, t, schemas.MOVIE_INSIGHTS)
    append_to_existing_table(rows.select("plot", "numLoc", "title", "movie_id"), t)
    table = scan_table(spark, t)
    assert table.count() == 4 and table.columns == ["movie_id", "title", "numLoc", "plot"]
    first = limit_rows(table, 1, order_by=["numLoc", "movie_id"]).collect()
    assert [r.movie_id for r in first] == ["1"]


def test_json_text_must_be_one_whole_value(spark):
    from reelsync.functions.columns import object_id_hex
    from reelsync.functions.json import is_json_object, json_number_text, parse_json, truncate_to_int
    # Texts made up for this test; only the last three are well-formed objects.
    texts = ['{"a": 1} xyz', '{"a": 1}}', '{"a": 1}, 2', '{"a": 1}, true', "", "[1]", "7", None,
             '{"a": 1e20, "_id": {"$oid": "5f1a2b3c4d5e6f7a8b9c0d1e"}}',
             '{"a": 12345678901234567.5, "_id": {"$oid": "5f1a2b3c4d5e6f7a8b9c0d1e\\n"}}',
             '{"a": "9007199254740993"}']
    rows = spark.createDataFrame([(at, text) for at, text in enumerate(texts)], "at int, text string")
    parsed = rows.select("at", parse_json("text").alias("v"))
    got = parsed.select(is_json_object("v"), json_number_text("v", "$.a"), object_id_hex("v"),
                        truncate_to_int("v", "$.a")).orderBy("at").collect()
    assert [row[0] for row in got] == [False] * 8 + [True] * 3
    assert [row[1] for row in got[8:]] == ["100000000000000000000", "12345678901234567.5", None]
    assert [row[2] for row in got[8:]] == ["5f1a2b3c4d5e6f7a8b9c0d1e", None, None]
    assert got[10][3] == 9007199254740993


def test_overwrite_replaces_all_partitions_in_either_mode(spark):
    from reelsync.sinks.writers import overwrite_table
    from reelsync.workspace import Workspace
    table = Workspace.create(spark, "overwrite").table("parts")
    spark.sql(f"CREATE TABLE {table} (a int, p string) USING parquet PARTITIONED BY (p)")
    mode = "spark.sql.sources.partitionOverwriteMode"
    for setting in ("dynamic", "static"):
        spark.conf.set(mode, setting)
        try:
            for part in ("x", "y"):
                overwrite_table(spark.createDataFrame([(1, part)], "a int, p string"), table)
                assert [row.p for row in spark.table(table).collect()] == [part]
            assert spark.conf.get(mode).lower() == setting
        finally:
            spark.conf.unset(mode)


def test_hourly_counts_keep_late_events_and_drop_late_copies(spark, tmp_path):
    from datetime import datetime, timedelta
    from reelsync.streaming import monitoring
    start = datetime(2026, 3, 1, 10)
    # Events made up for this test: one copy comes nine days late, one event has an old ingest time.
    batches = [[(1, 0, 0), (2, 0, 20)], [(1, 0, 9 * 24), (3, 0, -48)], [(4, 1, 5), (2, 0, 30)]]
    feed = tmp_path / "feed"
    for batch in batches:
        rows = [(seq, start + timedelta(hours=hour), "delete", "k", None, None, start + timedelta(hours=lag)) for seq, hour, lag in batch]
        columns = ["seq", "ts", "op", "doc_key", "full_document", "update_description", "ingested_at"]
        spark.createDataFrame(rows, "seq bigint, ts timestamp, op string, doc_key string, full_document string, "
                              "update_description string, ingested_at timestamp").toDF(*columns).coalesce(1).write.mode("append").parquet(str(feed))
        monitoring.change_counts_by_hour(spark, str(feed), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    counts = monitoring.latest_counts(spark, str(tmp_path / "out")).orderBy("window_start").collect()
    assert [row.events for row in counts] == [3, 1]


def test_lasting_workspace_keeps_stored_insights_and_rejected_documents(spark, tiny):
    from reelsync.plans.documents import load_snapshot
    from reelsync.plans.insights import store_insights
    from reelsync.session import new_run_dir
    root = new_run_dir(spark, "lasting")
    first = store_insights(spark, tiny, Workspace.open(spark, root, "lasting_test"))
    overwrite_table(spark.createDataFrame([("1", "T", 3, "p")], schemas.MOVIE_INSIGHTS), "lasting_test.movie_insights")
    assert first.columns == ["movie_id", "title", "numLoc", "plot"]
    again = store_insights(spark, tiny, Workspace.open(spark, root, "lasting_test"))
    assert [row.movie_id for row in again.collect()] == ["1"]
    # Documents made up for this test, one with a bad key.
    docs = spark.createDataFrame([("a" * 24, "T", ["A"]), ("bad", "U", None)], "_id string, title string, cast array<string>")
    docs = docs.select(*[F.col(f.name) if f.name in docs.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.MOVIE_DOCS.fields])
    for _ in range(2):
        assert load_snapshot(docs, "lasting_test.movies", "lasting_test.rejected_docs").count() == 1
        assert [(row["_id"], row.title) for row in spark.table("lasting_test.rejected_docs").collect()] == [("bad", "U")]


def test_rewriting_buckets_leaves_them_whole_on_failure(spark):
    import pytest
    from reelsync.sinks.bucketed import bucket_of, create_bucketed_table, rewrite_buckets
    table = Workspace.create(spark, "buckets").table("keyed")
    rows = spark.createDataFrame([(str(i), i) for i in range(20)], "key string, n int").withColumn("bucket", bucket_of("key", 4))
    create_bucketed_table(spark, table, rows.drop("bucket").schema, 4)
    rewrite_buckets(rows, table, [0, 1, 2, 3])
    doubled = spark.table(table).withColumn("n", F.col("n") * 2)
    with pytest.raises(Exception, match="made to fail"):
        rewrite_buckets(doubled.withColumn("n", F.when(F.col("key") == "7", F.raise_error(F.lit("made to fail")).cast("int"))
                                           .otherwise(F.col("n"))), table, [0, 1, 2, 3])
    assert spark.table(table).agg(F.sum("n")).first()[0] == 190
    rewrite_buckets(doubled.where("bucket = 1"), table, [1])
    got = {row.key: row.n for row in spark.table(table).collect()}
    ones = {row.key for row in rows.where("bucket = 1").collect()}
    assert got == {str(i): i * (2 if str(i) in ones else 1) for i in range(20)} and ones
