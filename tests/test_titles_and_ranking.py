"""Nearest titles, the stored ranking and place sketches against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reelsync.operators.similar import nearest_texts
from reelsync.plans import insights, listing
from reelsync.sources import read_table
from reelsync.workspace import Workspace
from tests.oracle import assert_same


def edits_between(one, other):
    row = list(range(len(other) + 1))
    for at, a in enumerate(one, 1):
        last, row[0] = row[0], at
        for to, b in enumerate(other, 1):
            last, row[to] = row[to], min(row[to] + 1, row[to - 1] + 1, last + (a != b))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_nearest_texts_by_brute_force(spark, edits):
    draw = random.Random(edits)
    word = lambda size: "".join(draw.choice("ab漢😀 ") for _ in range(size))
    others = sorted({word(draw.randrange(12)) for _ in range(120)} | {""})
    texts = sorted({word(draw.randrange(14)) for _ in range(80)} | {"", "a"})
    found = nearest_texts(spark.createDataFrame([(t,) for t in texts], "text string"),
                          spark.createDataFrame([(t, f"name {t}") for t in others], "text string, name string"), edits)
    want = set()
    for text in texts:
        best = min((edits_between(text, other), f"name {other}".encode()) for other in others)
        if best[0] <= edits:
            want.add((text, best[1].decode(), best[0]))
    assert set(map(tuple, found.collect())) == want


def test_nearest_texts_are_never_gathered_in_one_place(spark):
    texts = spark.createDataFrame([("a title", "name")], "text string, name string")
    plan = nearest_texts(texts.select("text"), texts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_nearest_titles_on_whole_tables(spark, sf001, odd):
    for data in (sf001, odd):
        near = {row.title: row.near_match for row in insights.unmatched_location_titles(spark, data).collect()}
        found = listing.nearest_titles(spark, data).collect()
        assert len(found) == len(near)
        assert all((row.edits == 0) == near[row.title] for row in found)
        assert all((row.edits is None) == (row.nearest_title is None) for row in found)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_ranking_equals_sql(spark, data_root, table):
    assert_same(insights.rank_all_movies(spark, f"{data_root}/{table}"), f"{data_root}/{table}", insights.RANK_ALL_MOVIES_SQL)


def test_places_of_any_span(spark, sf001):
    ws = Workspace.create(spark, "sketch_test")
    adds = read_table(spark, sf001, "listing_edits").where("action = 'add'").withColumn("day", F.to_date("edited_at"))
    for row in listing.places_by_period(spark, sf001, ws).join(
            adds.groupBy("title", F.trunc("day", "month").alias("start")).agg(
                F.count("*").alias("n"), F.countDistinct("locations").alias("exact")), ["title", "start"]).where(
            "period = 'month'").collect():
        assert row.adds == row.n and abs(row.places - row.exact) <= max(1, 0.1 * row.exact)
    first, last = dt.date(2026, 3, 5), dt.date(2026, 3, 20)
    exact = {row.title: tuple(row)[1:] for row in adds.where(F.col("day").between(first, last)).groupBy("title").agg(
        F.count("*"), F.countDistinct("locations")).collect()}
    found = listing.places_between(spark.table(ws.table("place_sketches")), first, last).collect()
    assert len(found) == len(exact)
    assert all(row.adds == exact[row.title][0] and abs(row.places - exact[row.title][1]) <= max(1, 0.1 * exact[row.title][1])
               for row in found)
    weeks = listing.places_by_period(spark, sf001).where("period = 'week'").select(F.dayofweek("start")).distinct().collect()
    assert [tuple(row) for row in weeks] == [(2,)]
