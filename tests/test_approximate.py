"""Approximate answers stay within their stated error."""

import math

from pyspark.sql import functions as F

from reelsync.operators.changes import arrival_lag_seconds, event_arrivals
from reelsync.plans.feed import replication_lag_by_hour
from reelsync.plans.insights import approx_distinct_locations
from reelsync.sources import read_table


def test_distinct_locations_within_tolerance(spark, sf001, odd):
    for d in (sf001, odd):
        fl = read_table(spark, d, "film_locations")
        exact = {r.title: (r.rows, r.d) for r in fl.groupBy("title").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("locations").alias("d")).collect()}
        got = {r.title: (r.rows, r.distinct_locations) for r in approx_distinct_locations(spark, d).collect()}
        assert set(got) == set(exact)
        for title, (rows, est) in got.items():
            assert rows == exact[title][0]
            assert abs(est - exact[title][1]) <= max(1, 0.1 * exact[title][1])


def test_lag_percentiles_are_near_rank_values(spark, sf001):
    ev = event_arrivals(read_table(spark, sf001, "movie_changes"))
    lags = (ev.select(F.window("ts", "1 hour").start.alias("w"),
                      arrival_lag_seconds(F.col("ts"), F.col("arrived_at")).alias("lag"))
            .groupBy("w").agg(F.sort_array(F.collect_list("lag")).alias("lags")))
    exact = {r.w: r.lags for r in lags.collect()}
    got = replication_lag_by_hour(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[r.window_start]
        assert r.events == len(values)
        for p, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s)):
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))
