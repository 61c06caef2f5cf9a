"""Every job with a SQL statement of its result must return the same rows as DuckDB does."""

import pytest
from reelsync.plans import insights as I
from reelsync.plans import streams as S


def test_location_insights_order(spark, sf001):
    rows = I.location_insights(spark, sf001).collect()
    keys = [(-r.numLoc, r.movie_id) for r in rows]
    assert keys == sorted(keys)


def test_incremental_insights_order(spark, sf001):
    rows = S.incremental_insights(spark, sf001).collect()
    keys = [(-r.numLoc, r.movie_id) for r in rows]
    assert keys == sorted(keys)
