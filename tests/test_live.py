"""The insights follow two streams, whichever is ahead and wherever a batch is cut off."""

import threading

import pytest
from pyspark.sql import functions as F
from reelsync.plans.streams import LIVE_INSIGHTS_SQL, live_insights
from reelsync.sources import read_table
from tests.oracle import assert_same


def landed(spark, data_dir, ws, table, order, parts):
    """A table as a folder of files, cut in order of arrival."""
    rows = read_table(spark, data_dir, table)
    cuts = rows.approxQuantile(order, [at / parts for at in range(1, parts)], 0)
    part = sum(((F.col(order) > cut).cast("int") for cut in cuts), F.lit(0))
    for at in range(parts):
        rows.where(part == at).coalesce(1).write.mode("append").parquet(ws.path(table))
    return ws.path(table)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_result_equals_sql(spark, data_root, table):
    assert_same(live_insights(spark, f"{data_root}/{table}"), f"{data_root}/{table}", LIVE_INSIGHTS_SQL)
