"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from reelsync.plans import feed as FE
from reelsync.plans import insights as I


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, tiny):
    plan = plan_text(I.location_insights(spark, tiny))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<_id:string,title:string,plot:string>" in schemas
    assert "struct<title:string>" in schemas
    plan = plan_text(FE.change_history_query(spark, tiny))
    assert "full_document" not in "".join(re.findall(r"ReadSchema: ([^\n]*)", plan))


def test_hot_key_is_combined_before_the_shuffle(spark):
    # A made-up table where one title holds a third of all rows.
    rows = [("hot", f"place {i % 7}") for i in range(3000)] + [(f"t{i}", "x") for i in range(6000)]
    df = spark.createDataFrame(rows, "title string, locations string")
    from reelsync.operators.relational import count_by_key
    plan = plan_text(count_by_key(df, "title", "n"))
    tree = plan.split("\n\n")[0]
    nodes = [line.strip(" +-:") for line in tree.splitlines()[1:]]
    kinds = [n.split(" (")[0] for n in nodes]
    shuffle = kinds.index("Exchange")
    assert "HashAggregate" in kinds[shuffle + 1:] and "HashAggregate" in kinds[:shuffle]
    assert "partial_count" in plan
    assert {r.title: r.n for r in count_by_key(df, "title", "n").collect()}["hot"] == 3000
