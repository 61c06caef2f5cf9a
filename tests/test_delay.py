"""Write-back delays from two streams, against SQL over both tables."""

import pytest

from reelsync.plans.streams import WRITE_BACK_DELAY_SQL, write_back_delay
from reelsync.streaming import delay
from reelsync.workspace import Workspace
from tests.oracle import assert_same
from tests.test_live import landed


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_result_equals_sql(spark, data_root, table):
    assert_same(write_back_delay(spark, f"{data_root}/{table}"), f"{data_root}/{table}", WRITE_BACK_DELAY_SQL)


def test_messages_ahead_in_several_batches_and_a_replay(spark, tiny):
    ws = Workspace.create(spark, "delay_test")
    delay.create_tables(ws, 3)
    changes = landed(spark, tiny, ws, "movie_changes", "seq", 3)
    delay.follow_messages(ws, f"{tiny}/insight_messages.parquet")
    delay.follow_changes(ws, changes, max_files_per_trigger=1)
    assert_same(delay.delays(ws), tiny, WRITE_BACK_DELAY_SQL)
    again = Workspace(spark, ws.path("again"), ws.database)  # the same tables, all messages delivered once more
    delay.follow_messages(again, f"{tiny}/insight_messages.parquet")
    assert_same(delay.delays(ws), tiny, WRITE_BACK_DELAY_SQL)
