"""Order values per city stay right however the two feeds are cut, over restarts and replays."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from logtide.sources.topics import read_table
from logtide.streaming import order_values
from logtide.streaming.runner import StreamDirs
from tests.helpers import rows_of, sql_rows
from tests.test_streaming import land

OPTS = {"glob": "{table}-*.parquet", "max_files_per_trigger": 1}


def _expected(duck):
    return sql_rows(duck, order_values.LIVE_ORDER_VALUE_BY_CITY_SQL, ["city", "order_status", "orders", "order_value"])


def test_whole_feeds(spark, sf_small, duck_small):
    got = order_values.live_order_value_by_city(spark, sf_small)
    assert rows_of(got) == _expected(duck_small) != []


@pytest.mark.parametrize("order_files, profile_files", [(4, 1), (2, 4)])
def test_batches_and_restart(spark, sf_small, duck_small, order_files, profile_files):
    folder = tempfile.mkdtemp(prefix="logtide-values-")
    dirs, catalog = StreamDirs(tempfile.mkdtemp(prefix="logtide-values-run-")), read_table(spark, sf_small, "catalog")
    # The newest half of the orders arrives first: only rec_id decides which record is current.
    land(sf_small, "order_feed", folder, order_files, only=range(order_files // 2, order_files))
    land(sf_small, "profile_feed", folder, profile_files)
    order_values.order_values_run(spark, folder, catalog, dirs, **OPTS)
    land(sf_small, "order_feed", folder, order_files, only=range(order_files // 2))
    order_values.order_values_run(spark, folder, catalog, dirs, **OPTS)
    assert rows_of(order_values.current_values(spark, dirs.sink)) == _expected(duck_small)


def test_moves_deletes_and_exchanged_orders(spark):
    """Made-up shoppers: one moves, one is deleted, one comes back, one has an order exchanged for a dearer one."""
    totals = f"shopper_id long, order_status string, orders long, amount {order_values.AMOUNT}"
    had = spark.createDataFrame([(n, "paid", orders, Decimal(5)) for n, orders in ((1, 2), (2, 1), (3, 1))], totals)
    before = spark.createDataFrame([(1, 1, "Oslo"), (2, 2, "Oslo"), (3, 3, None), (4, 3, "Bonn")], order_values.HOMES)
    after = spark.createDataFrame([(1, 4, "Rome"), (2, 5, None), (3, 6, "Oslo"), (4, 3, "Bonn")], order_values.HOMES)
    changes = spark.createDataFrame([(4, "paid", 0, Decimal(7))], totals)
    got = order_values.city_changes(changes, had, before, after)
    assert {r.city: (r.orders, int(r.amount)) for r in got.collect()} == {"Oslo": (-2, -5), "Rome": (2, 5), "Bonn": (0, 7)}


def test_replayed_batch_counts_once(spark, sf_small, duck_small):
    """A batch whose tables were written but that was not marked as done runs again."""
    dirs, catalog = StreamDirs(tempfile.mkdtemp(prefix="logtide-values-run-")), read_table(spark, sf_small, "catalog")
    order_values.order_values_run(spark, sf_small, catalog, dirs)
    os.rename(f"{dirs.checkpoint}/commits", f"{dirs.checkpoint}/undone")
    order_values.order_values_run(spark, sf_small, catalog, dirs)
    assert rows_of(order_values.current_values(spark, dirs.sink)) == _expected(duck_small)
