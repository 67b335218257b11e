"""Value of current orders per city and status, while orders and shoppers keep changing.

An order counts in the city where its shopper lives now.  Orders are therefore summed per
shopper first: a shopper who moves takes those few sums along, however many orders they
have, and no order is read again.  All tables are kept as deltas beside the checkpoint, and
each batch works from the versions before it, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.operators.dimensions import join_dimension
from logtide.operators.tables import latest_by_key
from logtide.plans.shoppers import CATALOG_BROADCAST_ROWS
from logtide.sources.sinks import DeltaTable
from logtide.sources.topics import Source, read_table, stream_table
from logtide.streaming.runner import StreamDirs, new_stream_dirs, run_available

# Sums of doubles would keep a rest when orders are taken out again; decimals do not.
AMOUNT = "decimal(38,9)"
ORDERS = f"order_id long, rec_id long, shopper_id long, order_status string, amount {AMOUNT}"
HOMES = "shopper_id long, rec_id long, city string"


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each order's last record; one that cannot count has no shopper."""
    return latest_by_key(orders, ["order_id"], ["rec_id"], ["shopper_id", "order_status", "amount"])


def latest_homes(homes: DataFrame) -> DataFrame:
    """Each shopper's last city, NULL for a deleted shopper."""
    return latest_by_key(homes, ["shopper_id"], ["rec_id"], ["city"])


def summed(changes: DataFrame, *keys: str) -> DataFrame:
    return changes.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.sum("amount").cast(AMOUNT).alias("amount"))


def totals_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Puts a table of totals together from all changes; what has no orders left goes."""
    return lambda changes: summed(changes, *keys).where(F.col("orders") != 0)


def priced_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order records with their amount: quantity times price, 0 where either is missing or not finite."""
    products = catalog.select("product_id", "unit_price", F.lit(True).alias("known"))
    priced = join_dimension(orders, products, "product_id", "left", max_broadcast_rows=CATALOG_BROADCAST_ROWS)
    amount = (F.col("quantity") * F.col("unit_price")).try_cast(AMOUNT)
    return priced.select("order_id", "rec_id", F.when(F.col("known"), F.col("shopper_id")).alias("shopper_id"),
                         "order_status", F.coalesce(amount, F.lit(0).cast(AMOUNT)).alias("amount"))


def order_changes(new: DataFrame, known: DataFrame) -> DataFrame:
    """What ``new`` last records of orders add to and take from their shoppers' totals.

    ``known`` holds the orders' last records so far; an order not later than that changes nothing.
    """
    last = known.select("order_id", F.struct("shopper_id", "order_status", "amount").alias("old"),
                        F.col("rec_id").alias("last"))
    moved = (new.join(last, "order_id", "left")
             .where(F.col("last").isNull() | (F.col("rec_id") > F.col("last"))))
    side = F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.struct("shopper_id", "order_status", "amount").alias("order")),
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("order"))))
    steps = moved.select(side.alias("side")).select("side.sign", "side.order.*").where(F.col("shopper_id").isNotNull())
    return summed(steps.withColumns({"orders": F.col("sign"), "amount": F.col("sign") * F.col("amount")}),
                  "shopper_id", "order_status")


def city_changes(changes: DataFrame, totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What a batch adds to and takes from each city and status.

    ``changes`` of shoppers' totals count where the shopper lives ``after`` the batch; the
    ``totals`` before it leave the old city of a shopper who moved for the new one.
    """
    homes = before.select("shopper_id", F.col("city").alias("old")).join(
        after.select("shopper_id", "city"), "shopper_id", "full")
    moves = homes.where(~F.col("old").eqNullSafe(F.col("city"))).select("shopper_id", F.explode(F.array(
        F.struct(F.col("old").alias("city"), F.lit(-1).alias("sign")),
        F.struct("city", F.lit(1).alias("sign")))).alias("move")).select("shopper_id", "move.*")
    carried = totals.join(moves, "shopper_id").select(
        "city", "order_status", (F.col("sign") * F.col("orders")).alias("orders"),
        (F.col("sign") * F.col("amount")).cast(AMOUNT).alias("amount"))
    placed = changes.join(after, "shopper_id").select("city", "order_status", "orders", "amount")
    # A change of the amount alone, one order for another, must stay.
    return summed(placed.unionByName(carried).where(F.col("city").isNotNull()), "city", "order_status")


def value_table(spark: SparkSession, path: str) -> DeltaTable:
    return DeltaTable(spark, path, f"city string, order_status string, orders long, amount {AMOUNT}",
                      totals_by("city", "order_status"))


def order_values_run(spark: SparkSession, source: Source, catalog: DataFrame, dirs: StreamDirs, **stream_opts) -> None:
    """Keeps the table in ``dirs.sink`` up to date with the order and profile changelogs.

    A record counts by its ``rec_id`` alone, so either feed may be ahead of the other.
    See :func:`current_values` for reading the table.
    """
    values = value_table(spark, dirs.sink)
    orders = DeltaTable(spark, f"{dirs.root}/orders", ORDERS, latest_orders)
    homes = DeltaTable(spark, f"{dirs.root}/homes", HOMES, latest_homes)
    totals = DeltaTable(spark, f"{dirs.root}/totals", f"shopper_id long, order_status string, orders long, amount {AMOUNT}",
                        totals_by("shopper_id", "order_status"))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        placed = batch.where("topic_name = 'order_feed' AND order_id IS NOT NULL")
        new = latest_orders(priced_orders(placed, catalog)).persist()
        changes = order_changes(new, orders.read(below=batch_id, among=new.select("order_id"))).persist()
        moved = latest_homes(batch.where("topic_name = 'profile_feed' AND shopper_id IS NOT NULL")
                             .select("shopper_id", "rec_id", F.col("profile.city").alias("city"))).persist()
        try:
            touched = changes.select("shopper_id").union(moved.select("shopper_id")).distinct()
            before = homes.read(below=batch_id, among=touched).persist()
            had = totals.read(below=batch_id, among=moved.select("shopper_id"))
            values.commit(city_changes(changes, had, before, latest_homes(before.unionByName(moved))), batch_id)
            totals.commit(changes, batch_id)
            homes.commit(moved, batch_id)
            orders.commit(new, batch_id)
            before.unpersist()
        finally:
            for kept in (moved, changes, new, batch):
                kept.unpersist()

    feeds = [stream_table(spark, source, name, **stream_opts).withColumn("topic_name", F.lit(name))
             for name in ("order_feed", "profile_feed")]
    both = feeds[0].unionByName(feeds[1], allowMissingColumns=True)
    run_available(both.writeStream.foreachBatch(step), dirs.checkpoint)


def current_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number and value of the current orders per city and status."""
    return value_table(spark, table_dir).read().select(
        "city", "order_status", "orders", F.col("amount").cast("double").alias("order_value"))


def live_order_value_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of order values after both feeds have been read."""
    dirs = new_stream_dirs(spark, "order-values")
    order_values_run(spark, base_dir, read_table(spark, base_dir, "catalog"), dirs)
    return current_values(spark, dirs.sink)


#: What the table holds in the end (DuckDB dialect).
LIVE_ORDER_VALUE_BY_CITY_SQL = """
WITH o AS (SELECT * FROM (SELECT DISTINCT * FROM order_feed)
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rec_id DESC) = 1),
s AS (SELECT * FROM (SELECT DISTINCT rec_id, shopper_id, profile FROM profile_feed WHERE shopper_id IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY rec_id DESC) = 1)
SELECT s.profile.city AS city, o.order_status, count(*) AS orders,
       CAST(sum(coalesce(CAST(o.quantity * p.unit_price AS DECIMAL(38, 9)), 0)) AS DOUBLE) AS order_value
FROM o JOIN s USING (shopper_id) JOIN catalog p USING (product_id)
WHERE s.profile.city IS NOT NULL GROUP BY ALL
"""
