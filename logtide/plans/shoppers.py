"""Shopper profiles as a changelog table, and enriching orders with them.

``shoppers`` is a changelog keyed by ``shopper_id``.  Versions apply in
``updated_at`` order; ties go to the greatest profile compared field by
field (display_name, email, city, tier), NULL lowest.  A NULL profile
deletes the shopper.  ``catalog`` is a product table of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.operators.dimensions import join_dimension
from logtide.operators.records import distinct_records
from logtide.operators.scans import (DEFAULT_ROWS_PER_BUCKET, keyed_fill_forward,
                                     keyed_running_sum, range_bucket)
from logtide.operators.tables import count_deltas, latest_by_key, snapshot, table_changes
from logtide.session import new_work_dir
from logtide.sources.snapshots import look_up, write_snapshot
from logtide.sources.topics import read_table

PROFILE_FIELDS = ["display_name", "email", "city", "tier"]
PROFILE_DDL = "struct<display_name:string,email:string,city:string,tier:string>"
# The catalog is documented never to exceed this many rows, so it may be broadcast.
CATALOG_BROADCAST_ROWS = 1_000_000
BUSIEST_SHOPPERS = 10


def current_shoppers_of(shoppers: DataFrame) -> DataFrame:
    """Current profile per shopper (deleted shoppers absent): shopper_id,
    updated_at and the profile struct."""
    latest = latest_by_key(shoppers.where(F.col("shopper_id").isNotNull()),
                           ["shopper_id"], ["updated_at", "profile"], [])
    return snapshot(latest, "profile")


def shopper_current_table_of(shoppers: DataFrame) -> DataFrame:
    return current_shoppers_of(shoppers).select(
        "shopper_id", "updated_at", *[F.col(f"profile.{c}").alias(c) for c in PROFILE_FIELDS])


def shoppers_per_city_of(shoppers: DataFrame) -> DataFrame:
    cur = current_shoppers_of(shoppers).select(F.col("profile.city").alias("city"))
    return (cur.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("shopper_count")))


def shopper_profile_changes_of(shoppers: DataFrame,
                               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per version that changes the shopper's current profile."""
    versions = (shoppers.where(F.col("shopper_id").isNotNull())
                .withColumn("_t", F.unix_micros("updated_at")))
    bucket = range_bucket(versions, "_t", rows_per_bucket)
    changes = table_changes(versions, ["shopper_id"], ["updated_at", "profile"], "profile",
                            bucket, "old_profile", "new_profile")
    return changes.select("shopper_id", "updated_at", "old_profile", "new_profile")


def shopper_key_lookup_of(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Current profile of every shopper id the orders mention; NULLs when absent."""
    keys = orders.where(F.col("shopper_id").isNotNull()).select("shopper_id").distinct()
    cur = current_shoppers_of(shoppers).select("shopper_id", "profile")
    found = keys.join(cur, "shopper_id", "left")
    return found.select("shopper_id", F.col("profile").isNotNull().alias("found"),
                        *[F.col(f"profile.{c}").alias(c) for c in PROFILE_FIELDS])


def order_enrichment_of(orders: DataFrame, shoppers: DataFrame, catalog: DataFrame,
                        catalog_broadcast_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """Orders with the current shopper profile and the product (inner joins).

    The catalog is broadcast after its size is checked.  The shopper
    dimension grows with the data, so it is left to the planner: adaptive
    execution broadcasts it only when its measured size is small and
    otherwise splits the partition of a very active shopper.
    """
    cur = current_shoppers_of(shoppers).select(
        "shopper_id", *[F.col(f"profile.{c}").alias(c) for c in ("display_name", "city", "tier")])
    products = catalog.select("product_id", "title", "category", "unit_price")
    # Copies of an order are identical, so the NULL-id filter may run first and
    # reach the scan.
    facts = distinct_records(orders.where(
        F.col("shopper_id").isNotNull() & F.col("product_id").isNotNull()), "order_id")
    with_product = join_dimension(facts, products, "product_id", "inner", catalog_broadcast_rows)
    enriched = with_product.join(cur, "shopper_id", "inner")
    return enriched.select("order_id", "ordered_at", "shopper_id", "product_id", "quantity",
                           "order_status", "display_name", "city", "tier", "title",
                           "category", "unit_price")


def busiest_shoppers_of(orders: DataFrame, n: int) -> DataFrame:
    """The ``n`` shoppers with the most orders, the smaller id first among equals."""
    placed = distinct_records(orders.where(F.col("shopper_id").isNotNull()), "order_id", ["shopper_id"])
    return (placed.groupBy("shopper_id").agg(F.count("*").alias("orders"))
            .orderBy(F.desc("orders"), "shopper_id").limit(n))


# ------------------------------------------------------- jobs on a folder

def shopper_current_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile of every shopper not deleted."""
    return shopper_current_table_of(read_table(spark, base_dir, "shoppers"))


def shoppers_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current shoppers per city."""
    return shoppers_per_city_of(read_table(spark, base_dir, "shoppers"))


def shopper_profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts and deletes of the shopper table as old/new profile events."""
    return shopper_profile_changes_of(read_table(spark, base_dir, "shoppers"))


def busiest_shopper_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profiles of the ten shoppers with the most orders, as an account manager
    would look them up; a shopper without a current profile is left out.

    The profiles are written once as a snapshot, which later lookups can use as well.
    """
    snapshot = new_work_dir(spark, "shopper-snapshot")
    write_snapshot(shopper_current_table(spark, base_dir), snapshot, "shopper_id")
    busiest = busiest_shoppers_of(read_table(spark, base_dir, "purchase_orders"), BUSIEST_SHOPPERS).collect()
    found = look_up(spark, snapshot, "shopper_id", [row.shopper_id for row in busiest])
    counts = spark.createDataFrame(busiest, "shopper_id long, orders long")
    return counts.join(found.drop("updated_at"), "shopper_id")


def shopper_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk lookup of the shoppers that orders mention."""
    return shopper_key_lookup_of(read_table(spark, base_dir, "purchase_orders"),
                                 read_table(spark, base_dir, "shoppers"))


def order_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders enriched with the current shopper profile and the product."""
    return order_enrichment_of(read_table(spark, base_dir, "purchase_orders"),
                               read_table(spark, base_dir, "shoppers"),
                               read_table(spark, base_dir, "catalog"))


# ------------------------------------ SQL of the same results (DuckDB dialect)

_CURRENT_SQL = """
WITH ranked AS (
  SELECT shopper_id, updated_at, profile,
         row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC,
           profile IS NULL ASC,
           profile.display_name DESC NULLS LAST, profile.email DESC NULLS LAST,
           profile.city DESC NULLS LAST, profile.tier DESC NULLS LAST) AS rn
  FROM shoppers WHERE shopper_id IS NOT NULL),
cur AS (SELECT shopper_id, updated_at, profile FROM ranked WHERE rn = 1 AND profile IS NOT NULL)
"""

SHOPPER_CURRENT_TABLE_SQL = _CURRENT_SQL + """
SELECT shopper_id, updated_at, profile.display_name AS display_name, profile.email AS email,
       profile.city AS city, profile.tier AS tier FROM cur
"""

SHOPPERS_PER_CITY_SQL = _CURRENT_SQL + """
SELECT profile.city AS city, count(*) AS shopper_count FROM cur
WHERE profile.city IS NOT NULL GROUP BY 1
"""

BUSIEST_SHOPPER_PROFILES_SQL = _CURRENT_SQL + """
, o AS (SELECT shopper_id, count(*) AS orders FROM (SELECT DISTINCT * FROM purchase_orders)
        WHERE shopper_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
SELECT o.shopper_id, o.orders, c.profile.display_name AS display_name, c.profile.email AS email,
       c.profile.city AS city, c.profile.tier AS tier
FROM o JOIN cur c ON c.shopper_id = o.shopper_id
"""

SHOPPER_KEY_LOOKUP_SQL = _CURRENT_SQL + """
, keys AS (SELECT DISTINCT shopper_id FROM purchase_orders WHERE shopper_id IS NOT NULL)
SELECT k.shopper_id, c.shopper_id IS NOT NULL AS found, c.profile.display_name AS display_name,
       c.profile.email AS email, c.profile.city AS city, c.profile.tier AS tier
FROM keys k LEFT JOIN cur c ON c.shopper_id = k.shopper_id
"""

ORDER_ENRICHMENT_SQL = _CURRENT_SQL + """
, o AS (SELECT DISTINCT * FROM purchase_orders)
SELECT o.order_id, o.ordered_at, o.shopper_id, o.product_id, o.quantity, o.order_status,
       c.profile.display_name AS display_name, c.profile.city AS city, c.profile.tier AS tier,
       p.title, p.category, p.unit_price
FROM o JOIN cur c ON c.shopper_id = o.shopper_id JOIN catalog p ON p.product_id = o.product_id
"""

SHOPPER_PROFILE_CHANGES_SQL = """
WITH ordered AS (
  SELECT shopper_id, updated_at, profile,
         lag(profile) OVER (PARTITION BY shopper_id ORDER BY updated_at,
           profile IS NOT NULL, profile.display_name NULLS FIRST, profile.email NULLS FIRST,
           profile.city NULLS FIRST, profile.tier NULLS FIRST) AS old_profile
  FROM shoppers WHERE shopper_id IS NOT NULL)
SELECT shopper_id, updated_at, old_profile, profile AS new_profile FROM ordered
WHERE old_profile IS DISTINCT FROM profile
"""


# ------------------------------------------------------- as-of enrichment

def order_enrichment_as_of_of(orders: DataFrame, shoppers: DataFrame, catalog: DataFrame,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                              catalog_broadcast_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """Orders with the shopper profile that was current when each order was
    placed (the latest version with ``updated_at`` at or before ``ordered_at``,
    ties to the greatest profile), and the product.  Inner joins: an order
    whose shopper had no live profile then, or whose product is unknown, is
    dropped.

    Orders and versions are merged into one time line per shopper and the
    profile is filled forward, split by time range so a very active shopper
    is filled in parallel; no order is paired with more than its one version.
    """
    facts = distinct_records(orders.where(
        F.col("shopper_id").isNotNull() & F.col("product_id").isNotNull()), "order_id")
    order_cols = facts.columns
    versions = shoppers.where(F.col("shopper_id").isNotNull()).select(
        "shopper_id", F.col("updated_at").alias("_t"), F.lit(0).alias("_kind"),
        F.struct(F.col("profile").alias("p")).alias("_version"), "profile")
    lookups = facts.select(
        "shopper_id", F.col("ordered_at").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<p:" + PROFILE_DDL + ">").alias("_version"),
        F.lit(None).cast(PROFILE_DDL).alias("profile"), "order_id")
    line = versions.unionByName(lookups, allowMissingColumns=True).withColumn(
        "_us", F.unix_micros("_t"))
    bucket = range_bucket(line, "_us", rows_per_bucket)
    filled = keyed_fill_forward(line, ["shopper_id"], ["_t", "_kind", "profile", "order_id"],
                                "_version", bucket, "_as_of")
    at_order = filled.where(F.col("_kind") == 1).select(
        "order_id", F.col("_as_of.p").alias("_p"))
    live = at_order.where(F.col("_p").isNotNull())
    products = catalog.select("product_id", "title", "category", "unit_price")
    enriched = (join_dimension(facts, products, "product_id", "inner", catalog_broadcast_rows)
                .join(live, "order_id", "inner"))
    return enriched.select(*order_cols, *[F.col(f"_p.{c}").alias(c)
                                          for c in ("display_name", "city", "tier")],
                           "title", "category", "unit_price").select(
        "order_id", "ordered_at", "shopper_id", "product_id", "quantity", "order_status",
        "display_name", "city", "tier", "title", "category", "unit_price")


def order_enrichment_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders enriched with the shopper profile current when they were placed."""
    return order_enrichment_as_of_of(read_table(spark, base_dir, "purchase_orders"),
                                     read_table(spark, base_dir, "shoppers"),
                                     read_table(spark, base_dir, "catalog"))


ORDER_ENRICHMENT_AS_OF_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders
           WHERE shopper_id IS NOT NULL AND product_id IS NOT NULL),
cand AS (
  SELECT o.order_id, s.profile,
         row_number() OVER (PARTITION BY o.order_id ORDER BY s.updated_at DESC,
           s.profile IS NULL ASC,
           s.profile.display_name DESC NULLS LAST, s.profile.email DESC NULLS LAST,
           s.profile.city DESC NULLS LAST, s.profile.tier DESC NULLS LAST) AS rn
  FROM o JOIN shoppers s ON s.shopper_id = o.shopper_id AND s.updated_at <= o.ordered_at),
current_then AS (SELECT order_id, profile FROM cand WHERE rn = 1 AND profile IS NOT NULL)
SELECT o.order_id, o.ordered_at, o.shopper_id, o.product_id, o.quantity, o.order_status,
       a.profile.display_name AS display_name, a.profile.city AS city, a.profile.tier AS tier,
       p.title, p.category, p.unit_price
FROM o JOIN current_then a ON a.order_id = o.order_id JOIN catalog p ON p.product_id = o.product_id
"""


# ------------------------------------------------------- city count steps

def city_count_changelog_of(shoppers: DataFrame,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every step of the current-shopper count per city as profiles change
    city or are deleted: city, the step's updated_at and shopper_id, and
    shopper_count right after it (0 when emptied).  Steps of one city are
    ordered by (updated_at, shopper_id, new profile); a change that keeps the
    city gives no step."""
    changes = shopper_profile_changes_of(shoppers, rows_per_bucket).select(
        "shopper_id", "updated_at", F.col("new_profile").alias("_new"),
        F.col("old_profile.city").alias("old_city"), F.col("new_profile.city").alias("new_city"))
    moves = changes.where(~F.col("old_city").eqNullSafe(F.col("new_city")))
    deltas = count_deltas(moves, "old_city", "new_city", "city",
                          ["shopper_id", "updated_at", "_new"]).withColumn(
        "_t", F.unix_micros("updated_at"))
    bucket = range_bucket(deltas, "_t", rows_per_bucket)
    steps = keyed_running_sum(deltas, ["city"], ["updated_at", "shopper_id", "_new"], "delta",
                              bucket, "shopper_count")
    return steps.select("city", "updated_at", "shopper_id", "shopper_count")


def city_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each step of the shopper count per city as profiles move or are deleted."""
    return city_count_changelog_of(read_table(spark, base_dir, "shoppers"))


CITY_COUNT_CHANGELOG_SQL = """
WITH ordered AS (
  SELECT shopper_id, updated_at, profile,
         lag(profile) OVER (PARTITION BY shopper_id ORDER BY updated_at,
           profile IS NOT NULL, profile.display_name NULLS FIRST, profile.email NULLS FIRST,
           profile.city NULLS FIRST, profile.tier NULLS FIRST) AS old_profile
  FROM shoppers WHERE shopper_id IS NOT NULL),
changes AS (SELECT shopper_id, updated_at, profile AS new_profile,
                   old_profile.city AS old_city, profile.city AS new_city
            FROM ordered WHERE old_profile IS DISTINCT FROM profile),
moves AS (SELECT * FROM changes WHERE old_city IS DISTINCT FROM new_city),
deltas AS (SELECT old_city AS city, updated_at, shopper_id, new_profile, -1 AS d
           FROM moves WHERE old_city IS NOT NULL
           UNION ALL
           SELECT new_city, updated_at, shopper_id, new_profile, 1
           FROM moves WHERE new_city IS NOT NULL)
SELECT city, updated_at, shopper_id,
       CAST(sum(d) OVER (PARTITION BY city ORDER BY updated_at, shopper_id,
             new_profile IS NOT NULL, new_profile.display_name NULLS FIRST,
             new_profile.email NULLS FIRST, new_profile.city NULLS FIRST,
             new_profile.tier NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS shopper_count
FROM deltas
"""
