"""Orders and shopper changes as two streams that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.operators.dimensions import join_dimension
from logtide.operators.scans import DEFAULT_ROWS_PER_BUCKET, keyed_fill_forward, range_bucket
from logtide.operators.tables import latest_by_key
from logtide.plans.shoppers import CATALOG_BROADCAST_ROWS
from logtide.sources.schemas import PROFILE, schema_of
from logtide.sources.sinks import DeltaTable
from logtide.sources.topics import Source, read_table, stream_table
from logtide.streaming.frontier import in_step_run
from logtide.streaming.runner import new_stream_dirs, read_batches, write_batch
from logtide.streaming.topics import not_yet_written

VERSIONS = f"shopper_id long, rec_id long, profile {PROFILE.simpleString()}"
ENRICHED = ("rec_id long, ts timestamp, order_id long, shopper_id long, product_id long, quantity int, "
            "order_status string, display_name string, city string, tier string, title string, category string, "
            "unit_price double")


def latest_profiles(versions: DataFrame) -> DataFrame:
    """Each shopper's last profile record; a deleted shopper stays, with a NULL profile."""
    return latest_by_key(versions, ["shopper_id"], ["rec_id"], ["profile"])


def enriched_on_arrival(orders: DataFrame, versions: DataFrame, catalog: DataFrame,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Order records with the profile that their shopper had when they arrived, and the product.

    An order's profile is that of the shopper's greatest ``rec_id`` in ``versions`` not
    above its own.  Orders without one, or of a deleted shopper or an unknown product,
    are left out.  A very active shopper is spread over ranges of ``rec_id``.
    """
    record = F.struct(*[F.col(c) for c in orders.columns if c not in ("shopper_id", "rec_id")])
    asked = orders.where(F.col("shopper_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "shopper_id", "rec_id", F.lit(1).alias("side"), record.alias("record"))
    known = (versions.where(F.col("shopper_id").isNotNull()).dropDuplicates(["shopper_id", "rec_id"])
             .select("shopper_id", "rec_id", F.lit(0).alias("side"), F.struct("profile").alias("version")))
    rows = asked.unionByName(known, allowMissingColumns=True)
    filled = keyed_fill_forward(rows, ["shopper_id"], ["rec_id", "side"], "version",
                                range_bucket(rows, "rec_id", rows_per_bucket), "current")
    found = filled.where((F.col("side") == 1) & F.col("current.profile").isNotNull()).select(
        "shopper_id", "rec_id", "record.*", *[f"current.profile.{c}" for c in ("display_name", "city", "tier")])
    products = catalog.select("product_id", "title", "category", "unit_price")
    return join_dimension(found, products, "product_id", max_broadcast_rows=CATALOG_BROADCAST_ROWS)


def as_of_enrichment_run(spark: SparkSession, source: Source, catalog: DataFrame, sink: str, checkpoint: str,
                         **stream_opts) -> None:
    """Enriches orders as they arrive while shopper profiles keep changing.

    Both feeds are read up to a common position, so an order never misses a profile that
    arrived before it.  Of the shoppers' history only the last profile before each step
    is kept, beside the checkpoint.
    """
    profiles = DeltaTable(spark, f"{checkpoint}-profiles", VERSIONS, latest_profiles)
    order_columns, names = schema_of("order_feed").fieldNames(), ENRICHED.replace(",", "").split()[::2]

    def enrich(records: DataFrame, number: int, _: int | None) -> None:
        orders = records.where(F.col("topic_name") == "order_feed").select(order_columns)
        orders = not_yet_written(orders, sink, number)
        changes = (records.where((F.col("topic_name") == "profile_feed") & F.col("shopper_id").isNotNull())
                   .select("shopper_id", "rec_id", "profile"))
        earlier = profiles.read(below=number, among=orders.select("shopper_id").distinct())
        found = enriched_on_arrival(orders, earlier.select("shopper_id", "rec_id", "profile").unionByName(changes), catalog)
        write_batch(found.select(names), sink, number)
        profiles.commit(latest_profiles(changes).select("shopper_id", "rec_id", "profile"), number)

    in_step_run(spark, {t: stream_table(spark, source, t, **stream_opts) for t in ("order_feed", "profile_feed")},
                checkpoint, enrich)


def order_enrichment_as_of_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with the shopper profile current when each arrived, read back from the sink."""
    dirs = new_stream_dirs(spark, "enrichment-as-of")
    as_of_enrichment_run(spark, base_dir, read_table(spark, base_dir, "catalog"), dirs.sink, dirs.checkpoint)
    return read_batches(spark, dirs.sink, ENRICHED).drop("batch_id")


#: What the sink holds in the end (DuckDB dialect).
ORDER_ENRICHMENT_AS_OF_STREAM_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_feed WHERE shopper_id IS NOT NULL),
v AS (SELECT DISTINCT rec_id, shopper_id, profile FROM profile_feed WHERE shopper_id IS NOT NULL),
found AS (SELECT o.*, v.profile FROM o ASOF JOIN v ON o.shopper_id = v.shopper_id AND o.rec_id >= v.rec_id)
SELECT f.rec_id, f.ts, f.order_id, f.shopper_id, f.product_id, f.quantity, f.order_status,
       f.profile.display_name AS display_name, f.profile.city AS city, f.profile.tier AS tier,
       p.title, p.category, p.unit_price
FROM found f JOIN catalog p ON p.product_id = f.product_id WHERE f.profile IS NOT NULL
"""
