"""Declared schemas of the topic dumps and the typed tables that feed them.

Every job reads with one of these schemas instead of inferring one, so a
new file with an odd column never changes a job's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNT = T.StructType([
    T.StructField("sortCode", T.StringType()),
    T.StructField("accountNumber", T.StringType()),
    T.StructField("balance", T.FloatType()),
    T.StructField("currency", T.StringType()),
])

PAYMENT = T.StructType([
    T.StructField("amount", T.FloatType()),
    T.StructField("sender", ACCOUNT),
    T.StructField("receiver", ACCOUNT),
])

PROFILE = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("tier", T.StringType()),
])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_AD_EVENT = _struct(("rec_id", T.LongType()), ("ts", T.TimestampType()),
                    ("ad_key", T.StringType()), ("status", T.StringType()))

SCHEMAS: dict[str, T.StructType] = {
    "impressions": _AD_EVENT,
    "clickthroughs": _AD_EVENT,
    "region_updates": _struct(("rec_id", T.LongType()), ("ts", T.TimestampType()),
                              ("user_name", T.StringType()), ("region", T.StringType())),
    "stage_events": _struct(("rec_id", T.LongType()), ("topic", T.StringType()),
                            ("ts", T.TimestampType()), ("pay_key", T.StringType()),
                            ("payload", T.StringType())),
    "word_feed": _struct(("rec_id", T.LongType()), ("ts", T.TimestampType()),
                         ("src_part", T.IntegerType()), ("word", T.StringType())),
    "payment_records": _struct(("rec_id", T.LongType()), ("topic_part", T.IntegerType()),
                               ("ts", T.TimestampType()), ("rec_key", T.BinaryType()),
                               ("rec_value", T.BinaryType())),
    "transfers": _struct(("transfer_id", T.LongType()), ("created_at", T.TimestampType()),
                         ("amount", T.FloatType()), ("sender", ACCOUNT),
                         ("receiver", ACCOUNT)),
    "shoppers": _struct(("shopper_id", T.LongType()), ("updated_at", T.TimestampType()),
                        ("profile", PROFILE)),
    "catalog": _struct(("product_id", T.LongType()), ("title", T.StringType()),
                       ("category", T.StringType()), ("unit_price", T.DoubleType())),
    "purchase_orders": _struct(("order_id", T.LongType()), ("ordered_at", T.TimestampType()),
                               ("shopper_id", T.LongType()), ("product_id", T.LongType()),
                               ("quantity", T.IntegerType()),
                               ("order_status", T.StringType())),
    "order_feed": _struct(("rec_id", T.LongType()), ("ts", T.TimestampType()),
                          ("order_id", T.LongType()), ("shopper_id", T.LongType()),
                          ("product_id", T.LongType()), ("quantity", T.IntegerType()),
                          ("order_status", T.StringType())),
    "profile_feed": _struct(("rec_id", T.LongType()), ("ts", T.TimestampType()),
                            ("shopper_id", T.LongType()), ("profile", PROFILE)),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}") from None
