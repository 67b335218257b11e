"""Payment records on a message log: JSON export and ingest, raw conversion,
key routing and publish / read-back.

``transfers`` holds typed payments to publish; ``payment_records`` is a raw
topic dump with binary keys (8-byte big-endian longs) and binary JSON values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logtide.functions.payments import decode_payment, payment_to_json
from logtide.functions.records import (be_bytes_to_long, long_to_be_bytes, route_partition,
                                       utf8_to_text)
from logtide.operators.records import distinct_records
from logtide.sources.schemas import PAYMENT
from logtide.sources.sinks import write_table
from logtide.sources.topics import read_table
from logtide.session import new_work_dir

ROUTING_PARTITIONS = 50


def payment_json_export_of(transfers: DataFrame) -> DataFrame:
    """Keyed JSON records: transfer_id, rec_key (its 8 bytes) and rec_value (JSON)."""
    return transfers.select(
        "transfer_id", long_to_be_bytes("transfer_id").alias("rec_key"),
        payment_to_json(F.col("amount"), F.col("sender"), F.col("receiver")).alias("rec_value"))


def publish_records(records: DataFrame, topic_dir: str) -> str:
    """Appends keyed records (binary key and value) to a topic folder.

    A failed write fails the job; nothing is skipped.
    """
    out = records.select(F.col("rec_key").cast("binary"),
                         F.col("rec_value").cast("binary").alias("rec_value"))
    out.write.mode("append").parquet(topic_dir)
    return topic_dir


def decode_records_of(records: DataFrame) -> DataFrame:
    """rec_id, pay_id, payment and rejected for every distinct raw record."""
    payment, rejected = decode_payment(F.col("rec_value"))
    return distinct_records(records, columns=["rec_key", "rec_value"]).select(
        "rec_id", be_bytes_to_long("rec_key").alias("pay_id"),
        payment.alias("payment"), rejected.alias("rejected"))


def ingest_payments(records: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Writes decoded payments to ``accepted_path`` and rejected records, with
    their raw bytes, to ``quarantine_path``; a bad record never stops the run."""
    payment, rejected = decode_payment(F.col("rec_value"))
    decoded = distinct_records(records).select(
        "rec_id", "topic_part", "ts", "rec_key", "rec_value",
        be_bytes_to_long("rec_key").alias("pay_id"),
        payment.alias("payment"), rejected.alias("rejected")).persist()
    try:
        write_table(decoded.where(~F.col("rejected")).drop("rec_key", "rec_value"), accepted_path)
        write_table(decoded.where(F.col("rejected")).drop("payment"), quarantine_path)
    finally:
        decoded.unpersist()


def raw_records_typed_of(records: DataFrame) -> DataFrame:
    """Long key and text value (invalid UTF-8 replaced by U+FFFD)."""
    return distinct_records(records).select(
        "rec_id", "topic_part", "ts", be_bytes_to_long("rec_key").alias("pay_id"),
        utf8_to_text("rec_value").alias("value_text"))


def routed_records_of(records: DataFrame, partitions: int = ROUTING_PARTITIONS) -> DataFrame:
    recs = (distinct_records(records, columns=["rec_key"])
            .withColumn("pay_id", be_bytes_to_long("rec_key")))
    return recs.withColumn("route_part", route_partition("pay_id", partitions))


def write_routed(records: DataFrame, out_dir: str,
                 partitions: int = ROUTING_PARTITIONS) -> tuple[str, str]:
    """Writes each record under ``routed/route_part=<n>``; records whose key
    cannot be routed go to ``unroutable``."""
    routed = routed_records_of(records, partitions)
    ok = F.col("route_part").isNotNull()
    # A few tasks per folder, so that not every task writes a file to every folder.
    spread = F.pmod(F.xxhash64("rec_id"), F.lit(4))
    write_table(routed.where(ok).repartition("route_part", spread), f"{out_dir}/routed",
                partition_by=["route_part"])
    write_table(routed.where(~ok).drop("route_part"), f"{out_dir}/unroutable")
    return f"{out_dir}/routed", f"{out_dir}/unroutable"


# ------------------------------------------------------- jobs on a folder

def payment_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers appended to a topic folder as keyed JSON payment records, read back."""
    topic = new_work_dir(spark, "payments-export")
    publish_records(payment_json_export_of(read_table(spark, base_dir, "transfers")), topic)
    back = spark.read.schema("rec_key binary, rec_value binary").parquet(topic)
    return back.select(be_bytes_to_long("rec_key").alias("transfer_id"), "rec_key",
                       F.col("rec_value").cast("string").alias("rec_value"))


def payment_json_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw JSON payment records decoded strictly: good ones in a table of payments,
    bad ones with their raw bytes in quarantine, both read back."""
    work = new_work_dir(spark, "payments-ingest")
    accepted, quarantine = f"{work}/accepted", f"{work}/quarantine"
    ingest_payments(read_table(spark, base_dir, "payment_records"), accepted, quarantine)
    columns = f"rec_id long, pay_id long, payment {PAYMENT.simpleString()}, rejected boolean"
    return spark.read.schema(columns).parquet(accepted, quarantine)


def raw_records_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw payment topic with a long key and a text value."""
    return raw_records_typed_of(read_table(spark, base_dir, "payment_records"))


def key_routed_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw payment records written into 50 key-routed folders, then read back."""
    routed_dir, reject_dir = write_routed(read_table(spark, base_dir, "payment_records"),
                                          new_work_dir(spark, "routed"))
    routed = spark.read.schema("rec_id long, pay_id long, route_part int").parquet(routed_dir)
    rejects = spark.read.schema("rec_id long, pay_id long").parquet(reject_dir).withColumn(
        "route_part", F.lit(None).cast("int"))
    return routed.unionByName(rejects)


def payment_publish_readback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers published as JSON records, read back to the end and decoded."""
    topic = new_work_dir(spark, "payments-topic")
    publish_records(payment_json_export_of(read_table(spark, base_dir, "transfers")), topic)
    back = spark.read.schema("rec_key binary, rec_value binary").parquet(topic)
    payment, rejected = decode_payment(F.col("rec_value"))
    return back.select(be_bytes_to_long("rec_key").alias("transfer_id"),
                       payment.cast(PAYMENT).alias("payment"), rejected.alias("rejected"))


def payment_reconciliation_of(transfers: DataFrame, records: DataFrame) -> DataFrame:
    """One row per payment id found as a transfer or as a record key, and how they compare.

    A key's current record is its latest.  The outcome is the first that holds:
    ``unknown`` (no transfer), ``unpublished`` (no record), ``rejected``,
    ``empty`` (the record has no value), ``equal`` or ``different``.
    """
    def read_back(account: str) -> Column:
        a = F.col(account)
        return F.when(a.isNotNull(), F.struct(
            a["sortCode"].alias("sortCode"), a["accountNumber"].alias("accountNumber"),
            F.coalesce(a["balance"], F.lit(0).cast("float")).alias("balance"), a["currency"].alias("currency")))

    # What decoding gives for a transfer: missing numbers are 0.0.
    sent = transfers.select(F.col("transfer_id").alias("payment_id"), F.struct(
        F.coalesce("amount", F.lit(0).cast("float")).alias("amount"), read_back("sender").alias("sender"),
        read_back("receiver").alias("receiver")).alias("sent"))
    current = (decode_records_of(records).where(F.col("pay_id").isNotNull())
               .groupBy(F.col("pay_id").alias("payment_id"))
               .agg(F.max(F.struct("rec_id", "rejected", "payment")).alias("last"))
               .select("payment_id", "last.*"))
    outcome = (F.when(F.col("sent").isNull(), "unknown").when(F.col("rec_id").isNull(), "unpublished")
               .when(F.col("rejected"), "rejected").when(F.col("payment").isNull(), "empty")
               .when(F.col("payment").eqNullSafe(F.col("sent")), "equal").otherwise("different"))
    return sent.join(current, "payment_id", "full_outer").select("payment_id", "rec_id", outcome.alias("outcome"))


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers against the topic they were published to, to find lost and altered payments."""
    return payment_reconciliation_of(read_table(spark, base_dir, "transfers"),
                                     read_table(spark, base_dir, "payment_records"))


# ------------------------------------ SQL of the same results (DuckDB dialect)

# 8 big-endian bytes read as an unsigned number, then taken into two's complement.
_PAY_ID_SQL = ("CASE WHEN octet_length(rec_key) = 8 THEN CAST("
               "CAST(CAST(('0x' || hex(rec_key)) AS UBIGINT) AS HUGEINT)"
               " - CASE WHEN CAST(('0x' || hex(rec_key)) AS UBIGINT) >= 9223372036854775808"
               " THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) END")

KEY_ROUTED_WRITE_SQL = f"""
SELECT DISTINCT rec_id, {_PAY_ID_SQL} AS pay_id,
       CAST(((({_PAY_ID_SQL}) % 50) + 50) % 50 AS INTEGER) AS route_part
FROM payment_records
"""
