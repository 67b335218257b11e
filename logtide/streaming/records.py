"""Streaming ingest of the raw payment topic and streaming order enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.functions.payments import decode_payment
from logtide.functions.records import be_bytes_to_long
from logtide.plans.shoppers import order_enrichment_of
from logtide.sources.schemas import PAYMENT
from logtide.sources.topics import Source, read_table, stream_table
from logtide.streaming.runner import (new_stream_dirs, read_batches, run_available,
                                      write_batch)
from logtide.streaming.topics import not_yet_written

PAYMENT_DDL = PAYMENT.simpleString()


def payment_ingest_run(spark: SparkSession, source: Source, accepted_sink: str,
                       quarantine_sink: str, checkpoint: str, **stream_opts) -> None:
    """Decodes records as they arrive.  Each batch writes accepted payments and
    quarantined records (with their raw bytes) into folders named by batch id,
    so a replayed batch rewrites the same files.  A copy of a record that either
    sink holds is dropped."""
    payment, rejected = decode_payment(F.col("rec_value"))

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = not_yet_written(not_yet_written(batch, accepted_sink, batch_id), quarantine_sink, batch_id)
        decoded = new.select("rec_id", "topic_part", "ts", "rec_key", "rec_value", be_bytes_to_long("rec_key").alias("pay_id"),
                             payment.alias("payment"), rejected.alias("rejected")).persist()
        try:
            write_batch(decoded.where(~F.col("rejected")).drop("rec_key", "rec_value"), accepted_sink, batch_id)
            write_batch(decoded.where(F.col("rejected")).drop("payment"), quarantine_sink, batch_id)
        finally:
            decoded.unpersist()
            batch.unpersist()

    records = stream_table(spark, source, "payment_records", **stream_opts)
    run_available(records.writeStream.foreachBatch(split), checkpoint)


def payment_json_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and quarantined records of the streaming ingest, read back."""
    dirs = new_stream_dirs(spark, "payment-ingest")
    accepted, quarantine = f"{dirs.sink}/accepted", f"{dirs.sink}/quarantine"
    payment_ingest_run(spark, base_dir, accepted, quarantine, dirs.checkpoint)
    ok = read_batches(spark, accepted,
                      f"rec_id long, pay_id long, payment {PAYMENT_DDL}, rejected boolean")
    bad = read_batches(spark, quarantine, "rec_id long, pay_id long, rejected boolean")
    return (ok.select("rec_id", "pay_id", "payment", "rejected")
            .unionByName(bad.select("rec_id", "pay_id",
                                    F.lit(None).cast(PAYMENT).alias("payment"), "rejected")))


def enrichment_run(spark: SparkSession, source: Source, dims_dir: str, sink: str,
                   checkpoint: str, **stream_opts) -> None:
    """Enriches the order stream with the shopper and product tables as they
    are when the run starts (stream-static inner joins).  Order ids seen
    before are state, so a redelivered order is emitted once."""
    orders = stream_table(spark, source, "purchase_orders", **stream_opts)
    enriched = order_enrichment_of(orders, read_table(spark, dims_dir, "shoppers"),
                                   read_table(spark, dims_dir, "catalog"))
    run_available(enriched.writeStream.format("parquet").option("path", sink), checkpoint)


def order_enrichment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders written by the streaming job, read back."""
    dirs = new_stream_dirs(spark, "enrichment")
    enrichment_run(spark, base_dir, base_dir, dirs.sink, dirs.checkpoint)
    return spark.read.parquet(dirs.sink)
