"""Mapping Kafka's record columns to the raw topic layout and back (no broker)."""

from __future__ import annotations

import datetime as dt

from logtide.functions.records import long_to_be_bytes
from logtide.sources.kafka import OFFSET_BITS, as_topic_records, to_kafka_records

KAFKA = ("key binary, value binary, topic string, partition int, offset bigint, "
         "timestamp timestamp")


def test_kafka_rows_map_to_topic_layout(spark):
    t0 = dt.datetime(2026, 11, 1)
    # rows shaped like the Kafka source's output, made up for the test
    rows = [(b"\x00" * 7 + b"\x0a", b"RECORD:0", "t", 0, 5, t0),
            (None, None, "t", 3, 7, t0)]
    df = spark.createDataFrame(rows, KAFKA)
    by_offset = as_topic_records(df).collect()
    assert [(r.rec_id, r.topic_part) for r in by_offset] == [(5, 0), (7, 3)]
    assert by_offset[1].rec_key is None and by_offset[1].rec_value is None
    by_position = as_topic_records(df, order="position").collect()
    assert [r.rec_id for r in by_position] == [5, (3 << OFFSET_BITS) + 7]


def test_records_map_to_kafka_sink_layout(spark):
    df = spark.createDataFrame([(10, "x", 4)], "id bigint, v string, p int")
    recs = df.select(long_to_be_bytes("id").alias("rec_key"), df.v.alias("rec_value"), "p")
    out = to_kafka_records(recs, "p")
    assert out.columns == ["key", "value", "partition"]
    row = out.first()
    assert bytes(row.key).hex() == "000000000000000a" and bytes(row.value) == b"x"
    assert row.partition == 4
