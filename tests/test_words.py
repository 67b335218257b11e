"""Word jobs on the documented inputs: running count and fan-out."""

from __future__ import annotations

import datetime as dt

from logtide.plans import words

T0 = dt.datetime(2026, 11, 1)
SCHEMA = "rec_id bigint, ts timestamp, src_part int, word string"


def _feed(spark, values, parts=None):
    parts = parts or [0] * len(values)
    return spark.createDataFrame([(i, T0, p, v) for i, (v, p) in enumerate(zip(values, parts))],
                                 SCHEMA)


def test_documented_running_count(spark):
    df = _feed(spark, ["foo", "bar", "foo", "quux", "bar", "foo"])
    got = words.running_word_count_of(df, rows_per_bucket=2).orderBy("rec_id").collect()
    assert [(r.word, r.running_count) for r in got] == [
        ("foo", 1), ("bar", 1), ("foo", 2), ("quux", 1), ("bar", 2), ("foo", 3)]


def test_copies_count_once_and_exact_strings(spark):
    rows = [(1, T0, 0, "foo"), (1, T0, 0, "foo"), (2, T0, 1, "Foo"), (3, T0, 1, " foo"),
            (4, T0, 0, "foo"), (5, T0, 0, None), (6, T0, 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    totals = dict(words.word_totals_of(df).collect())
    assert totals == {"foo": 2, "Foo": 1, " foo": 1, "": 1}
    per_part = {r.rec_id: r.running_count
                for r in words.running_word_count_per_partition_of(df).collect()}
    assert per_part == {1: 1, 2: 1, 3: 1, 4: 2, 6: 1}


def test_documented_fanout(spark):
    upper, lower = words.fanout_branches_of(_feed(spark, ["Hello", "World"]))
    assert [r.value for r in upper.orderBy("rec_id").collect()] == ["HELLO", "WORLD"]
    assert [r.value for r in lower.orderBy("rec_id").collect()] == ["hello", "world"]


def test_running_count_bucketed_equals_plain(spark, sf_tiny):
    from logtide.sources.topics import read_table
    feed = read_table(spark, sf_tiny, "word_feed")
    fine = words.running_word_count_of(feed, rows_per_bucket=25)
    plain = words.running_word_count_of(feed)
    assert sorted(fine.collect()) == sorted(plain.collect())


def test_case_mapping_ignores_the_jvm_locale(spark):
    from logtide.functions.text import lower_case, upper_case
    df = spark.createDataFrame([("istanbul ı İ ß",), (None,)], "w string")
    rows = df.select(upper_case("w").alias("u"), lower_case("w").alias("l")).collect()
    assert rows[0].u == "istanbul ı İ ß".upper() and rows[0].l == "istanbul ı İ ß".lower()
    assert rows[1].u is None and rows[1].l is None
