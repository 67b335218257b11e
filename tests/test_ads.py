"""Ad status: the documented six-row feed, the settled join and window edges."""

from __future__ import annotations

import datetime as dt

from logtide.plans import ads
from logtide.streaming import joins
from tests.helpers import rows_of

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)
SCHEMA = "rec_id bigint, ts timestamp, ad_key string, status string"


def _fixture(spark):
    imps = spark.createDataFrame([
        (0, T0, "car-advertisement", "shown"),
        (1, T0, "newspaper-advertisement", "shown"),
        (2, T0, "gadget-advertisement", "shown")], SCHEMA)
    clicks = spark.createDataFrame([
        (3, T0, "newspaper-advertisement", "clicked"),
        (4, T0, "gadget-advertisement", "clicked"),
        (5, T0, "newspaper-advertisement", "clicked")], SCHEMA)
    return imps, clicks


def test_eager_feed_gives_six_rows_in_order(spark):
    feed = ads.ad_status_feed_of(*_fixture(spark)).orderBy("emit_rec_id").collect()
    assert [(r.ad_key, r.status) for r in feed] == [
        ("car-advertisement", "shown/not-clicked-yet"),
        ("newspaper-advertisement", "shown/not-clicked-yet"),
        ("gadget-advertisement", "shown/not-clicked-yet"),
        ("newspaper-advertisement", "shown/clicked"),
        ("gadget-advertisement", "shown/clicked"),
        ("newspaper-advertisement", "shown/clicked")]


def test_settled_join_gives_four_rows(spark):
    got = ads.ad_status_settled_of(*_fixture(spark)).collect()
    assert sorted((r.ad_key, r.status) for r in got) == sorted([
        ("car-advertisement", "shown/not-clicked-yet"),
        ("newspaper-advertisement", "shown/clicked"),
        ("newspaper-advertisement", "shown/clicked"),
        ("gadget-advertisement", "shown/clicked")])


def test_window_edges_and_lone_click(spark):
    imps = spark.createDataFrame([(10, T0, "ad", "shown"), (11, T0, None, "shown"),
                                  (12, T0, "ad", None)], SCHEMA)
    clicks = spark.createDataFrame([
        (20, T0 - dt.timedelta(seconds=5), "ad", "clicked"),
        (21, T0 + dt.timedelta(seconds=5), "ad", "clicked"),
        (22, T0 + dt.timedelta(seconds=5, microseconds=1), "ad", "clicked"),
        (23, T0, "other", "clicked")], SCHEMA)
    pairs = ads.impression_click_outer_pairs_of(imps, clicks).collect()
    assert sorted((r.imp_rec_id or -1, r.click_rec_id or -1) for r in pairs) == [
        (-1, 22), (-1, 23), (10, 20), (10, 21)]
    settled = {(r.imp_rec_id, r.click_rec_id): r.status
               for r in ads.ad_status_settled_of(imps, clicks).collect()}
    assert settled[(None, 23)] == "null/clicked"


def test_click_before_impression_suppresses_provisional_row(spark):
    imps = spark.createDataFrame([(5, T0, "ad", "shown")], SCHEMA)
    clicks = spark.createDataFrame([(3, T0, "ad", "clicked"), (5, T0, "ad", "clicked")], SCHEMA)
    feed = {(r.imp_rec_id, r.click_rec_id): (r.status, r.emit_rec_id)
            for r in ads.ad_status_feed_of(imps, clicks).collect()}
    # the click at 3 is shown alone first; the impression at 5 finds it, so it is never
    # shown unmatched; the click at 5 arrives with the impression and is never alone.
    assert feed == {(None, 3): ("null/clicked", 3), (5, 3): ("shown/clicked", 5),
                    (5, 5): ("shown/clicked", 5)}
    latest = ads.latest_status_of(ads.ad_status_feed_of(imps, clicks)).collect()
    assert [(r.imp_rec_id, r.click_rec_id) for r in latest] == [(5, 5)]


def test_settled_rows_are_contained_in_feed(spark, sf_tiny):
    from logtide.sources.topics import read_table
    imps = read_table(spark, sf_tiny, "impressions")
    clicks = read_table(spark, sf_tiny, "clickthroughs")
    settled = ads.ad_status_settled_of(imps, clicks)
    feed = ads.ad_status_feed_of(imps, clicks).drop("emit_rec_id")
    assert settled.subtract(feed).count() == 0


def _known(spark):
    """Made-up records of both sides; the ones that are not new arrived in an earlier batch."""
    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    return spark.createDataFrame([
        (0, "a", 4, at(0), "shown", True), (1, "a", 4, at(5), "clicked", True),  # one id: the impression came first
        (1, "a", 9, at(-5), "clicked", False), (1, "a", 7, at(6), "clicked", True),
        (0, "b", 8, at(0), "shown", False), (1, "b", 2, at(1), "clicked", True), (1, "b", 3, at(1), "clicked", False),
        (0, "", 5, at(0), "shown", True), (1, "", 6, at(0), "", True),
        (0, None, 10, at(0), "shown", True), (1, None, 11, at(0), "clicked", True)],
        f"{joins.SEEN}, new boolean")


def test_live_feed_of_new_records(spark):
    assert rows_of(joins.feed_of_new(_known(spark))) == sorted([
        ("a", 4, 9, "shown/clicked", 4), ("a", 4, 4, "shown/clicked", 4), ("a", None, 7, "null/clicked", 7),
        ("b", 8, 2, "shown/clicked", 2),
        ("", 5, None, "shown/not-clicked-yet", 5), ("", 5, 6, "shown/", 6),
        (None, 10, None, "shown/not-clicked-yet", 10), (None, None, 11, "null/clicked", 11)], key=repr)
    assert joins.feed_of_new(_known(spark).where("not new")).count() == 0


def test_live_feed_joins_each_side_once(spark):
    plan = joins.feed_of_new(_known(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2
