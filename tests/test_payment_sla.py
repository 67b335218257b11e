"""Payment stage correlation: the documented five payments, the moving and
fixed anchors, slow and skipped stages."""

from __future__ import annotations

import datetime as dt

from logtide.plans import payment_sla

T0 = dt.datetime(2026, 11, 1, 9, 0, 0)
SCHEMA = "rec_id bigint, topic string, ts timestamp, pay_key string, payload string"
PREFIX = {
    "pay.requested": "OUTBOUND_PAYMENT_REQUEST",
    "pay.validated": "OUTBOUND_PAYMENT_VALIDATION_SUCCESS",
    "pay.posted": "OUTBOUND_ACCOUNT_POSTING_SUCCESS",
    "pay.sent": "OUTBOUND_PAYMENT_SEND_REQUEST",
    "pay.delivered": "OUTBOUND_PAYMENT_DELIVERY_CONFIRMED",
}
PRESENT = {"pay.requested": [1, 2, 3, 4, 5], "pay.validated": [1, 3, 4, 5],
           "pay.posted": [1, 4, 5], "pay.sent": [1, 5], "pay.delivered": [1]}


def _documented(spark):
    rows, seq = [], 0
    for topic in payment_sla.STAGE_TOPICS:
        for n in PRESENT[topic]:
            rows.append((seq, topic, T0, f"FPS_KEY_{n}", f"{PREFIX[topic]}_{n}"))
            seq += 1
    return spark.createDataFrame(rows, SCHEMA)


def test_documented_last_paths(spark):
    got = {r.pay_key: r.path for r in payment_sla.payment_sla_paths_of(_documented(spark)).collect()}

    def path(n, upto):
        parts = [f"{PREFIX[t]}_{n}" if i < upto else "NULL"
                 for i, t in enumerate(payment_sla.STAGE_TOPICS)]
        return "/".join(parts)
    assert got == {"FPS_KEY_1": path(1, 5), "FPS_KEY_2": path(2, 1), "FPS_KEY_3": path(3, 2),
                   "FPS_KEY_4": path(4, 3), "FPS_KEY_5": path(5, 4)}


def _one_payment(spark, offsets, skip=()):
    rows = [(i, t, T0 + dt.timedelta(seconds=s), "p1", t[4:])
            for i, (t, s) in enumerate(zip(payment_sla.STAGE_TOPICS, offsets)) if t not in skip]
    return spark.createDataFrame(rows, SCHEMA)


def test_moving_anchor_versus_root_anchor(spark):
    df = _one_payment(spark, [0, 4, 8, 12, 16])
    moving = payment_sla.payment_sla_paths_of(df).first().path
    fixed = payment_sla.payment_sla_paths_of(df, anchor="root").first().path
    assert moving == "requested/validated/posted/sent/delivered"
    assert fixed == "requested/validated/NULL/NULL/NULL"


def test_slow_and_skipped_stages(spark):
    slow = payment_sla.payment_sla_paths_of(_one_payment(spark, [0, 6, 12, 18, 24])).first()
    assert slow.path == "requested/NULL/NULL/NULL/NULL"
    skipped = payment_sla.payment_sla_paths_of(
        _one_payment(spark, [0, 0, 0, 0, 0], skip=("pay.validated",))).first()
    assert skipped.path == "requested/NULL/posted/sent/delivered"
    pattern = payment_sla.payment_sla_completeness_of(
        _one_payment(spark, [0, 0, 0, 0, 0], skip=("pay.validated",))).collect()
    assert [(r.stage_pattern, r.payments) for r in pattern] == [("R-PSD", 1)]


def test_eager_feed_holds_provisional_and_final_rows(spark):
    df = _one_payment(spark, [0, 1, 2, 3, 4])
    feed = payment_sla.eager_stage_feed_of(df).collect()
    paths = sorted(r.path for r in feed)
    # every row of one join is a left record of the next, and each stage arrives after
    # the rows it extends, so all 2^4 subsets of the four matched stages are emitted
    assert len(feed) == 16 == len(set(paths))
    assert paths[-1] == "requested/validated/posted/sent/delivered"
    assert "requested/NULL/NULL/NULL/NULL" in paths
    final = payment_sla.payment_sla_paths_of(df).first().path
    assert final in paths


def test_last_path_is_one_of_the_chain_rows(spark, sf_tiny):
    from logtide.sources.topics import read_table
    events = read_table(spark, sf_tiny, "stage_events")
    chain = payment_sla.stage_chain_of(events)
    last = payment_sla.payment_sla_paths_of(events)
    assert last.subtract(chain).count() == 0
    assert last.count() == chain.select("pay_key").distinct().count()
