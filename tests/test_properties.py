"""Properties on generated changelogs and payments: count steps end at the
snapshot counts, the eager feed contains the settled rows, and decoding
undoes encoding."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from logtide.functions.payments import decode_payment, payment_to_json
from logtide.plans import ads, regions

T0 = dt.datetime(2026, 11, 1)
FAST = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

users = st.sampled_from(["ann", "bo", "cy", None])
region_values = st.sampled_from(["north", "south", "North", " south", None])


@FAST
@given(st.lists(st.tuples(users, region_values), min_size=1, max_size=40))
def test_count_steps_end_at_snapshot(spark, updates):
    rows = [(i, T0, u, r) for i, (u, r) in enumerate(updates)]
    df = spark.createDataFrame(rows, "rec_id bigint, ts timestamp, user_name string, region string")
    steps = regions.region_count_changelog_of(df, rows_per_bucket=3)
    last = {r.region: r.user_count for r in
            steps.groupBy("region").agg(F.max_by("user_count", "rec_id").alias("user_count"))
            .collect()}
    snap = dict(regions.region_user_counts_of(df).collect())
    assert {k: v for k, v in last.items() if v} == snap
    assert all(v >= 0 for v in last.values())


ad_events = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 12),
                               st.booleans()), min_size=1, max_size=25)


@FAST
@given(ad_events)
def test_eager_feed_contains_settled(spark, events):
    imps, clicks = [], []
    for i, (key, sec, is_click) in enumerate(events):
        row = (i, T0 + dt.timedelta(seconds=sec), key, "clicked" if is_click else "shown")
        (clicks if is_click else imps).append(row)
    schema = "rec_id bigint, ts timestamp, ad_key string, status string"
    i_df = spark.createDataFrame(imps, schema)
    c_df = spark.createDataFrame(clicks, schema)
    settled = ads.ad_status_settled_of(i_df, c_df)
    feed = ads.ad_status_feed_of(i_df, c_df).drop("emit_rec_id")
    assert settled.subtract(feed).count() == 0


money = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, width=32,
                                        allow_nan=False))
text = st.one_of(st.none(), st.text(max_size=8))
account = st.one_of(st.none(), st.tuples(text, text, money, text))


@FAST
@given(st.lists(st.tuples(money, account, account), min_size=1, max_size=10))
def test_decoding_undoes_encoding(spark, payments):
    acct = "struct<sortCode:string,accountNumber:string,balance:float,currency:string>"
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(payments)],
                               f"i int, amount float, sender {acct}, receiver {acct}")
    encoded = df.select("i", F.encode(payment_to_json(F.col("amount"), F.col("sender"),
                                                      F.col("receiver")), "UTF-8").alias("v"))
    payment, rejected = decode_payment(F.col("v"))
    rows = encoded.select("i", "v", payment.alias("p"), rejected.alias("rej")).collect()
    got = {r.i: (r.p, r.rej) for r in rows}
    import json
    for r in rows:
        # any JSON reader sees the same fields and texts
        obj = json.loads(bytes(r.v).decode("utf-8"))
        assert list(obj) == ["amount", "sender", "receiver"]
        want = payments[r.i]
        for side, acc in (("sender", want[1]), ("receiver", want[2])):
            if acc is None:
                assert obj[side] is None
            else:
                assert (obj[side]["sortCode"], obj[side]["accountNumber"],
                        obj[side]["currency"]) == (acc[0], acc[1], acc[3])
    for i, (amount, sender, receiver) in enumerate(payments):
        p, rej = got[i]
        assert not rej
        assert p.amount == (amount if amount is not None else 0.0)
        for want, have in ((sender, p.sender), (receiver, p.receiver)):
            if want is None:
                assert have is None
            else:
                assert (have.sortCode, have.accountNumber, have.currency) == (
                    want[0], want[1], want[3])
                assert have.balance == (want[2] if want[2] is not None else 0.0)


times = st.lists(st.tuples(st.sampled_from(["k", "j", None]), st.integers(0, 40_000_000)),
                 min_size=0, max_size=20)


@settings(max_examples=5, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times, times, st.sampled_from(["inner", "left", "full"]))
def test_interval_join_equals_brute_force(spark, left, right, how):
    from logtide.operators.interval_join import interval_join
    base = dt.datetime(2026, 11, 1)
    lrows = [(i, k, base + dt.timedelta(microseconds=us)) for i, (k, us) in enumerate(left)]
    rrows = [(100 + i, k, base + dt.timedelta(microseconds=us)) for i, (k, us) in enumerate(right)]
    l_df = spark.createDataFrame(lrows, "lid int, lk string, lt timestamp")
    r_df = spark.createDataFrame(rrows, "rid int, rk string, rt timestamp")
    got = [(r.lid, r.rid) for r in interval_join(
        l_df, r_df, "lk", "rk", "lt", "rt", 5.0, how).select("lid", "rid").collect()]
    pairs = {(a, b) for a, ka, ta in lrows for b, kb, tb in rrows
             if ka is not None and ka == kb and abs((tb - ta).total_seconds()) <= 5}
    want = set(pairs)
    if how in ("left", "full"):
        want |= {(a, None) for a, _, _ in lrows if not any(p[0] == a for p in pairs)}
    if how == "full":
        want |= {(None, b) for b, _, _ in rrows if not any(p[1] == b for p in pairs)}
    key = lambda p: (p[0] if p[0] is not None else -1, p[1] if p[1] is not None else -1)
    assert sorted(got, key=key) == sorted(want, key=key)
