"""Payment JSON and raw record conversion, checked against plain-Python
decoders on the whole test topic and on hand-made odd records."""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from logtide.functions.payments import decode_payment, shortest_float
from logtide.functions.records import (be_bytes_to_long, long_to_be_bytes, route_partition,
                                       utf8_to_text)
from logtide.plans import payment_records, words
from logtide.sources.topics import read_table

ACCOUNT_FIELDS = ["sortCode", "accountNumber", "balance", "currency"]


NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def _float(v):
    """Plain reading of a float field: number or numeric text, missing -> 0.0."""
    if v is None:
        return 0.0
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise ValueError("not a number")
    if not NUMBER.fullmatch(str(v).strip()):
        raise ValueError("not a number")
    f = np.float32(float(str(v).strip()))
    if not np.isfinite(f):
        raise ValueError("not finite")
    return float(f)


def _text(v):
    if isinstance(v, (dict, list)):
        raise ValueError("not text")
    return None if v is None else str(v)


def plain_decode(raw):
    """(payment as nested tuples, rejected) following the strict decoding rules."""
    if raw is None:
        return None, False
    try:
        obj = json.loads(bytes(raw).decode("utf-8"), parse_float=str, parse_int=str,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        if not isinstance(obj, dict) or set(obj) - {"amount", "sender", "receiver"}:
            raise ValueError("fields")
        accounts = []
        for side in ("sender", "receiver"):
            acc = obj.get(side)
            if acc is None:
                accounts.append(None)
                continue
            if not isinstance(acc, dict) or set(acc) - set(ACCOUNT_FIELDS):
                raise ValueError("account")
            accounts.append((_text(acc.get("sortCode")), _text(acc.get("accountNumber")),
                             _float(acc.get("balance")), _text(acc.get("currency"))))
        return (_float(obj.get("amount")), accounts[0], accounts[1]), False
    except (ValueError, UnicodeDecodeError):
        return None, True


def _tuple(p):
    if p is None:
        return None
    return (p.amount, tuple(p.sender) if p.sender else None,
            tuple(p.receiver) if p.receiver else None)


def test_ingest_matches_plain_decoder_on_topic(spark, sf_small):
    records = read_table(spark, sf_small, "payment_records")
    got = {r.rec_id: (_tuple(r.payment), r.rejected, r.pay_id)
           for r in payment_records.decode_records_of(records).collect()}
    raw = {r.rec_id: r for r in records.collect()}
    assert set(got) == set(raw)
    for rec_id, r in raw.items():
        want_payment, want_rejected = plain_decode(r.rec_value)
        key = bytes(r.rec_key) if r.rec_key is not None else None
        want_id = int.from_bytes(key, "big", signed=True) if key and len(key) == 8 else None
        assert got[rec_id] == (want_payment, want_rejected, want_id), rec_id


# Deliberately malformed payment records, made up for the test.
ODD = [
    b'RECORD:0',                                                     # not JSON
    b'{"amount":"z","sender":null}',                                 # non-numeric amount
    b'{"amount":1,"x":2}',                                           # unknown field
    b"{'amount':1}",                                                 # single quotes
    b'{}',                                                           # empty: amount 0.0
    b'{"amount":"10"}',                                              # numeric string
    b'{\n  "amount" : 2.5,\n  "receiver" : {"currency":"\xe2\x82\xac"}\n}',  # pretty, non-ASCII
    b'{"amount":1,"sender":{"sortCode":"1","iban":"x"}}',            # unknown account field
    b'{"amount":1,"sender":"abc"}',                                  # account not an object
    b'{"amount":1',                                                  # truncated
    b'[{"amount":1}]',                                               # not an object
    b'{"amount":NaN}',                                               # non-numeric number
    b'{"amount":1,"se\xff\xfender":null}',                           # invalid UTF-8
    None,                                                            # NULL value
    b'{"amount":1}{"amount":2}',                                     # two objects
    b'{"amount":1},{"amount":2}',                                    # two objects, a comma between
    b'{"amount":1} x}',                                              # text after the object
    b'{"amount":1}]x',                                               # a bracket after the object
    b'\n\t{"amount":3}\r\n ',                                        # white space around it
    b'{"sender":{"sortCode":{"a":1}}}',                              # an object for text
    b'{"sender":{"sortCode":["a"]}}',                                # a list for text
    b'{"amount":"10f"}',                                             # a number with a suffix
    b'{"receiver":{"balance":"1d"}}',                                # the same in an account
    b'{"amount":" 1.5e1 "}',                                         # a number with spaces
    b'{"sender":{"sortCode":"a","sortCode":{"b":1}}}',               # a name twice
]


def test_decoding_rules_on_odd_records(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD)], "i int, v binary")
    payment, rejected = decode_payment(F.col("v"))
    got = {r.i: (_tuple(r.p), r.rej) for r in df.select("i", payment.alias("p"),
                                                         rejected.alias("rej")).collect()}
    for i, raw in enumerate(ODD):
        assert got[i] == plain_decode(raw), ODD[i]
    assert got[4] == ((0.0, None, None), False)
    assert got[5] == ((10.0, None, None), False)
    assert got[13] == (None, False)
    for i in (14, 15, 16, 17, 19, 20, 21, 22):
        assert got[i] == (None, True), ODD[i]
    assert got[18] == ((3.0, None, None), False)
    assert got[23] == ((15.0, None, None), False)
    assert got[len(ODD) - 1] == (None, True)


def test_export_text_of_documented_payment(spark):
    acct = "struct<sortCode:string,accountNumber:string,balance:float,currency:string>"
    df = spark.createDataFrame(
        [(10, None, 10.0, ("402326", "23435434", 100.0, "GBP"), ("402327", "23435435", 100.0, "GBP"))],
        f"transfer_id bigint, created_at timestamp, amount float, sender {acct}, receiver {acct}")
    row = payment_records.payment_json_export_of(df).first()
    assert row.rec_value == (
        '{"amount":10.0,"sender":{"sortCode":"402326","accountNumber":"23435434",'
        '"balance":100.0,"currency":"GBP"},"receiver":{"sortCode":"402327",'
        '"accountNumber":"23435435","balance":100.0,"currency":"GBP"}}')
    assert bytes(row.rec_key).hex() == "000000000000000a"


def _java_float(x):
    """Shortest round-trip decimal of a 32-bit float in Java's layout."""
    if x is None:
        return "null"
    f = np.float32(x)
    a = abs(float(f))
    if a == 0.0 or 1e-3 <= a < 1e7:
        s = np.format_float_positional(f, unique=True, trim="-")
        return s if "." in s else s + ".0"
    m, e = np.format_float_scientific(f, unique=True, trim="-").split("e")
    return (m if "." in m else m + ".0") + "E" + str(int(e))


def test_export_floats_are_shortest_round_trip(spark, sf_small):
    transfers = read_table(spark, sf_small, "transfers")
    for r in payment_records.payment_json_export_of(transfers).join(
            transfers, "transfer_id").collect():
        obj = json.loads(r.rec_value, parse_float=str, parse_int=str)
        assert (obj["amount"] or "null") == _java_float(r.amount)
        for side in ("sender", "receiver"):
            acc = getattr(r, side)
            if acc is None:
                assert obj[side] is None
            else:
                assert list(obj[side]) == ACCOUNT_FIELDS
                assert (obj[side]["balance"] or "null") == _java_float(acc.balance)
        assert int.from_bytes(bytes(r.rec_key), "big", signed=True) == r.transfer_id


def test_publish_and_read_back_round_trip(spark, sf_small):
    transfers = {r.transfer_id: r for r in read_table(spark, sf_small, "transfers").collect()}
    back = payment_records.payment_publish_readback(spark, sf_small).collect()
    assert sorted(r.transfer_id for r in back) == sorted(transfers)
    for r in back:
        t = transfers[r.transfer_id]
        assert not r.rejected
        assert r.payment.amount == (t.amount if t.amount is not None else 0.0)
        for side in ("sender", "receiver"):
            a, b = getattr(t, side), getattr(r.payment, side)
            if a is None:
                assert b is None
            else:
                assert (b.sortCode, b.accountNumber, b.currency) == (
                    a.sortCode, a.accountNumber, a.currency)
                assert b.balance == (a.balance if a.balance is not None else 0.0)


def test_raw_conversions(spark, sf_small):
    df = spark.createDataFrame([(10,), (-2,), (0,), (None,)], "x bigint")
    enc = [bytes(r.b).hex().upper() if r.b is not None else None for r in
           df.select(long_to_be_bytes("x").alias("b")).collect()]
    assert enc == ["000000000000000A", "FFFFFFFFFFFFFFFE", "0000000000000000", None]
    back = df.select(be_bytes_to_long(long_to_be_bytes("x")).alias("y")).collect()
    assert [r.y for r in back] == [10, -2, 0, None]
    keys = spark.createDataFrame([(0,), (49,), (50,), (-7,), (None,)], "k bigint")
    assert [r.p for r in keys.select(route_partition("k", 50).alias("p")).collect()] == [
        0, 49, 0, 43, None]
    records = read_table(spark, sf_small, "payment_records")
    for r in records.select("rec_value", utf8_to_text("rec_value").alias("t")).collect():
        want = None if r.rec_value is None else bytes(r.rec_value).decode("utf-8", "replace")
        assert r.t == want


def test_word_records_round_trip(spark, sf_small):
    feed = read_table(spark, sf_small, "word_feed")
    want = {r.rec_id: r.word for r in feed.collect()}
    raw = words.word_records_to_raw_of(feed).collect()
    assert len(raw) == len(want)
    for r in raw:
        rec_id = int.from_bytes(bytes(r.rec_key), "big", signed=True)
        word = None if r.rec_value is None else bytes(r.rec_value).decode("utf-8")
        assert want[rec_id] == word


def test_fanout_matches_unicode_case_mapping(spark, sf_small):
    got = {(r.branch, r.rec_id): r.value for r in words.fanout_case_copies(spark, sf_small).collect()}
    feed = {r.rec_id: r.word for r in read_table(spark, sf_small, "word_feed").collect()}
    assert len(got) == 2 * len(feed)
    for rec_id, w in feed.items():
        assert got[("upper", rec_id)] == (None if w is None else w.upper())
        assert got[("lower", rec_id)] == (None if w is None else w.lower())


def test_ingest_writes_accepted_and_quarantined(spark, sf_tiny):
    import tempfile
    out = tempfile.mkdtemp(prefix="logtide-ingest-")
    records = read_table(spark, sf_tiny, "payment_records")
    payment_records.ingest_payments(records, f"{out}/accepted", f"{out}/quarantine")
    ok = spark.read.parquet(f"{out}/accepted")
    bad = spark.read.parquet(f"{out}/quarantine")
    decoded = payment_records.decode_records_of(records)
    assert ok.count() + bad.count() == decoded.count()
    assert bad.count() == decoded.where("rejected").count()
    assert "rec_value" in bad.columns and bad.where("rec_value is null").count() == 0


def test_floats_of_any_size_are_shortest(spark):
    bits = np.random.default_rng(4).integers(0, 2 ** 32, 100_000, dtype=np.uint32)
    floats = bits.view(np.float32)
    floats = floats[np.isfinite(floats)]
    rows = spark.createDataFrame(pd.DataFrame({"x": floats}), "x float")
    got = rows.select("x", shortest_float(F.col("x")).alias("s")).toPandas()
    wrong = [(x, s, _java_float(x)) for x, s in zip(got["x"], got["s"]) if s != _java_float(x)]
    assert not wrong, wrong[:5]


def test_reconciliation_outcomes(spark, sf_small):
    """Each outcome by its own rule, over the plain decoder's reading of the topic."""
    transfers = {r.transfer_id: r for r in read_table(spark, sf_small, "transfers").collect()}
    last = {}
    for r in read_table(spark, sf_small, "payment_records").collect():
        if r.rec_key is not None and len(r.rec_key) == 8:
            key = int.from_bytes(r.rec_key, "big", signed=True)
            if key not in last or r.rec_id > last[key].rec_id:
                last[key] = r

    def outcome(key):
        if key not in transfers:
            return "unknown"
        if key not in last:
            return "unpublished"
        payment, rejected = plain_decode(last[key].rec_value)
        if rejected or payment is None:
            return "rejected" if rejected else "empty"
        t = transfers[key]
        sides = [None if a is None else (a.sortCode, a.accountNumber, a.balance or 0.0, a.currency)
                 for a in (t.sender, t.receiver)]
        return "equal" if payment == (t.amount or 0.0, *sides) else "different"

    want = {k: (last[k].rec_id if k in last else None, outcome(k)) for k in transfers.keys() | last.keys()}
    got = {r.payment_id: (r.rec_id, r.outcome) for r in payment_records.payment_reconciliation(spark, sf_small).collect()}
    assert got == want and len({o for _, o in want.values()}) >= 4
