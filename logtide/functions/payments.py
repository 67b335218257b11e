"""Payment records as JSON: encoding typed payments and strict decoding.

A payment is ``{"amount": float, "sender": Account, "receiver": Account}``
with ``Account = {"sortCode", "accountNumber", "balance", "currency"}``.

Decoding is strict in the way a class-bound JSON mapper is: one JSON object
of known names only, double-quoted names and strings, numbers or numeric
strings for the two float fields.  Anything else rejects the record; the
record is still returned (payment NULL, ``rejected`` true) so ingest goes on.
All of it is built from ``from_json`` / ``json_object_keys`` / casts.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from logtide.sources.schemas import ACCOUNT, PAYMENT

# Field names a payment object and an account object may hold.
PAYMENT_FIELDS = ["amount", "sender", "receiver"]
ACCOUNT_FIELDS = ["sortCode", "accountNumber", "balance", "currency"]

# Leaf values are read as text so numbers and numeric strings both survive
# to an explicit float cast; a corrupt-record column flags unparsable text.
_CORRUPT = "_corrupt"
_RAW_ACCOUNT = ("struct<sortCode:string,accountNumber:string,balance:string,"
                "currency:string>")
_RAW_PAYMENT = (f"struct<amount:string,sender:{_RAW_ACCOUNT},receiver:{_RAW_ACCOUNT},"
                f"{_CORRUPT}:string>")
_STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def shortest_float(x: Column) -> Column:
    """Shortest decimal text that reads back to the same 32-bit float.

    At least one fractional digit, and E notation from 10^7 and below 10^-3
    (``10.0``, ``31.74``, ``1.0E7``).  In that outer range the platform's own text
    can be a digit too long, so digits are added until the float is met.
    """
    plain = x.cast("string")
    tries = [F.format_string(f"%.{digits}e", x.cast("double")) for digits in range(1, 9)]
    exact = F.coalesce(*[F.when(t.cast("float") == x, t) for t in tries])
    outer = F.concat(F.regexp_extract(exact, r"^(-?\d\.\d+?)0*e", 1), F.lit("E"),
                     F.regexp_extract(exact, r"e\+?(-?)0*(\d+)$", 1), F.regexp_extract(exact, r"e[+-]0?(\d+)$", 1))
    size = F.abs(x)
    return (F.when(F.isnan(x) | (size == float("inf")), F.concat(F.lit('"'), plain, F.lit('"')))
            .when((size >= 1e7) | ((size < 1e-3) & (size > 0)), outer).otherwise(plain))


def _json_text(x: Column) -> Column:
    """A string as a JSON string, NULL as null."""
    listed = F.to_json(F.array(x), {"ignoreNullFields": "false"})
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _account_json(account: Column) -> Column:
    return F.when(account.isNull(), F.lit("null")).otherwise(F.concat(
        F.lit('{"sortCode":'), _json_text(account["sortCode"]),
        F.lit(',"accountNumber":'), _json_text(account["accountNumber"]),
        F.lit(',"balance":'), F.coalesce(shortest_float(account["balance"]), F.lit("null")),
        F.lit(',"currency":'), _json_text(account["currency"]), F.lit("}")))


def payment_to_json(amount: Column, sender: Column, receiver: Column) -> Column:
    """Compact JSON text of a payment; NULL values and accounts are written as null.

    Floats are written as by :func:`shortest_float`; non-ASCII text is kept as UTF-8.
    """
    return F.concat(F.lit('{"amount":'), F.coalesce(shortest_float(amount.cast("float")), F.lit("null")),
                    F.lit(',"sender":'), _account_json(sender.cast(ACCOUNT)),
                    F.lit(',"receiver":'), _account_json(receiver.cast(ACCOUNT)), F.lit("}"))


def _keys_within(obj_json: Column, allowed: list[str]) -> Column:
    keys = F.json_object_keys(obj_json)
    return keys.isNotNull() & (F.size(F.array_except(keys, F.array(*[F.lit(a) for a in allowed]))) == 0)


def _float_field(text: Column) -> tuple[Column, Column]:
    """(value, ok): missing/null reads as 0.0; otherwise a finite float is required."""
    cast = text.try_cast("float")
    finite = cast.isNotNull() & ~F.isnan(cast) & (F.abs(cast) != F.lit(float("inf")))
    # A cast alone would also take a suffix such as 10f.
    number = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    ok = text.isNull() | (finite & number)
    val = F.coalesce(cast, F.lit(0.0).cast("float"))
    return val, ok


def _one_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    As the only item of a list it gives a length of one, and with an item after
    it a length of two; text after the object breaks one or the other.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return text.rlike(r"^[ \t\r\n]*\{") & F.coalesce(alone & followed, F.lit(False))


def _no_nested_text(value: Column, side: str) -> Column:
    """Whether no text field of an account holds an object or a list."""
    ok = F.lit(True)
    for name in ("sortCode", "accountNumber", "currency"):
        kind = F.schema_of_variant(F.try_variant_get(value, f"$.{side}.{name}", "variant"))
        ok = ok & ~F.coalesce(kind.rlike("^(OBJECT|ARRAY)"), F.lit(False))
    return ok


def _account(raw: Column, obj_json: Column) -> tuple[Column, Column]:
    """(typed account, ok) from a raw account struct and its JSON text."""
    balance, balance_ok = _float_field(raw["balance"])
    typed = F.when(raw.isNotNull(), F.struct(
        raw["sortCode"].alias("sortCode"),
        raw["accountNumber"].alias("accountNumber"),
        balance.alias("balance"),
        raw["currency"].alias("currency"),
    ))
    ok = raw.isNull() | (balance_ok & _keys_within(obj_json, ACCOUNT_FIELDS))
    return typed, ok


def decode_payment(value: Column) -> tuple[Column, Column]:
    """Strictly decodes a binary JSON payment.

    Returns ``(payment, rejected)``: a NULL value gives ``(NULL, false)``; a
    record that is not valid UTF-8 holding exactly one JSON object of known
    fields gives ``(NULL, true)``.
    """
    text = value.cast("string")
    utf8_ok = F.is_valid_utf8(text)
    variant = F.try_parse_json(text)
    parsed = F.from_json(text, _RAW_PAYMENT, _STRICT)
    amount, amount_ok = _float_field(parsed["amount"])
    sender, sender_ok = _account(parsed["sender"], F.get_json_object(text, "$.sender"))
    receiver, receiver_ok = _account(parsed["receiver"], F.get_json_object(text, "$.receiver"))
    accepted = (
        # An object that names a field twice is no variant.
        utf8_ok & variant.isNotNull()
        & _one_object(text) & _no_nested_text(variant, "sender") & _no_nested_text(variant, "receiver")
        & parsed.isNotNull() & parsed[_CORRUPT].isNull()
        & _keys_within(text, PAYMENT_FIELDS)
        & amount_ok & sender_ok & receiver_ok
    )
    accepted = F.coalesce(accepted, F.lit(False))
    payment = F.when(value.isNotNull() & accepted,
                     F.struct(amount.alias("amount"), sender.alias("sender"),
                              receiver.alias("receiver"))).cast(PAYMENT)
    rejected = value.isNotNull() & ~accepted
    return payment, rejected
