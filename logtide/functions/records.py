"""Conversions between typed columns and the raw bytes a message log stores.

Keys are 8-byte big-endian two's-complement longs; values are UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_to_be_bytes(c: Column | str) -> Column:
    """8-byte big-endian two's-complement bytes of a long (NULL stays NULL).

    ``hex`` of a negative long already yields its 16 two's-complement hex
    digits; positive values are left-padded with zeros.
    """
    return F.unhex(F.lpad(F.hex(_col(c).cast("long")), 16, "0"))


def be_bytes_to_long(c: Column | str) -> Column:
    """Reads 8 big-endian bytes as a signed long; NULL unless exactly 8 bytes."""
    b = _col(c)
    return F.when(F.length(b) == 8,
                  F.conv(F.hex(b), 16, -10).cast("long"))


def utf8_to_text(c: Column | str) -> Column:
    """Decodes UTF-8 bytes, replacing each maximal invalid subsequence by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def text_to_utf8(c: Column | str) -> Column:
    """UTF-8 bytes of a text column (NULL stays NULL, '' gives empty bytes)."""
    return F.encode(_col(c), "UTF-8")


def route_partition(key: Column | str, partitions: int) -> Column:
    """Routing partition ``key mod partitions`` taken into 0..partitions-1.

    Floor modulo, so negative keys land in range too; a NULL key cannot be
    routed and gives NULL.
    """
    return F.pmod(_col(key).cast("long"), F.lit(partitions).cast("long")).cast("int")
