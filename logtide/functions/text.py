"""Locale-independent Unicode case mapping (full mapping: 'ß' -> 'SS').

Spark's plain ``upper``/``lower`` on the default collation follow the JVM's
default locale, so an executor started with a Turkish locale would map 'i'
to 'İ'.  Mapping under the ``UNICODE`` collation uses ICU's root locale on
every executor; the result is returned in the default collation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

CASE_COLLATION = "UNICODE"
RESULT_COLLATION = "UTF8_BINARY"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_case(c: Column | str) -> Column:
    """Unicode default full upper-case mapping; NULL stays NULL."""
    return F.collate(F.upper(F.collate(_col(c), CASE_COLLATION)), RESULT_COLLATION)


def lower_case(c: Column | str) -> Column:
    """Unicode default full lower-case mapping ('İ' -> 'i' + U+0307); NULL stays NULL."""
    return F.collate(F.lower(F.collate(_col(c), CASE_COLLATION)), RESULT_COLLATION)
