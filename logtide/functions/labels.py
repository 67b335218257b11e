"""Labels for joined rows, built the way a value joiner concatenates strings.

Every part is coalesced first: ``concat`` returns NULL for a NULL part and
``concat_ws`` silently skips it, and neither matches string concatenation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Placeholder texts for a side that has no match.
MISSING_CLICK = "not-clicked-yet"
MISSING_STAGE = "NULL"
MISSING_IMPRESSION = "null"


def join_status_label(parts: list[Column], placeholders: list[str], sep: str = "/") -> Column:
    """Joins ``parts`` with ``sep``, writing ``placeholders[i]`` for a NULL part."""
    if len(parts) != len(placeholders):
        raise ValueError("one placeholder per part")
    filled = [F.coalesce(p.cast("string"), F.lit(ph)) for p, ph in zip(parts, placeholders)]
    return F.concat_ws(sep, *filled)
