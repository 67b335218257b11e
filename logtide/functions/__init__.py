"""Column expressions: record codecs, join labels, payment JSON, case mapping.

Everything here builds built-in Spark expressions, so it stays inside
whole-stage code generation.
"""

from logtide.functions.records import (be_bytes_to_long, long_to_be_bytes,
                                       text_to_utf8, utf8_to_text)
from logtide.functions.labels import join_status_label, MISSING_CLICK, MISSING_STAGE
from logtide.functions.text import lower_case, upper_case

__all__ = ["be_bytes_to_long", "long_to_be_bytes", "text_to_utf8", "utf8_to_text",
           "join_status_label", "MISSING_CLICK", "MISSING_STAGE",
           "lower_case", "upper_case"]
