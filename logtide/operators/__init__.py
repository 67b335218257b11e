"""DataFrame-to-DataFrame operators over keyed event streams and changelogs.

Operators take column names, never wrapper objects, and work on batch
DataFrames; the streaming forms live in :mod:`logtide.streaming`.
"""

from logtide.operators.records import distinct_records, keyed_records
from logtide.operators.scans import keyed_lag, keyed_running_sum, range_bucket
from logtide.operators.tables import (count_deltas, latest_by_key, snapshot,
                                      table_changes)
from logtide.operators.interval_join import interval_join
from logtide.operators.chain import chain_join
from logtide.operators.dimensions import join_dimension

__all__ = ["distinct_records", "keyed_records", "keyed_lag", "keyed_running_sum",
           "range_bucket", "count_deltas", "latest_by_key", "snapshot",
           "table_changes", "interval_join", "chain_join", "join_dimension"]
