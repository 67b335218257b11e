"""logtide: keyed event topics and changelog tables on Spark.

Batch DataFrames and Structured Streaming share one set of operators:
latest-value tables, change events, counts kept correct under moves and
deletes, interval joins (settled and eager), chained stage correlation,
running counts with keyed state, fan-out to several sinks, and JSON / raw
record conversion for message-log dumps.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
