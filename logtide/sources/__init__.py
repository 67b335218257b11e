"""Reading topic dumps and typed tables (batch and stream) and writing sinks."""

from logtide.sources.schemas import SCHEMAS, schema_of
from logtide.sources.topics import read_table, stream_table, table_path

__all__ = ["SCHEMAS", "schema_of", "read_table", "stream_table", "table_path"]
