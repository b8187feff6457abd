"""Readers for the raw retail sources, and the table sink."""

from starmart.sources.raw import RAW_SCHEMAS, read_raw
from starmart.sources.sink import replace_table

__all__ = ["RAW_SCHEMAS", "read_raw", "replace_table"]
