"""Readers and writers: delimited text files, the given Parquet tables and versioned tables."""

from vitrine.sources.csvfiles import read_delimited_text, read_csv_typed, read_event_exports, read_product_csv
from vitrine.sources.given import read_given
from vitrine.sources.versioned import VersionedTable, create_layers

__all__ = [
    "VersionedTable",
    "create_layers",
    "read_csv_typed",
    "read_delimited_text",
    "read_event_exports",
    "read_given",
    "read_product_csv",
]
