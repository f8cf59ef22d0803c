"""Table sources and sinks."""

from kerbside.sources.csv_files import read_listings_csv
from kerbside.sources.tables import (
    LISTINGS_SCHEMA,
    read_keywords,
    read_listings,
    read_segments,
    read_stop_words,
    read_table,
    read_valuations,
)

__all__ = [
    "LISTINGS_SCHEMA",
    "read_keywords",
    "read_listings",
    "read_listings_csv",
    "read_segments",
    "read_stop_words",
    "read_table",
    "read_valuations",
]
