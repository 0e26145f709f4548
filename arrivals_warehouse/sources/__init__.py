"""Sources and sinks: declared-schema readers, Parquet and CSV writers, SAS ingestion."""

from .sinks import CSV_OPTIONS, write_csv, write_parquet, write_partitioned
from .tables import (
    read_csv_strings,
    read_csv_typed,
    read_parquet,
    read_table,
    read_text_lines,
    table_path,
)

__all__ = [
    "CSV_OPTIONS",
    "read_csv_strings",
    "read_csv_typed",
    "read_parquet",
    "read_table",
    "read_text_lines",
    "table_path",
    "write_csv",
    "write_parquet",
    "write_partitioned",
]
