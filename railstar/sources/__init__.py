"""Sources: landed JSON, Parquet and CSV files, stored tables and generated ranges."""

from railstar.sources.files import (
    date_spine,
    date_spine_between,
    list_files,
    read_landing,
    scan_csv,
    scan_json,
    scan_parquet,
    scan_table,
)

__all__ = [
    "date_spine", "date_spine_between", "list_files", "read_landing", "scan_csv",
    "scan_json", "scan_parquet", "scan_table",
]
