"""Reading and writing readings: landed CSV, Parquet silver tables and CSV reports."""
from solarframe.sources.storage import scratch_path
from solarframe.sources.tables import read_table

__all__ = [
    "read_table",
    "scratch_path",
]
