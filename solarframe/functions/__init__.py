"""Column expressions shared by the operators. All are built from Spark's own functions."""
from solarframe.functions.stats import finite, is_daytime, pearson
from solarframe.functions.timestamps import (
    epoch_seconds_of_local,
    local_timestamp,
    utc_date,
    utc_instant,
)

__all__ = [
    "epoch_seconds_of_local",
    "finite",
    "is_daytime",
    "local_timestamp",
    "pearson",
    "utc_date",
    "utc_instant",
]
