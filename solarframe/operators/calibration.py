"""When the calibration of a sensor changed, seen in its readings under a clear sky."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days that a period has at least, and standard errors by which the means of two periods differ.
LEAST_DAYS, STANDARD_ERRORS = 5, 5.0


def clear_day_levels(rows: DataFrame) -> DataFrame:
    """``sensor_id``, ``day``, ``level``: measured over modelled irradiance of a sensor's clear readings on a local
    date. A reading is clear if the sun stands high and the direct beam has most of its clear-sky strength."""
    numbers = ~F.isnan("ghi") & ~F.isnan("dni") & ~F.isnan("clearsky_ghi") & ~F.isnan("clearsky_dni")
    clear = numbers & (F.col("clearsky_ghi") >= 200) & (F.col("dni") >= 0.8 * F.col("clearsky_dni"))
    level = F.round(F.sum("ghi") / F.sum("clearsky_ghi"), 6)
    return rows.where(clear).groupBy("sensor_id", F.to_date("timestamp").alias("day")).agg(level.alias("level"))


def split_place(levels: np.ndarray) -> int | None:
    """Where two periods with different means fit ``levels`` best; None if they don't differ clearly.

    Running sums give the squared deviations from both means for all places at once.
    """
    n = len(levels)
    first = np.arange(LEAST_DAYS, n - LEAST_DAYS + 1)
    if not len(first):
        return None
    centred = levels - levels.mean()
    sums, squares = np.cumsum(centred), np.cumsum(centred**2)
    left, right = sums[first - 1] / first, (sums[-1] - sums[first - 1]) / (n - first)
    deviation = np.maximum(squares[-1] - first * left**2 - (n - first) * right**2, 0)
    at = int(np.argmax(deviation <= deviation.min() + 1e-9))
    apart = abs(left[at] - right[at])
    error = np.sqrt(deviation[at] / (n - 2) * (1 / first[at] + 1 / (n - first[at])))
    return int(first[at]) if apart > 1e-6 and apart >= STANDARD_ERRORS * error else None


def period_bounds(levels: np.ndarray) -> list[tuple[int, int]]:
    """Start and end (exclusive) of each period that can't be split further, in order."""
    waiting, found = [(0, len(levels))], []
    while waiting:
        start, end = waiting.pop()
        place = split_place(levels[start:end])
        if place is None:
            found.append((start, end))
        else:
            waiting += [(start + place, end), (start, start + place)]
    return found


def sensor_calibration_periods(rows: DataFrame) -> DataFrame:
    """The periods in which a sensor kept its calibration: first and last day, days with a value, mean level.

    Readings are reduced to one value for each sensor and day by Spark; only these, a few hundred a year, are
    searched together. A jump of the mean starts a new period; slow drift shows as a row of short ones.
    """

    def search(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        levels = days["level"].to_numpy()
        found = [
            (days["sensor_id"].iloc[0], days["day"].iloc[start], days["day"].iloc[end - 1], end - start, levels[start:end].mean())
            for start, end in period_bounds(levels)
        ]
        return pd.DataFrame(found, columns=["sensor_id", "period_start", "period_end", "days", "mean_ratio"])

    schema = "sensor_id long, period_start date, period_end date, days long, mean_ratio double"
    return clear_day_levels(rows).groupBy("sensor_id").applyInPandas(search, schema)
