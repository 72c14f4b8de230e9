"""Days with the most similar irradiance curves, found exactly without comparing all days with each other.

The mean irradiance before and after noon places a day in a plane. Two days lie no further apart there than their
curves differ, up to a factor, so that plane bounds distances from below. A first look at days that lie close gives
each day a distance within which its matches must be. It is then compared only with days in the cells of the plane
which that distance reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarframe.sources.storage import scratch_path

#: Width of a cell in W/m², and cells along each side; brighter half-days lie in the last.
CELL, CELLS = 50.0, 30
#: Days of a cell that are compared together.
TOGETHER = 1_000


def daily_curves(series: DataFrame) -> DataFrame:
    """``site_id``, ``day`` and ``curve``, the ghi of its 24 hours, for days without a gap; and where it lies in the
    plane of mean irradiance before and after noon."""
    hours = F.array_sort(F.collect_list(F.when(F.col("ghi").isNotNull(), F.struct("hour_start", "ghi"))))
    half = lambda first: F.least(F.aggregate(F.slice("curve", first, 12), F.lit(0.0), lambda a, b: a + b) / 12, F.lit(CELL * CELLS - 1))
    return (
        series.groupBy("site_id", F.to_date("hour_start").alias("day"))
        .agg(F.transform(hours, lambda h: h["ghi"]).alias("curve"))
        .where("size(curve) = 24")
        .withColumns({"before": half(1), "after": half(13)})
        .withColumns({"row": F.floor(F.col("before") / CELL).cast("int"), "column": F.floor(F.col("after") / CELL).cast("int")})
    )


def distances(curves: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Root mean squared differences, in small parts to bound memory."""
    parts = [np.sqrt(np.square(curves[at : at + 50, None] - others).mean(axis=2)) for at in range(0, len(curves), 50)]
    return np.concatenate(parts)


def with_reach(days: DataFrame, k: int) -> DataFrame:
    """``days`` with ``reach``: some ``k`` other days are no further away. Infinite if a task has too few days."""

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), TOGETHER):
                part = frame.iloc[at : at + TOGETHER]
                curves = np.stack(part["curve"])
                found = np.sort(distances(curves, curves), axis=1)  # the first is the day itself
                yield part.assign(reach=found[:, k] if len(part) > k else math.inf)

    ordered = days.repartitionByRange("row", "after").sortWithinPartitions("row", "after")
    return ordered.mapInPandas(look, f"{days._jdf.schema().toDDL()}, reach double")


def similar_days(series: DataFrame, k: int = 5) -> DataFrame:
    """For each day of a site, the ``k`` other days of any site with the most similar curves, nearest first.

    ``series`` has an hourly row for each site; only days with all 24 values take part. Equal distances rank by
    site and day. A cell with very many days is compared in parts, each with every other.
    """
    path = scratch_path(series.sparkSession, "daily_curves")
    with_reach(daily_curves(series), k).write.parquet(path)
    days = series.sparkSession.read.parquet(path)
    cells = days.groupBy("row", "column").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).cast("int").alias("parts"))

    # Means of half a day differ by at most the root of two times the distance.
    near = lambda place, sign: F.least(F.greatest(F.floor((F.col(place) + sign * (F.col("reach") * math.sqrt(2) + 1e-6)) / CELL), F.lit(0)), F.lit(CELLS - 1)).cast("int")
    reached = lambda place: F.explode(F.sequence(near(place, -1), near(place, 1)))
    own = F.pmod(F.xxhash64("site_id", "day"), "parts").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asking = (
        days.select("site_id", "day", "curve", "after", "reach", reached("before").alias("row"))
        .select("site_id", "day", "curve", "row", reached("after").alias("column"))
        .join(cells, ["row", "column"])
        .select("row", "column", own.alias("asking"), every.alias("asked"), "site_id", "day", "curve")
    )
    asked = days.join(cells, ["row", "column"]).select(
        *[F.col(c).alias(c) for c in ("row", "column")], own.alias("asked"), every.alias("asking"),
        F.col("site_id").alias("similar_site_id"), F.col("day").alias("similar_day"), F.col("curve").alias("similar_curve"),
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame([], columns=["site_id", "day", "similar_site_id", "similar_day", "distance"])
        apart = distances(np.stack(left["curve"]), np.stack(right["similar_curve"]))
        same = (left["site_id"].to_numpy()[:, None] == right["similar_site_id"].to_numpy()) & (left["day"].to_numpy()[:, None] == right["similar_day"].to_numpy())
        apart[same] = math.inf
        best = np.argsort(apart, axis=1, kind="stable")[:, :k]
        row, place = np.repeat(np.arange(len(left)), best.shape[1]), best.ravel()
        found = pd.DataFrame(
            {
                "site_id": left["site_id"].to_numpy()[row],
                "day": left["day"].to_numpy()[row],
                "similar_site_id": right["similar_site_id"].to_numpy()[place],
                "similar_day": right["similar_day"].to_numpy()[place],
                "distance": apart[row, place],
            }
        )
        return found[found["distance"] < math.inf]

    group = ["row", "column", "asked", "asking"]
    matches = (
        asking.groupBy(*group)
        .cogroup(asked.groupBy(*group))
        .applyInPandas(search, "site_id long, day date, similar_site_id long, similar_day date, distance double")
    )
    nearest = Window.partitionBy("site_id", "day").orderBy("distance", "similar_site_id", "similar_day")
    return matches.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "site_id", "day", "rank", "similar_site_id", "similar_day", "distance"
    )
