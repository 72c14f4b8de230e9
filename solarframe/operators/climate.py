"""Slow and shared changes in the sun that sites get: common weather patterns, trend and season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarframe.operators.supply import daily_clearness

YEAR = 365.2425


def shared_weather_patterns(series: DataFrame, patterns: int = 3) -> DataFrame:
    """The strongest patterns of days on which sites are bright or dull together.

    Each site's daily clearness is scaled to mean 0 and deviation 1; a date without one counts as average. The
    patterns are the principal components of dates by sites: a site's ``loading`` in each, and the share of all
    variation that the pattern explains. Sites whose clearness never varies are left out.
    """
    spark = series.sparkSession
    clearness = daily_clearness(series)
    scales = clearness.groupBy("site_id").agg(F.avg("clearness").alias("mean"), F.stddev_pop("clearness").alias("deviation")).where("deviation >= 1e-9")
    sites = [r.site_id for r in scales.select("site_id").orderBy("site_id").collect()]  # one number for each site
    schema = "pattern int, site_id long, loading double, explained_share double"
    if not sites:
        return spark.createDataFrame([], schema)
    scaled = clearness.join(scales, "site_id").withColumn("value", (F.col("clearness") - F.col("mean")) / F.col("deviation"))
    by_site = F.map_from_entries(F.collect_list(F.struct("site_id", "value")))
    values = F.transform(F.lit(sites).cast("array<long>"), lambda site: F.coalesce(F.try_element_at("values", site), F.lit(0.0)))
    dates = scaled.groupBy("date").agg(by_site.alias("values")).select(array_to_vector(values).alias("features"))
    model = PCA(k=min(patterns, len(sites)), inputCol="features", outputCol="scores").fit(dates)
    rows = []
    for i, (vector, share) in enumerate(zip(model.pc.toArray().T, model.explainedVariance.toArray())):
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        rows += [(i + 1, site, float(loading), float(share)) for site, loading in zip(sites, vector)]
    return spark.createDataFrame(rows, schema)


def local_lines(x: np.ndarray, y: np.ndarray, at: np.ndarray, width: float, period: float | None = None) -> np.ndarray:
    """A smooth curve through ``y`` at the places ``at``: lines fitted to the points within ``width``, near ones
    counting more. With ``period``, the curve repeats. Fewer points than a line needs give their mean."""
    found = np.empty(len(at))
    for start in range(0, len(at), 500):
        apart = x - at[start : start + 500, None]
        if period:
            apart = (apart + period / 2) % period - period / 2
        reach = np.maximum(width, 1.0001 * np.abs(apart).min(axis=1, keepdims=True) + 1e-9)
        weight = np.clip(1 - np.abs(apart / reach) ** 3, 0, None) ** 3
        total, sx, sxx = weight.sum(axis=1), (weight * apart).sum(axis=1), (weight * apart**2).sum(axis=1)
        sy, sxy = (weight * y).sum(axis=1), (weight * apart * y).sum(axis=1)
        spread = total * sxx - sx**2
        line = spread > 1e-6 * total**2
        found[start : start + 500] = np.where(line, (sxx * sy - sx * sxy) / np.where(line, spread, 1), sy / total)
    return found


def decompose(days: np.ndarray, values: np.ndarray, season_width: float, trend_width: float, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Trend and yearly season of values on numbered days. Each is smoothed from what the other leaves; the season
    has mean 0 over a whole year."""
    trend, year = np.full(len(values), values.mean()), np.arange(0, YEAR)
    if days[-1] - days[0] < YEAR:  # trend and season can't be told apart
        return trend, local_lines(days, values - trend, days, season_width, YEAR)
    for _ in range(passes):
        rest = values - trend
        season = local_lines(days, rest, days, season_width, YEAR) - local_lines(days, rest, year, season_width, YEAR).mean()
        trend = local_lines(days, values - season, days, trend_width)
    return trend, season


def site_trend_season_rest(series: DataFrame, season_days: float = 30.0, trend_days: float = 400.0, passes: int = 10) -> DataFrame:
    """Each site's daily mean ghi as the sum of ``trend``, ``season`` and ``rest``.

    A day needs all 24 hours. The season is the same every year and smooth over some ``season_days``; the trend is
    smooth over more than a year, so that it can't follow the season. Below a year of data the trend is the plain
    mean. Spark reduces a site to one number a day first; these, a few hundred a year, are smoothed together.
    """
    days = series.groupBy("site_id", F.to_date("hour_start").alias("day")).agg(F.avg("ghi").alias("ghi"), F.count("ghi").alias("_hours"))

    def split(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("day")
        numbers = frame["number"].to_numpy(float)
        trend, season = decompose(numbers, frame["ghi"].to_numpy(), season_days, trend_days, passes)
        return frame.drop(columns="number").assign(trend=trend, season=season, rest=frame["ghi"] - trend - season)

    whole = days.where("_hours = 24").select("site_id", "day", "ghi", F.unix_date("day").alias("number"))
    return whole.groupBy("site_id").applyInPandas(split, "site_id long, day date, ghi double, trend double, season double, rest double")
