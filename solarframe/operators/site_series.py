"""Hourly series per site, and what is derived from them: a typical year and a day-ahead forecast.

Readings are reduced to one row per sensor and hour first. Everything after that runs on the hourly table,
whose size depends on sites and years, not on how often sensors report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarframe.functions.stats import finite
from solarframe.functions.timestamps import epoch_seconds_of_local
from solarframe.operators.cleaning import prepare_readings

SERIES_MEASURES = ["ghi", "dni", "dhi", "clearsky_ghi", "temperature", "relative_humidity", "wind_speed"]

#: Clear-sky ghi, summed over hours, at which a site's own clearness counts as much as that of all sites.
PRIOR_CLEARSKY = 100_000.0


def latest_file_rows(raw: DataFrame) -> DataFrame:
    """Prepared rows of each file's latest delivery; rows equal in every column count once.

    Only files that landed more than once take part in the join, which keeps its right side small.
    """
    redelivered = (
        raw.groupBy("source_file")
        .agg(F.min("landed_at").alias("_oldest"), F.max("landed_at").alias("_newest"))
        .where("_oldest < _newest")
        .select("source_file", "_newest")
    )
    return (
        prepare_readings(raw)
        .join(redelivered, "source_file", "left")
        .where("_newest IS NULL OR landed_at = _newest")
        .drop("_newest")
        .distinct()
    )


def hourly_site_series(rows: DataFrame) -> DataFrame:
    """One row for each site and local hour, from the site's first hour with rows to its last.

    A site's value is the plain mean of its sensors' hourly means, so a sensor that reports every minute
    weighs no more than an hourly one. Nulls and NaN are skipped. Hours without rows have 0 ``sensors`` and
    null measures; nothing is interpolated.
    """
    hour_start = F.col("timestamp") - F.make_dt_interval(mins=F.minute("timestamp"))
    per_sensor = rows.groupBy("site_id", "sensor_id", hour_start.alias("hour_start")).agg(
        *[F.avg(finite(m)).alias(m) for m in SERIES_MEASURES]
    )
    per_site = per_sensor.groupBy("site_id", "hour_start").agg(
        F.count(F.lit(1)).alias("sensors"), *[F.avg(m).alias(m) for m in SERIES_MEASURES]
    )
    hours = (
        rows.groupBy("site_id")
        .agg(F.min(hour_start).alias("_first"), F.max(hour_start).alias("_last"))
        .select("site_id", F.explode(F.expr("sequence(_first, _last, INTERVAL 1 HOUR)")).alias("hour_start"))
    )
    return hours.join(per_site, ["site_id", "hour_start"], "left").select(
        "site_id", "hour_start", F.coalesce("sensors", F.lit(0)).cast("long").alias("sensors"), *SERIES_MEASURES
    )


def typical_irradiance_year(series: DataFrame) -> DataFrame:
    """A typical year of hourly rows per site: each calendar month comes from its most typical year.

    A year is typical of a month when the distribution of its daily mean ghi is close to that of all years:
    the distance is the mean absolute difference of the two cumulative shares over the year's days. The
    earliest of equally close years is taken.
    """
    year, month = F.year("hour_start").alias("year"), F.month("hour_start").alias("month")
    days = (
        series.groupBy("site_id", year, month, F.dayofmonth("hour_start").alias("day"))
        .agg(F.round(F.avg("ghi"), 6).alias("_value"))
        .where("_value IS NOT NULL")
    )
    own = Window.partitionBy("site_id", "month", "year").orderBy("_value")
    pooled = Window.partitionBy("site_id", "month").orderBy("_value")
    distances = (
        days.withColumn("_apart", F.abs(F.cume_dist().over(own) - F.cume_dist().over(pooled)))
        .groupBy("site_id", "month", "year")
        .agg(F.avg("_apart").alias("_distance"))
    )
    closest = F.min("_distance").over(Window.partitionBy("site_id", "month"))
    typical = (
        distances.withColumn("_closest", closest)
        .where("_distance <= _closest + 1e-9")
        .groupBy("site_id", "month")
        .agg(F.min("year").alias("year"))
    )
    return series.withColumns({"year": year, "month": month}).join(typical, ["site_id", "month", "year"]).select(
        "site_id", "month",
        F.dayofmonth("hour_start").alias("day"),
        F.hour("hour_start").alias("hour"),
        F.col("year").alias("source_year"),
        "ghi", "dni", "dhi", "temperature", "relative_humidity", "wind_speed",
    )


def day_ahead_ghi_forecast(series: DataFrame) -> DataFrame:
    """Forecast each site's daylight ghi of the latest year one day ahead, beside plain persistence.

    The forecast is the clear-sky value times a clearness: the usual one of the site and month in earlier
    years (near that of all sites where a site has few hours), moved towards the site's clearness of the
    latest known day, 24 to 47 hours before. How far it moves is fitted by least squares on the earlier
    years. No value less than 24 hours older than the forecast hour is used. Without earlier years the
    latest known day alone counts.
    """
    by_hour = Window.partitionBy("site_id").orderBy("_hour")
    known_day, day_before = by_hour.rangeBetween(-47, -24), by_hour.rangeBetween(-24, -24)
    lit = F.col("ghi").isNotNull() & (F.col("clearsky_ghi") > 0)
    hours = (
        series.withColumn("_hour", F.floor(epoch_seconds_of_local("hour_start") / 3600))
        .select(
            "site_id", "hour_start", "ghi", "clearsky_ghi",
            F.year("hour_start").alias("year"), F.month("hour_start").alias("month"),
            F.max("ghi").over(day_before).alias("persistence_ghi"),
            F.try_divide(
                F.sum(F.when(lit, F.col("ghi"))).over(known_day), F.sum(F.when(lit, F.col("clearsky_ghi"))).over(known_day)
            ).alias("recent"),
        )
        .where(lit)
    )
    test_year = series.agg(F.max(F.year("hour_start"))).first()[0]
    earlier = hours.where(F.col("year") < F.lit(test_year))
    overall = earlier.agg(F.try_divide(F.sum("ghi"), F.sum("clearsky_ghi"))).first()[0]
    months = earlier.groupBy("month").agg((F.sum("ghi") / F.sum("clearsky_ghi")).alias("_month"))
    own = earlier.groupBy("site_id", "month").agg(F.sum("ghi").alias("_ghi"), F.sum("clearsky_ghi").alias("_clear"))

    def with_usual(rows: DataFrame) -> DataFrame:
        pooled = F.coalesce("_month", F.lit(overall).cast("double"))
        total = F.coalesce("_ghi", F.lit(0.0)) + PRIOR_CLEARSKY * pooled
        return rows.join(own, ["site_id", "month"], "left").join(months, "month", "left").withColumn(
            "usual", total / (F.coalesce("_clear", F.lit(0.0)) + PRIOR_CLEARSKY)
        )

    moved = (F.col("recent") - F.col("usual")) * F.col("clearsky_ghi")
    missed = F.col("ghi") - F.col("usual") * F.col("clearsky_ghi")
    fitted = with_usual(earlier).agg(F.try_divide(F.sum(moved * missed), F.sum(moved * moved))).first()[0]
    weight = F.lit(min(max(fitted or 0.0, 0.0), 1.0))

    known = F.coalesce("usual", "recent", F.lit(1.0))
    clearness = known + weight * (F.coalesce("recent", known) - known)
    return (
        with_usual(hours.where(F.col("year") == F.lit(test_year)))
        .select(
            "site_id", "hour_start", F.col("ghi").alias("actual_ghi"), "persistence_ghi",
            (clearness * F.col("clearsky_ghi")).alias("forecast_ghi"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Root mean squared error of forecast and persistence over the hours that have both."""
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual_ghi"), 2)))
    return forecast.where("persistence_ghi IS NOT NULL").agg(
        F.count(F.lit(1)).alias("hours"),
        error("forecast_ghi").alias("forecast_rmse"),
        error("persistence_ghi").alias("persistence_rmse"),
    )
