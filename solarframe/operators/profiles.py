"""Daytime profiles: means of irradiance and weather per month, band, site, hour or day.

Every profile is a grouped aggregate over a filtered scan. Spark computes partial aggregates before the
shuffle, so each task sends at most one row per group however the rows are spread or skewed, and the
groups (months, bands, sites, days) stay small next to the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarframe.functions.bands import humidity_band
from solarframe.functions.stats import finite, is_daytime


def daytime(df: DataFrame, nan_is_day: bool = True) -> DataFrame:
    """Rows taken in daylight: ``ghi > 0``. Hour and zenith angle play no part.

    With ``nan_is_day`` a NaN ghi counts as daytime (NaN orders above every number); otherwise NaN rows
    are left out.
    """
    return df.where(is_daytime("ghi", nan_is_day))


def grouped_means(df: DataFrame, keys, means: dict, count_name: str | None = None, skip_nan: bool = False):
    """One row per key combination: ``means`` maps output name to column; ``count_name`` adds a row count.

    Means skip nulls; with ``skip_nan`` they skip NaN too, otherwise a NaN makes the mean NaN.
    """
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    for out, col in means.items():
        aggs.append(F.avg(finite(col) if skip_nan else F.col(col)).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def monthly_daytime_profile(prepared: DataFrame) -> DataFrame:
    """Mean daytime ghi, dni, dhi and temperature per calendar month, pooled over years, sites and
    sensors, per reading; ordered by month."""
    return (
        grouped_means(
            daytime(prepared),
            ["month"],
            {"avg_ghi": "ghi", "avg_dni": "dni", "avg_dhi": "dhi", "avg_temperature": "temperature"},
        )
        .orderBy("month")
    )


def monthly_ghi_ranking(prepared: DataFrame) -> DataFrame:
    """Months ranked by mean daytime ghi, brightest first (NaN counts as brightest, ties by month), with
    the temperature, humidity and wind seen alongside."""
    return (
        grouped_means(
            daytime(prepared),
            ["month"],
            {
                "avg_ghi": "ghi",
                "avg_temperature": "temperature",
                "avg_relative_humidity": "relative_humidity",
                "avg_wind_speed": "wind_speed",
            },
        )
        .orderBy(F.desc("avg_ghi"), F.asc("month"))
    )


def humidity_bands(prepared: DataFrame) -> DataFrame:
    """Daytime rows with ``humidity_band`` added; edges belong to the band above, and null, NaN or
    above-100 humidity falls into ``>=70``."""
    return daytime(prepared).withColumn("humidity_band", humidity_band("relative_humidity"))


def humidity_band_summary(prepared: DataFrame) -> DataFrame:
    """Per humidity band of daytime rows: mean ghi, mean temperature and all rows; bands sort as text."""
    return (
        humidity_bands(prepared)
        .groupBy("humidity_band")
        .agg(
            F.avg("ghi").alias("avg_ghi"),
            F.avg("temperature").alias("avg_temperature"),
            F.count(F.lit(1)).alias("rows"),
        )
        .orderBy("humidity_band")
    )


def site_humidity_band_summary(prepared: DataFrame) -> DataFrame:
    """Per site and humidity band of daytime rows: mean ghi and temperature, and all rows."""
    return (
        humidity_bands(prepared)
        .groupBy("site_id", "humidity_band")
        .agg(
            F.avg("ghi").alias("avg_ghi"),
            F.avg("temperature").alias("avg_temperature"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def site_monthly_daytime_profile(prepared: DataFrame) -> DataFrame:
    """Per site and calendar month, pooled over years and sensors: daytime readings and the means of
    ghi, dni, dhi and temperature, skipping nulls and NaN."""
    return grouped_means(
        daytime(prepared, nan_is_day=False),
        ["site_id", "month"],
        {"avg_ghi": "ghi", "avg_dni": "dni", "avg_dhi": "dhi", "avg_temperature": "temperature"},
        count_name="readings",
        skip_nan=True,
    )


def site_year_month_profile(prepared: DataFrame) -> DataFrame:
    """Per site, year and month: daytime readings, mean and peak ghi, mean temperature."""
    day = daytime(prepared, nan_is_day=False)
    return day.groupBy("site_id", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(finite("ghi")).alias("avg_ghi"),
        F.max(finite("ghi")).alias("max_ghi"),
        F.avg(finite("temperature")).alias("avg_temperature"),
    )


def clearness_index_monthly(prepared: DataFrame) -> DataFrame:
    """Per site and month: measured daytime ghi as a fraction of the modelled cloud-free ghi,
    sum over sum, over rows with a usable positive clear-sky value."""
    cs = F.col("clearsky_ghi")
    usable = daytime(prepared, nan_is_day=False).where(cs.isNotNull() & ~F.isnan(cs) & (cs > 0))
    return usable.groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.sum("ghi") / F.sum("clearsky_ghi")).alias("clearness_index"),
    )


def diffuse_fraction_monthly(prepared: DataFrame) -> DataFrame:
    """Per site and month: daytime diffuse irradiance as a fraction of global, sum over sum."""
    d = F.col("dhi")
    usable = daytime(prepared, nan_is_day=False).where(d.isNotNull() & ~F.isnan(d))
    return usable.groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.sum("dhi") / F.sum("ghi")).alias("diffuse_fraction"),
    )


def clearsky_exceedance(prepared: DataFrame) -> DataFrame:
    """Per site and month: daytime readings, how many measured more than the cloud-free model, and the
    share."""
    cs = F.col("clearsky_ghi")
    exceeds = cs.isNotNull() & ~F.isnan(cs) & (cs < F.col("ghi"))
    return (
        daytime(prepared, nan_is_day=False)
        .groupBy("site_id", "month")
        .agg(
            F.count(F.lit(1)).alias("daytime_readings"),
            F.count(F.when(exceeds, 1)).alias("exceedances"),
        )
        .withColumn("share", F.col("exceedances") / F.col("daytime_readings"))
    )


def monthly_anomalies(prepared: DataFrame) -> DataFrame:
    """Each site's mean daytime ghi per year and month against its climatology for that month (the
    plain mean of the yearly means, each year weighing the same).

    The readings are reduced to one row per site, year and month first; the climatology window then runs
    over that small table.
    """
    per_year = daytime(prepared, nan_is_day=False).groupBy("site_id", "year", "month").agg(
        F.avg("ghi").alias("avg_ghi")
    )
    w = Window.partitionBy("site_id", "month")
    return (
        per_year.withColumn("climatology_ghi", F.avg("avg_ghi").over(w))
        .withColumn("years", F.count("avg_ghi").over(w))
        .withColumn("anomaly", F.col("avg_ghi") - F.col("climatology_ghi"))
        .select("site_id", "year", "month", "avg_ghi", "climatology_ghi", "anomaly", "years")
    )


def _site_month_ghi(prepared: DataFrame) -> DataFrame:
    return daytime(prepared, nan_is_day=False).groupBy("site_id", "month").agg(
        F.avg(finite("ghi")).alias("avg_ghi")
    )


def monthly_ghi_rank_per_site(prepared: DataFrame) -> DataFrame:
    """Rank each site's calendar months by mean daytime ghi: one plus the number of its months with a
    strictly greater mean, so ties share a rank and the next rank skips."""
    w = Window.partitionBy("site_id").orderBy(F.desc_nulls_last("avg_ghi"))
    return _site_month_ghi(prepared).withColumn("ghi_rank", F.rank().over(w).cast("int"))


def sunniest_month_per_site(prepared: DataFrame) -> DataFrame:
    """For each site, the calendar month with the greatest mean daytime ghi (ties to the smaller month;
    a month with no mean is chosen only when no month has one)."""
    monthly = _site_month_ghi(prepared)
    order_key = F.struct(
        F.col("avg_ghi").isNull().alias("no_mean"),
        (-F.col("avg_ghi")).alias("neg_avg_ghi"),
        F.col("month").alias("month"),
        F.col("avg_ghi").alias("avg_ghi"),
    )
    return (
        monthly.groupBy("site_id")
        .agg(F.min(order_key).alias("best"))
        .select("site_id", F.col("best.month").alias("month"), F.col("best.avg_ghi").alias("avg_ghi"))
    )


def hourly_diurnal_profile(prepared: DataFrame) -> DataFrame:
    """The average day of each site: per local hour, readings and the means of ghi, temperature and
    humidity over all rows, night included, skipping nulls and NaN."""
    return grouped_means(
        prepared,
        ["site_id", "hour"],
        {"avg_ghi": "ghi", "avg_temperature": "temperature", "avg_relative_humidity": "relative_humidity"},
        count_name="readings",
        skip_nan=True,
    )


def daily_site_summary(prepared: DataFrame) -> DataFrame:
    """One line per site and local day: readings, daylight readings, peak and mean daylight ghi, and the
    temperature range."""
    day_ok = is_daytime("ghi", nan_is_day=False)
    return (
        prepared.withColumn("day", F.to_date("timestamp"))
        .groupBy("site_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(day_ok, 1)).alias("daytime_readings"),
            F.max(finite("ghi")).alias("max_ghi"),
            F.avg(F.when(day_ok, F.col("ghi"))).alias("avg_daytime_ghi"),
            F.min(finite("temperature")).alias("min_temperature"),
            F.max(finite("temperature")).alias("max_temperature"),
        )
    )


def top_sunniest_days(prepared: DataFrame, k: int = 5) -> DataFrame:
    """For each site, the ``k`` local days with the greatest mean daylight ghi, ties to the earlier day.

    The rank filter over a window lets Spark keep only the top ``k`` rows per site inside each task
    before the shuffle.
    """
    daily = (
        daytime(prepared, nan_is_day=False)
        .withColumn("day", F.to_date("timestamp"))
        .groupBy("site_id", "day")
        .agg(F.avg("ghi").alias("avg_ghi"))
    )
    w = Window.partitionBy("site_id").orderBy(F.desc("avg_ghi"), F.asc("day"))
    return (
        daily.withColumn("day_rank", F.row_number().over(w))
        .where(F.col("day_rank") <= k)
        .select("site_id", F.col("day_rank").cast("int").alias("day_rank"), "day", "avg_ghi")
    )


def clearsky_ratio_by_hour(prepared: DataFrame) -> DataFrame:
    """Per site and local hour: daylight readings with a positive modelled clear-sky value, the sum of
    measured over the sum of modelled ghi, and the mean of the per-reading ratios.

    A site whose ratio stays low at the same hours on every day is shaded or has a raised horizon at
    those hours, which a monthly clearness index averages away.
    """
    cs = F.col("clearsky_ghi")
    usable = daytime(prepared, nan_is_day=False).where(cs.isNotNull() & ~F.isnan(cs) & (cs > 0))
    return usable.groupBy("site_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.sum("ghi") / F.sum("clearsky_ghi")).alias("ghi_over_clearsky"),
        F.avg(F.col("ghi") / cs).alias("mean_reading_ratio"),
    )
