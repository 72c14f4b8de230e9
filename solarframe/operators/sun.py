"""Readings judged by the position of the sun: physical limits, panel tilt and logger clocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarframe.functions.stats import finite, pearson


def declination(day_of_year: Column) -> Column:
    """The sun's declination in radians on a day of the year."""
    return F.radians(23.45 * F.sin(F.radians(360 * (284 + day_of_year) / 365)))


def sun_direction(day_of_year: Column, clock: Column) -> tuple[Column, Column]:
    """The sun's direction as its part straight up and its part level towards the equator.

    ``clock`` is local standard time in hours; the row has its site's ``latitude``, ``longitude`` and
    ``utc_offset_hours``.
    """
    latitude = F.radians(F.abs("latitude"))
    season = declination(day_of_year) * F.when(F.col("latitude") < 0, -1).otherwise(1)
    angle = F.radians(15 * (clock + F.col("longitude") / 15 - F.col("utc_offset_hours") - 12))
    return (
        F.sin(season) * F.sin(latitude) + F.cos(season) * F.cos(latitude) * F.cos(angle),
        F.cos(season) * F.sin(latitude) * F.cos(angle) - F.sin(season) * F.cos(latitude),
    )


def with_quality_tests(prepared: DataFrame) -> DataFrame:
    """Each prepared reading with the outcome of the physical tests.

    ``untested`` readings lack a usable zenith angle or irradiance and take no test. ``component_sum`` is the
    global irradiance that the direct and diffuse parts add up to. Limits are for global, diffuse and direct
    irradiance; closure compares global irradiance with the component sum, and the diffuse test with its
    diffuse part, both more loosely when the sun is low.
    """
    zenith = F.col("solar_zenith_angle")
    height = F.greatest(F.lit(0.0), F.cos(F.radians(zenith)))
    usable = zenith.isNotNull() & ~F.isnan(zenith) & ~F.isnan("ghi") & ~F.isnan("dni") & ~F.isnan("dhi")
    scale = F.pow(height, 1.2)
    beyond = (F.col("ghi") > 2050.5 * scale + 100) | (F.col("dhi") > 1298.65 * scale + 50) | (F.col("dni") > 1367)
    above_horizon, high = zenith < 93, zenith < 75
    off_closure = F.abs(F.try_divide("ghi", "component_sum") - 1) > F.when(high, 0.08).otherwise(0.15)
    off_diffuse = F.try_divide("dhi", "ghi") > F.when(high, 1.05).otherwise(1.10)
    return (
        prepared.withColumns({"untested": ~usable, "component_sum": F.when(usable, F.col("dni") * height + F.col("dhi"))})
        .withColumns({
            "limit_failure": usable & beyond,
            "closure_tested": usable & (F.col("component_sum") > 50) & above_horizon,
            "diffuse_tested": usable & (F.col("ghi") > 50) & above_horizon,
        })
        .withColumns({
            "closure_failure": F.col("closure_tested") & off_closure,
            "diffuse_failure": F.col("diffuse_tested") & off_diffuse,
        })
    )


def irradiance_quality_control(tested: DataFrame) -> DataFrame:
    """Per sensor, year and month: how many readings took and failed each test, and the ratio of global
    irradiance to the sum of its parts over the closure-tested readings."""
    closed = lambda c: F.sum(F.when(F.col("closure_tested"), F.col(c)))
    return tested.groupBy("sensor_id", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("untested").alias("untested"),
        F.count_if("limit_failure").alias("limit_failures"),
        F.count_if("closure_tested").alias("closure_tested"),
        F.count_if("closure_failure").alias("closure_failures"),
        F.try_divide(closed("ghi"), closed("component_sum")).alias("component_ratio"),
        F.count_if("diffuse_tested").alias("diffuse_tested"),
        F.count_if("diffuse_failure").alias("diffuse_failures"),
    )


def best_panel_tilt(rows: DataFrame, sites: DataFrame, tilts=range(0, 91, 5)) -> DataFrame:
    """Mean irradiance on a fixed panel towards the equator, per site and tilt, and the tilt that gets most.

    Readings are averaged per calendar month and hour of day first, so that outages don't shift the result.
    All tilts are aggregated side by side in one pass; readings are not multiplied.
    """
    used = ["ghi", "dni", "dhi", "surface_albedo"]
    usable = rows.select("site_id", "timestamp", *[finite(c).alias(c) for c in used]).dropna(subset=used)
    up, level = sun_direction(F.dayofyear("timestamp"), F.hour("timestamp") + F.minute("timestamp") / 60)
    sun = usable.join(sites.select("site_id", "latitude", "longitude", "utc_offset_hours"), "site_id").select(
        "site_id", *used,
        F.month("timestamp").alias("month"),
        F.hour("timestamp").alias("hour"),
        up.alias("up"),
        level.alias("level"),
    )

    def received(tilt: int) -> Column:
        cos, sin = math.cos(math.radians(tilt)), math.sin(math.radians(tilt))
        direct = F.col("dni") * F.greatest(F.lit(0.0), F.col("up") * cos + F.col("level") * sin)
        return direct + F.col("dhi") * ((1 + cos) / 2) + F.col("ghi") * F.col("surface_albedo") * ((1 - cos) / 2)

    cells = sun.groupBy("site_id", "month", "hour").agg(*[F.avg(received(t)).alias(f"tilt_{t}") for t in tilts])
    means = cells.groupBy("site_id").agg(*[F.avg(f"tilt_{t}").alias(f"tilt_{t}") for t in tilts])
    each = F.array(*[F.struct(F.lit(t).alias("tilt_deg"), F.col(f"tilt_{t}").alias("avg_irradiance")) for t in tilts])
    site = Window.partitionBy("site_id")
    near_top = F.col("avg_irradiance") >= F.col("_top") - 1e-9
    return (
        means.select("site_id", F.inline(each))
        .withColumn("_top", F.max("avg_irradiance").over(site))
        .withColumn("is_best", F.col("tilt_deg") == F.min(F.when(near_top, F.col("tilt_deg"))).over(site))
        .drop("_top")
    )


def logger_clock_offset(lines: DataFrame, sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Per sensor, the clock shift at which its logged irradiance follows the height of the sun best.

    Shifts run from three hours behind to three hours ahead in quarter hours; a positive ``offset_minutes``
    means that the clock runs ahead. Of equally good shifts the one nearest to 0 is taken, then the negative
    one. Both result columns are null where irradiance or sun never varies.
    """
    places = sensors.select("sensor_id", "site_id").join(sites.select("site_id", "latitude", "longitude"), "site_id")
    shifts = F.array(*[F.lit(x) for x in range(-180, 181, 15)])
    shifted = (
        lines.where((F.col("ghi") >= 0) & ~F.isnan("ghi"))
        .select("line_id", "sensor_id", "logged_at", "ghi")
        .dropDuplicates(["line_id"])
        .join(places.drop("site_id"), "sensor_id")
        .withColumn("shift", F.explode(shifts))
        .withColumn("_minutes", F.unix_micros("logged_at") / 60_000_000 - F.col("shift"))
        .withColumn("_day", F.floor(F.col("_minutes") / 1440).cast("int"))
    )
    season = declination(F.dayofyear(F.date_from_unix_date("_day")))
    hours = (F.col("_minutes") - F.col("_day") * 1440) / 60
    angle = F.radians(15 * (hours + F.col("longitude") / 15 - 12))
    latitude = F.radians("latitude")
    height = F.sin(latitude) * F.sin(season) + F.cos(latitude) * F.cos(season) * F.cos(angle)
    fits = (
        shifted.withColumn("height", F.greatest(F.lit(0.0), height))
        .groupBy("sensor_id", "shift")
        .agg(F.count(F.lit(1)).alias("readings"), pearson("ghi", "height").alias("correlation"))
    )
    best = F.max("correlation").over(Window.partitionBy("sensor_id"))
    close = F.when(F.col("correlation") >= F.col("_best") - 1e-9, F.struct(F.abs("shift"), F.col("shift").alias("shift")))
    return (
        fits.withColumn("_best", best)
        .groupBy("sensor_id")
        .agg(F.max("readings").alias("readings"), F.min(close)["shift"].alias("offset_minutes"), F.max("correlation").alias("correlation"))
    )
