"""What a site's sun supplies hour by hour: gaps filled from nearby sites, dark spells, a plant's yield."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarframe.operators.sun import sun_direction

EARTH_RADIUS_KM = 6371.0


def nearby_sites(sites: DataFrame, within_km: float) -> DataFrame:
    """``site_id``, ``near_id`` and ``km`` for all pairs of sites up to ``within_km`` apart, a site and itself included.

    Sites are put into cubes as wide as that distance, so only those of neighbouring cubes are compared.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    x, y, z = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    cube = lambda part: F.floor(part * EARTH_RADIUS_KM / within_km).cast("int")
    placed = sites.dropna(subset=["site_id", "latitude", "longitude"]).select(
        "site_id", lat.alias("lat"), lon.alias("lon"), F.array(cube(x), cube(y), cube(z)).alias("cube")
    )
    steps = F.array(*[F.array(*[F.lit(d) for d in (a, b, c)]) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    around = placed.withColumn("step", F.explode(steps)).withColumn("cube", F.zip_with("cube", "step", lambda a, b: a + b))
    other = placed.select(F.col("site_id").alias("near_id"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "cube")
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    across = half("lat", "near_lat") + F.cos("lat") * F.cos("near_lat") * half("lon", "near_lon")
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))
    return around.join(other, "cube").select("site_id", "near_id", km.alias("km")).where(F.col("km") <= within_km)


def daily_clearness(series: DataFrame) -> DataFrame:
    """``site_id``, ``date`` and ``clearness``: measured over clear-sky irradiance of the hours that have both."""
    both = series.dropna(subset=["ghi", "clearsky_ghi"])
    sums = both.groupBy("site_id", F.to_date("hour_start").alias("date")).agg(F.sum("ghi").alias("_ghi"), F.sum("clearsky_ghi").alias("_clear"))
    return sums.where("_clear > 0").select("site_id", "date", (F.col("_ghi") / F.col("_clear")).alias("clearness"))


def continuous_site_series(series: DataFrame, sites: DataFrame, within_km: float = 1000.0) -> DataFrame:
    """Hourly ghi of each site without gaps, with its ``source``: measured, estimated or missing.

    A missing hour gets the irradiance of a clear sky at the sun's height, times the clearness of that date: the
    mean over the site itself and those nearby, near ones counting more. It stays missing where no such site has
    a measured day. Sites that ``sites`` doesn't list are left out.
    """
    places = sites.select("site_id", "latitude", "longitude", "utc_offset_hours")
    up, _ = sun_direction(F.dayofyear("hour_start"), F.hour("hour_start") + 0.5)
    hours = series.join(places, "site_id").select(
        "site_id", "hour_start", "ghi", "clearsky_ghi", F.to_date("hour_start").alias("date"), up.alias("height")
    )
    wanted = hours.where("ghi IS NULL AND height > 0").select("site_id", "date").distinct()
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    known = daily_clearness(hours).withColumnRenamed("site_id", "near_id")
    estimates = (
        wanted.join(nearby_sites(sites, within_km), "site_id")
        .join(known, ["near_id", "date"])
        .groupBy("site_id", "date")
        .agg((F.sum(weight * F.col("clearness")) / F.sum(weight)).alias("usual"))
    )
    lit = F.col("usual") * 1098 * F.col("height") * F.exp(-0.057 / F.col("height"))
    estimate = F.when(F.col("height") <= 0, 0.0).when(F.col("height") > 0, lit)
    source = F.when(F.col("ghi").isNotNull(), "measured").when(estimate.isNotNull(), "estimated").otherwise("missing")
    return hours.join(estimates, ["site_id", "date"], "left").select(
        "site_id", "hour_start", F.coalesce("ghi", estimate).alias("ghi"), source.alias("source")
    )


def dark_spell_storage(series: DataFrame, load_share: float = 0.5) -> DataFrame:
    """The smallest storage that carries a constant load through each site's darkest spell, and that spell.

    The load is ``load_share`` of the site's mean supply. The shortage after an hour is how far the storage, full at
    first, has been drawn down: the running sum of load less supply, above the lowest it has been. Only dates with
    all 24 hours count; others are passed over. Sums run over a site's hours, a few thousand a year.
    """
    site = Window.partitionBy("site_id")
    by_date = Window.partitionBy("site_id", F.to_date("hour_start"))
    in_order = site.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    hours = (
        series.withColumn("_known", F.count("ghi").over(by_date))
        .where("_known = 24")
        .withColumn("supply", F.col("ghi") / 1000)
        .withColumn("load", load_share * F.avg("supply").over(site))
        .withColumn("drawn", F.sum(F.col("load") - F.col("supply")).over(in_order))
        .withColumn("shortage", F.col("drawn") - F.least(F.lit(0.0), F.min("drawn").over(in_order)))
    )
    short = F.col("shortage") > 1e-9
    spells = hours.withColumn("spell", F.count_if(~short).over(in_order)).withColumn(
        "start", F.min(F.when(short, F.col("hour_start"))).over(Window.partitionBy("site_id", "spell"))
    )
    worst = spells.withColumn("_top", F.max("shortage").over(site))
    first = F.min(F.when(short & (F.col("shortage") >= F.col("_top") - 1e-9), F.struct("hour_start", "start")))
    return (
        worst.groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("hours"), F.max("load").alias("load_kwh"), F.max("shortage").alias("storage_kwh"), first.alias("_spell"))
        .select("site_id", "hours", "load_kwh", "storage_kwh", F.col("_spell.start").alias("spell_start"), F.col("_spell.hour_start").alias("spell_end"))
    )


def panel_output(irradiance: Column, temperature: Column) -> Column:
    """Output in kW of a plant with 1 kW of peak power; warm panels give less."""
    return F.greatest(F.lit(0.0), irradiance / 1000 * (1 - 0.004 * (temperature + irradiance / 32 - 25)))


def plant_yield(typical: DataFrame, tilts: DataFrame, sites: DataFrame, albedo: float = 0.2) -> DataFrame:
    """Electricity in kWh per kW of peak power that a plant at the best tilt makes in each month of a typical year.

    ``typical`` has the hours of the typical year and ``tilts`` each site's tilts with ``is_best``. The mean output of
    every hour of day stands for the whole month; without a usable row for one of them there is no yield.
    """
    measures = ["ghi", "dni", "dhi", "temperature"]
    places = sites.select("site_id", "latitude", "longitude", "utc_offset_hours")
    date = F.make_date("source_year", "month", "day")
    up, level = sun_direction(F.dayofyear(date), F.col("hour") + 0.5)
    tilt = F.radians("tilt_deg")
    direct = F.col("dni") * F.greatest(F.lit(0.0), up * F.cos(tilt) + level * F.sin(tilt))
    received = direct + F.col("dhi") * (1 + F.cos(tilt)) / 2 + F.col("ghi") * albedo * (1 - F.cos(tilt)) / 2
    by_hour = (
        typical.dropna(subset=measures)
        .join(tilts.where("is_best").select("site_id", "tilt_deg"), "site_id")
        .join(places, "site_id")
        .withColumn("received", received)
        .groupBy("site_id", "tilt_deg", "month", "hour", F.dayofmonth(F.last_day(date)).alias("days"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(panel_output(F.col("received"), F.col("temperature"))).alias("output"))
    )
    return by_hour.groupBy("site_id", "month", "tilt_deg").agg(
        F.sum("n").alias("hours"), F.when(F.count(F.lit(1)) == 24, F.sum("output") * F.max("days")).alias("yield_kwh")
    )
