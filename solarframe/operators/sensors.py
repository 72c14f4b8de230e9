"""Readings joined with the site and sensor catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarframe.functions.timestamps import epoch_seconds_of_local, utc_instant


def readings_utc(prepared: DataFrame, sites: DataFrame) -> DataFrame:
    """Prepared rows of known sites placed on the UTC time line: local standard time minus the site's
    offset. Rows of sites missing from ``sites`` are dropped."""
    return prepared.join(sites.select("site_id", "utc_offset_hours"), "site_id").select(
        "site_id", "sensor_id", "source_file", "landed_at", "timestamp",
        utc_instant("timestamp", "utc_offset_hours").alias("utc_time"),
        "ghi", "temperature",
    )


def model_key(model: str = "model"):
    """Model name compared case-blind and without surrounding white space."""
    return F.lower(F.regexp_replace(F.col(model), r"^\s+|\s+$", ""))


def sensor_model_summary(prepared: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per instrument model: sensors, their prepared readings and their distinct sites.

    Readings are counted per sensor first, so the join with the catalogue sees one row per sensor.
    """
    per_sensor = prepared.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_n"))
    catalogue = sensors.select("sensor_id", "site_id", model_key().alias("model_key"))
    return (
        catalogue.join(per_sensor, "sensor_id", "left")
        .groupBy("model_key")
        .agg(
            F.count(F.lit(1)).alias("sensors"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("readings"),
            F.countDistinct("site_id").alias("sites"),
        )
    )


def site_cadence_mismatch(prepared: DataFrame, logger_lines: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor and source, the distinct reading times and how many lie off the grid of its cadence.

    A time is on the grid when its minute of the hour is a whole multiple of ``interval_minutes``. Source
    ``files`` is the prepared readings in local time, ``logger`` the lines sent by data loggers in UTC. Times
    are counted per minute of the hour first, so the join with the catalogue sees 60 rows a sensor at most.
    """
    files = prepared.select("sensor_id", F.lit("files").alias("source"), (epoch_seconds_of_local("timestamp") * 1_000_000).alias("_t"))
    logger = logger_lines.select("sensor_id", F.lit("logger").alias("source"), F.unix_micros("logged_at").alias("_t"))
    minute = F.pmod(F.floor(F.col("_t") / 60_000_000), F.lit(60))
    per_minute = files.union(logger).distinct().groupBy("sensor_id", "source", minute.alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))
    catalogue = sensors.where("interval_minutes > 0").select("sensor_id", "site_id", "interval_minutes")
    off_grid = F.when(F.try_mod("_minute", "interval_minutes") != 0, F.col("_n")).otherwise(0)
    return (
        per_minute.join(catalogue, "sensor_id")
        .groupBy("sensor_id", "source", "site_id", "interval_minutes")
        .agg(F.sum("_n").alias("times"), F.sum(off_grid).alias("off_grid"))
        .withColumn("off_grid_share", F.col("off_grid") / F.col("times"))
    )
