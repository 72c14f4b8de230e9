"""Reports on the landing area: files, deliveries and their lateness.

A delivery is one arrival of a file: a (source_file, landed_at) pair. A file can land several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarframe.functions.timestamps import utc_date

# Data month of a landed file, from its name: …/readings_YYYY-MM.csv
FILE_MONTH_PATTERN = r"readings_(\d{4})-(\d{2})\.csv$"


def data_month_end(source_file: str = "source_file") -> Column:
    """The first day after a landed file's data month, from its name; null for a name of another form."""
    year, month = (F.regexp_extract(source_file, FILE_MONTH_PATTERN, i).try_cast("int") for i in (1, 2))
    first = F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.add_months(first, 1)


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery with its line count and smallest site and sensor ids."""
    return raw.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("site_id").alias("site_id"),
        F.min("sensor_id").alias("sensor_id"),
    )


def file_arrival_report(raw: DataFrame) -> DataFrame:
    """One line per landed file: deliveries, first and last arrival, lines over all deliveries, and days
    late against 00:00 UTC on the first day of the month after the file's data month (negative when
    early, null when the file's name has no month)."""
    per_file = deliveries(raw).groupBy("source_file").agg(
        F.min("site_id").alias("site_id"),
        F.min("sensor_id").alias("sensor_id"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.sum("rows").alias("rows"),
    )
    due_micros = F.unix_date(data_month_end()).cast("long") * F.lit(86_400_000_000)
    days_late = (F.unix_micros("first_landed_at") - due_micros) / F.lit(86_400_000_000.0)
    return per_file.withColumn("days_late", days_late).select(
        "source_file", "site_id", "sensor_id", "deliveries", "first_landed_at", "last_landed_at", "rows",
        "days_late",
    )


def landing_volume_daily(raw: DataFrame) -> DataFrame:
    """Per UTC arrival day: raw lines, deliveries, distinct files and distinct sensors.

    Lines are first reduced to one row per delivery and sensor, then the distinct counts run over that
    much smaller table.
    """
    per_delivery = raw.groupBy(
        utc_date("landed_at").alias("arrival_day"), "source_file", "landed_at", "sensor_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_delivery.groupBy("arrival_day").agg(
        F.sum("_n").alias("rows"),
        F.countDistinct("source_file", "landed_at").alias("deliveries"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct("sensor_id").alias("sensors"),
    )
