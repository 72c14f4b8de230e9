"""What data loggers send directly, compared with the readings in the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarframe.functions.timestamps import utc_date


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str) -> DataFrame:
    """Each row of ``left`` as the struct ``row``, with ``found``: of the rows of ``right`` with the same ``key``,
    the struct of the one with the greatest time not after its own; null if there is none.

    ``right`` has one row for each key and time. Rows are compared within a UTC day. What a day needs from before
    is the last row of an earlier day, taken from a table of one row for each key and day, so no task sorts the
    whole history of a key.
    """
    found = F.struct(F.col(right_time).alias("time"), F.struct(*right.columns).alias("row"))
    events = right.select(F.col(key).alias("key"), utc_date(right_time).alias("day"), found.alias("last"))
    rows = left.select(
        F.col(key).alias("key"), utc_date(left_time).alias("day"), F.col(left_time).alias("time"), F.struct(*left.columns).alias("row")
    )
    days = events.unionByName(rows.select("key", "day").distinct(), allowMissingColumns=True).groupBy("key", "day").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("last", F.max("last").over(earlier)).where("last IS NOT NULL")
    so_far = Window.partitionBy("key", "day").orderBy("time", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.unionByName(carried)
        .withColumn("time", F.col("last.time"))
        .unionByName(rows, allowMissingColumns=True)
        .withColumn("last", F.last("last", ignorenulls=True).over(so_far))
        .where("row IS NOT NULL")
        .select("row", F.col("last.row").alias("found"))
    )


def logger_file_comparison(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Pair each logger line with its sensor's last file reading at or before it, however old.

    ``readings`` are prepared readings with ``utc_time``. Of several readings at one time, the latest delivery
    counts, there the smallest ghi. ``ghi_difference`` is null where a value is null, NaN or negative, as the code
    for a missing value is. Lines sent twice count once, and lines without a reading before them stay.

    Few rows share a sensor and time or a line, so rows are dealt out before they are grouped: grouping them where they
    are read would keep a whole part of a file in a task's memory.
    """
    best = F.min(F.struct(-F.unix_micros("landed_at"), F.col("ghi").alias("ghi")))["ghi"]
    readings = readings.select("sensor_id", "utc_time", "landed_at", "ghi").repartition("sensor_id", "utc_time")
    by_time = readings.groupBy("sensor_id", "utc_time").agg(best.alias("ghi"))
    sent = lines.select("line_id", "sensor_id", "logged_at", "ghi").repartition("line_id").dropDuplicates(["line_id"])
    paired = as_of_join(sent, by_time, "sensor_id", "logged_at", "utc_time")
    line, file = F.col("row.ghi"), F.col("found.ghi")
    usable = lambda x: (x >= 0) & ~F.isnan(x)
    return paired.select(
        "row.line_id", "row.sensor_id", "row.logged_at",
        line.alias("logger_ghi"),
        F.col("found.utc_time").alias("file_time"),
        F.floor((F.unix_micros("row.logged_at") - F.unix_micros("found.utc_time")) / 1_000_000).alias("age_seconds"),
        file.alias("file_ghi"),
        F.when(usable(line) & usable(file), line - file).alias("ghi_difference"),
    )
