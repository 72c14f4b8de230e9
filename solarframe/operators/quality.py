"""Instrument and delivery quality: recalibrated redeliveries and sensors drifting from their site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarframe.operators.landing import data_month_end
from solarframe.operators.profiles import daytime
from solarframe.operators.series import dedup_latest


def _same(a, b):
    """Equal, with null equal to null and NaN equal to NaN."""
    both_nan = F.isnan(a) & F.isnan(b)
    return F.coalesce(both_nan, F.lit(False)) | a.eqNullSafe(b)


def redelivery_changes(prepared: DataFrame) -> DataFrame:
    """For every delivery after a file's first, how it differs from the delivery before it.

    Each redelivery of a file is compared with the previous delivery of the same file, reading by reading
    (sensor and time; repeated lines count once). Output per redelivery: ``readings`` in it,
    ``matched`` readings also present before, ``changed`` matched readings whose ghi, dni or dhi differ,
    and ``mean_ghi_ratio``, the mean of new over old ghi where the old value is positive, which shows
    recalibration. The delivery list is a small per-file table; only rows of redelivered files go
    further.
    """
    deliveries = prepared.select("source_file", "landed_at").distinct()
    w = Window.partitionBy("source_file").orderBy("landed_at")
    redeliveries = deliveries.withColumn("previous_landed_at", F.lag("landed_at").over(w)).where(
        F.col("previous_landed_at").isNotNull()
    )
    keys = ["source_file", "landed_at", "sensor_id", "timestamp"]
    redelivered = prepared.join(redeliveries.select("source_file").distinct(), "source_file", "left_semi")
    readings = dedup_latest(
        redelivered.select(*keys, "ghi", "dni", "dhi"), keys=tuple(keys), order="ghi"
    )
    current = readings.join(redeliveries, ["source_file", "landed_at"])
    previous = readings.select(
        "source_file",
        F.col("landed_at").alias("previous_landed_at"),
        "sensor_id",
        "timestamp",
        F.col("ghi").alias("old_ghi"),
        F.col("dni").alias("old_dni"),
        F.col("dhi").alias("old_dhi"),
    )
    paired = current.join(previous, ["source_file", "previous_landed_at", "sensor_id", "timestamp"], "left")
    matched = F.col("old_ghi").isNotNull() | F.col("old_dni").isNotNull() | F.col("old_dhi").isNotNull()
    differs = ~(_same(F.col("ghi"), F.col("old_ghi")) & _same(F.col("dni"), F.col("old_dni"))
                & _same(F.col("dhi"), F.col("old_dhi")))
    ratio = F.when(F.col("old_ghi") > 0, F.col("ghi") / F.col("old_ghi"))
    return paired.groupBy("source_file", "landed_at", "previous_landed_at").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(matched, 1)).alias("matched"),
        F.count(F.when(matched & differs, 1)).alias("changed"),
        F.avg(F.when(~F.isnan(ratio), ratio)).alias("mean_ghi_ratio"),
    )


def sensor_drift_against_site(prepared: DataFrame) -> DataFrame:
    """Each sensor's daylight ghi against the other sensors of its site at the same times, per month.

    Readings are first reduced to one per sensor and time (latest delivery), and daylight is judged on
    that one. A window over each site and time gives the sum and count of its sensors; each reading then
    gets the mean of the *other* sensors as (sum - own) / (count - 1), so no pair of sensors is formed. Output per sensor, site,
    year and month with shared times: ``shared_times``, ``sensor_avg_ghi``, ``others_avg_ghi`` and
    ``ratio`` of the two; a ratio far from 1 flags a drifting or miscalibrated instrument.
    """
    latest = dedup_latest(prepared.select("sensor_id", "timestamp", "landed_at", "site_id", "ghi"))
    together = Window.partitionBy("site_id", "timestamp")
    shared = (
        daytime(latest, nan_is_day=False)
        .withColumns({"_n": F.count(F.lit(1)).over(together), "_s": F.sum("ghi").over(together)})
        .where(F.col("_n") >= 2)
    )
    others = (F.col("_s") - F.col("ghi")) / (F.col("_n") - 1)
    monthly = shared.groupBy(
        "sensor_id", "site_id", F.year("timestamp").alias("year"), F.month("timestamp").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("shared_times"),
        F.avg("ghi").alias("sensor_avg_ghi"),
        F.avg(others).alias("others_avg_ghi"),
    )
    return monthly.withColumn("ratio", F.try_divide(F.col("sensor_avg_ghi"), F.col("others_avg_ghi")))


def late_file_impact(prepared: DataFrame, grace_days: int = 6) -> DataFrame:
    """How much late and redelivered files move each data month's daytime ghi.

    A delivery is on time when it lands within ``grace_days`` after 00:00 UTC of the first day of the
    month following its file's data month (from the file name). Per data year and month: the mean
    daylight ghi as it stood at the deadline (on-time deliveries only, each file's latest on-time
    delivery) against the final mean (each file's latest delivery), the readings behind each, and the
    shift between them. Files whose name has no month are never on time. Readings are scanned once and
    reduced to counts and sums per delivery and month; the rest runs on that small table.
    """
    due_micros = (F.unix_date(data_month_end()).cast("long") + grace_days) * F.lit(86_400_000_000)
    usable = (F.col("ghi") > 0) & ~F.isnan("ghi")
    file = Window.partitionBy("source_file")
    on_time = F.when(F.unix_micros("landed_at") <= due_micros, F.col("landed_at"))
    sums = (
        prepared.groupBy("source_file", "landed_at", "year", "month")
        .agg(F.count(F.when(usable, 1)).alias("_n"), F.sum(F.when(usable, F.col("ghi"))).alias("_s"))
        .withColumn("_final", F.col("landed_at") == F.max("landed_at").over(file))
        .withColumn("_first", F.coalesce(F.col("landed_at") == F.max(on_time).over(file), F.lit(False)))
    )
    part = lambda chosen, column: F.sum(F.when(F.col(chosen), F.col(column)))
    return (
        sums.groupBy("year", "month")
        .agg(
            F.coalesce(part("_first", "_n"), F.lit(0)).alias("on_time_readings"),
            part("_final", "_n").alias("final_readings"),
            F.try_divide(part("_first", "_s"), part("_first", "_n")).alias("avg_ghi_on_time"),
            F.try_divide(part("_final", "_s"), part("_final", "_n")).alias("avg_ghi_final"),
        )
        .where("final_readings is not null")
        .withColumn("ghi_shift", F.col("avg_ghi_final") - F.col("avg_ghi_on_time"))
    )
