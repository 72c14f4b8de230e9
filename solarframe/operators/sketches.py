"""Approximate aggregates with stated error bounds, mergeable across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarframe.operators.profiles import daytime


def approx_ghi_quantiles(prepared: DataFrame, probabilities=(0.1, 0.5, 0.9), rank_error: float = 0.01) -> DataFrame:
    """Per calendar month: daylight readings and approximate ghi percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with accuracy ``A`` its rank error
    is at most ``1/A`` of the count, so ``A`` is set ten times tighter than ``rank_error``. Every value
    returned is one of the month's ghi values.
    """
    accuracy = int(round(10 / rank_error))
    q = F.percentile_approx("ghi", list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return (
        daytime(prepared, nan_is_day=False)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("month", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def approx_distinct_timestamps_per_site(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per site: an estimate of its distinct reading times (HyperLogLog++).

    ``rsd`` is the relative standard deviation; at 0.01 a five per cent error is five deviations away.
    """
    return prepared.groupBy("site_id").agg(F.approx_count_distinct("timestamp", rsd).alias("distinct_times"))


def daily_ghi_sketches(prepared: DataFrame, k: int = 400) -> DataFrame:
    """Per site and day: daylight readings and a quantile sketch of their ghi, to be stored.

    Sketches of any days merge into one, so percentiles of a date range need no reading again. A larger ``k``
    makes ranks more exact and sketches larger; at 400 a rank is off by about 0.7 per cent of the readings.
    """
    return (
        daytime(prepared, nan_is_day=False)
        .groupBy("site_id", F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("ghi", k).alias("ghi_sketch"))
    )


def ghi_percentiles_over(daily: DataFrame, periods: DataFrame, probabilities=(0.1, 0.5, 0.9)) -> DataFrame:
    """Per site and period (``first_day`` to ``last_day``, both included): daylight readings and approximate
    ghi percentiles, from the sketches of :func:`daily_ghi_sketches`.

    Periods may overlap. A site without daylight readings in a period has no row for it.
    """
    days = periods.select("first_day", "last_day").distinct().withColumn("date", F.explode(F.sequence("first_day", "last_day")))
    merged = (
        daily.join(days, "date")
        .groupBy("site_id", "first_day", "last_day")
        .agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("ghi_sketch").alias("_sketch"))
    )
    values = F.kll_sketch_get_quantile_double("_sketch", F.array(*map(F.lit, probabilities)))
    return merged.withColumn("_q", values).select(
        "site_id", "first_day", "last_day", "readings",
        *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probabilities)],
    )
