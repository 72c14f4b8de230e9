"""The day-ahead forecast beats persistence and never looks at values it could not know."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solarframe.operators import site_series
from solarframe.plans import jobs


@pytest.fixture(scope="module")
def series(spark, sf001):
    return jobs.gold_hourly_site_series(spark, sf001)


def test_forecast_beats_persistence(series):
    forecast = site_series.day_ahead_ghi_forecast(series)
    errors = site_series.forecast_errors(forecast).first()
    assert errors.hours > 1000
    assert errors.forecast_rmse <= 0.95 * errors.persistence_rmse
    assert forecast.where("forecast_ghi IS NULL OR isnan(forecast_ghi) OR forecast_ghi < 0").isEmpty()


def test_forecast_ignores_later_values(series):
    """Changing every value from 24 hours before an hour on, but the clear-sky model, leaves its forecast."""
    start = series.agg(F.max("hour_start")).first()[0] - dt.timedelta(days=100)
    changed = series.withColumn("ghi", F.when(F.col("hour_start") > F.lit(start), F.col("ghi") * 3 + 7).otherwise(F.col("ghi")))
    known = F.col("hour_start") <= F.lit(start + dt.timedelta(hours=24))
    columns = ["site_id", "hour_start", "forecast_ghi"]
    before, after = (
        sorted((s, h, round(f, 6)) for s, h, f in site_series.day_ahead_ghi_forecast(x).where(known).select(*columns).collect())
        for x in (series, changed)
    )
    assert before == after and before


def test_without_earlier_years(series):
    one_year = series.where(F.year("hour_start") == 2018)
    forecast = site_series.day_ahead_ghi_forecast(one_year)
    assert forecast.where("forecast_ghi IS NULL OR forecast_ghi < 0").isEmpty()
    assert site_series.day_ahead_ghi_forecast(series.limit(0)).isEmpty()
