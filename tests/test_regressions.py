"""Small inputs with results worked out by hand."""

from datetime import datetime, timedelta

from solarframe.functions.stats import pearson
from solarframe.operators.landing import file_arrival_report


def test_a_single_pair_with_nan_has_no_correlation(spark):
    frame = spark.createDataFrame([(float("nan"), 1.0)], "x double, y double")
    assert frame.agg(pearson("x", "y")).first()[0] is None


def test_a_file_without_a_month_in_its_name_is_reported(spark):
    row = ("landing/notes.csv", 1, 2, datetime(2018, 8, 1))
    frame = spark.createDataFrame([row], "source_file string, site_id long, sensor_id long, landed_at timestamp")
    assert file_arrival_report(frame).first().days_late is None
