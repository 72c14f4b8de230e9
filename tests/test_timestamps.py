"""The local timestamp rule against Python's calendar, over random and impossible date parts."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from solarframe.functions.timestamps import epoch_seconds_of_local, local_timestamp, utc_date, utc_instant

PARTS = st.tuples(
    st.one_of(st.integers(1, 9999), st.integers(-50, -1), st.none()),
    st.one_of(st.integers(0, 13), st.none()),
    st.one_of(st.integers(0, 32), st.none()),
    st.one_of(st.integers(-1, 25), st.none()),
    st.one_of(st.integers(-1, 61), st.none()),
)


def _expected(y, m, d, h, mi):
    if None in (y, m, d, h, mi) or y < 0:
        return None
    try:
        return dt.datetime(y, m, d, h, mi)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(PARTS, min_size=50, max_size=200))
def test_local_timestamp_matches_calendar(spark, rows):
    df = spark.createDataFrame(rows, "year int, month int, day int, hour int, minute int")
    got = [r.ts for r in df.select(local_timestamp().alias("ts")).collect()]
    assert got == [_expected(*r) for r in rows]


def test_utc_conversions_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = [(2018, 3, 25, 2, 30, -6), (2019, 12, 31, 23, 0, 9), (2017, 1, 1, 0, 0, 0)]
    df = spark.createDataFrame(rows, "year int, month int, day int, hour int, minute int, off int")
    results = []
    try:
        for tz in ["UTC", "Europe/Warsaw", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            out = df.select(
                epoch_seconds_of_local(local_timestamp()).alias("s"),
                utc_instant(local_timestamp(), "off").alias("u"),
            ).select("s", utc_date("u").alias("d"))
            results.append([tuple(r) for r in out.collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    first = results[0][0]
    assert first[0] == int(dt.datetime(2018, 3, 25, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    assert first[1] == dt.date(2018, 3, 25)


def test_landing_days_and_utc_times_ignore_session_time_zone(spark, tiny):
    from pyspark.sql import functions as F

    from solarframe.plans import jobs

    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            days = sorted(tuple(r) for r in jobs.landing_volume_daily(spark, tiny).collect())
            utc = jobs.readings_utc(spark, tiny).select(
                "sensor_id", F.col("timestamp").cast("string"), F.unix_micros("utc_time")
            )
            results.append((days, sorted(tuple(r) for r in utc.collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
