"""Jobs whose results are checked against brute force: sigma clipping, least squares, sketches,
k-means, the rolling mean and deduplication."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from solarframe.operators import models, robust, sketches
from solarframe.plans import jobs


@pytest.fixture(scope="module")
def prepared(spark, tiny):
    return jobs.prepared_readings(spark, tiny).cache()


def _clip(values, sigmas=3.0):
    kept = np.asarray(values, dtype=float)
    passes = 0
    while True:
        passes += 1
        mean, sd = kept.mean(), kept.std()
        keep = np.abs(kept - mean) <= sigmas * sd
        if keep.all():
            return kept.mean(), len(kept), passes
        kept = kept[keep]


def test_sigma_clipping_matches_brute_force(spark):
    # Made-up groups: one with outliers that need several passes, one constant, one single value.
    rows = [("a", float(v)) for v in [10, 11, 9, 10, 12, 10, 11, 9, 10, 500, 10, 11, 9, 10, 60, 10] * 3]
    rows += [("b", 5.0)] * 7 + [("c", 42.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r for r in robust.sigma_clipped_means(df, ["g"], "v").collect()}
    for g in "abc":
        values = [v for k, v in rows if k == g]
        mean, kept, passes = _clip(values)
        assert out[g].clipped_mean == pytest.approx(mean)
        assert out[g].kept == kept and out[g].dropped == len(values) - kept
        assert out[g].passes == passes


def test_sigma_clipped_monthly_ghi_on_tables(prepared):
    day = prepared.where((F.col("ghi") > 0) & ~F.isnan("ghi")).select("site_id", "month", "ghi").toPandas()
    out = robust.sigma_clipped_monthly_ghi(prepared).toPandas().set_index(["site_id", "month"])
    assert len(out) == day.groupby(["site_id", "month"]).ngroups
    for (site, month), grp in day.groupby(["site_id", "month"]):
        mean, kept, passes = _clip(grp.ghi.values)
        row = out.loc[(site, month)]
        assert row.clipped_mean == pytest.approx(mean)
        assert (row.kept, row.passes, row.kept + row.dropped) == (kept, passes, len(grp))


def test_least_squares_matches_numpy(spark, prepared):
    out = models.humidity_linear_model(spark, prepared).toPandas().set_index("term")
    cols = ["relative_humidity", *models.HUMIDITY_FEATURES]
    pdf = prepared.select(*cols).toPandas().replace([np.inf, -np.inf], np.nan).dropna()
    x = np.column_stack([np.ones(len(pdf)), pdf[models.HUMIDITY_FEATURES].values])
    coef, *_ = np.linalg.lstsq(x, pdf.relative_humidity.values, rcond=None)
    assert list(out.index) == ["intercept", *models.HUMIDITY_FEATURES]
    np.testing.assert_allclose(out.coefficient.values, coef, rtol=1e-6, atol=1e-8)
    resid = pdf.relative_humidity.values - x @ coef
    r2 = 1 - (resid ** 2).sum() / ((pdf.relative_humidity - pdf.relative_humidity.mean()) ** 2).sum()
    assert out.r_squared.iloc[0] == pytest.approx(r2, rel=1e-9)
    assert (out.rows_used == len(pdf)).all()


def test_least_squares_least_norm_when_singular(spark):
    # Made-up rows where x2 is exactly twice x1, so the fit is not unique.
    rows = [(float(i), 2.0 * i, 3.0 + 4.0 * i) for i in range(10)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, y double")
    out = models.least_squares(spark, df, "y", ["x1", "x2"]).toPandas()
    x = np.column_stack([np.ones(10), [r[0] for r in rows], [r[1] for r in rows]])
    expected = np.linalg.pinv(x) @ np.array([r[2] for r in rows])
    np.testing.assert_allclose(out.coefficient.values, expected, rtol=1e-8, atol=1e-8)
    assert out.r_squared.iloc[0] == pytest.approx(1.0)


def test_quantiles_within_rank_error(prepared):
    out = sketches.approx_ghi_quantiles(prepared).toPandas().set_index("month")
    day = prepared.where((F.col("ghi") > 0) & ~F.isnan("ghi")).select("month", "ghi").toPandas()
    for month, grp in day.groupby("month"):
        values = np.sort(grp.ghi.values)
        n = len(values)
        assert out.loc[month, "readings"] == n
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            v = out.loc[month, col]
            target = math.ceil(q * n)
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_percentiles_of_any_period_from_daily_sketches(spark, prepared):
    days = ["2018-01-01 2018-12-31", "2018-03-05 2018-05-20", "2018-05-20 2018-05-20", "1990-01-01 1990-02-01"]
    periods = spark.createDataFrame([d.split() for d in days], "a string, b string").select(
        F.to_date("a").alias("first_day"), F.to_date("b").alias("last_day")
    )
    out = sketches.ghi_percentiles_over(sketches.daily_ghi_sketches(prepared), periods).collect()
    day = prepared.where((F.col("ghi") > 0) & ~F.isnan("ghi")).select("site_id", F.to_date("timestamp").alias("date"), "ghi").toPandas()
    expected = {}
    for first, last in {(r.first_day, r.last_day) for r in periods.collect()}:
        for site, rows in day[(day.date >= first) & (day.date <= last)].groupby("site_id"):
            expected[site, first, last] = np.sort(rows.ghi.values)
    assert {(r.site_id, r.first_day, r.last_day) for r in out} == expected.keys()
    assert expected
    for r in out:
        values = expected[r.site_id, r.first_day, r.last_day]
        assert r.readings == len(values)
        for q, found in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert found in values
            low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
            assert low - 0.02 * len(values) - 1 <= q * len(values) <= high + 0.02 * len(values) + 1


def test_distinct_times_within_five_percent(prepared):
    out = {r.site_id: r.distinct_times for r in sketches.approx_distinct_timestamps_per_site(prepared).collect()}
    exact = {r.site_id: r.n for r in prepared.groupBy("site_id").agg(F.countDistinct("timestamp").alias("n")).collect()}
    assert out.keys() == exact.keys()
    for site, n in exact.items():
        assert abs(out[site] - n) <= 0.05 * n


def test_kmeans_regimes_cover_every_usable_reading(prepared):
    out = models.kmeans_weather_regimes(prepared, k=4).collect()
    usable = models.complete_rows(prepared.where((F.col("ghi") > 0) & ~F.isnan("ghi")), models.REGIME_FEATURES)
    assert sum(r.readings for r in out) == usable.count()
    assert [r.regime for r in out] == [0, 1, 2, 3]
    assert [r.centre_ghi for r in out] == sorted(r.centre_ghi for r in out)


def test_odd_tables_run_every_job(spark, odd):
    for name in ["dedup_readings", "reading_gaps", "gap_fill_interpolation", "sigma_clipped_monthly_ghi",
                 "humidity_linear_model", "ghi_linear_model", "approx_ghi_quantiles"]:
        assert getattr(jobs, name)(spark, odd).count() >= 0, name


def test_data_root_has_scales():
    assert os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_kmeans_regimes_are_a_fixed_point(prepared):
    out = models.kmeans_weather_regimes(prepared, k=4).toPandas()
    usable = models.complete_rows(prepared.where((F.col("ghi") > 0) & ~F.isnan("ghi")), models.REGIME_FEATURES)
    x = usable.select(*models.REGIME_FEATURES).toPandas().values
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - mean) / std
    centres = (out[[f"centre_{c}" for c in models.REGIME_FEATURES]].values - mean) / std
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    sizes = np.bincount(nearest, minlength=len(out))
    # Each reported centre is the mean of its readings, so reassigning every reading to the nearest
    # centre must reproduce the regimes up to points on a boundary.
    assert np.abs(sizes - out.readings.values).sum() <= 0.01 * len(x)


def test_clustering_deals_out_large_partitions(spark):
    rows = spark.range(0, 10_000, 1, 2)
    sizes = models.spread(rows, 10_000, 1000).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 8 and max(r["count"] for r in sizes) < 1500
    assert models.spread(rows, 10_000, 5000) is rows
