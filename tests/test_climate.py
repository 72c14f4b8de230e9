"""Weather patterns against numpy, and known trends and seasons found again."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from solarframe.operators.climate import shared_weather_patterns, site_trend_season_rest
from solarframe.plans import jobs


def check_patterns(hours, found):
    sums = defaultdict(lambda: [0.0, 0.0])
    for site, at, ghi, clear in hours:
        if ghi is not None and clear is not None:
            sums[site, at.date()][0] += ghi
            sums[site, at.date()][1] += clear
    level = {key: ghi / clear for key, (ghi, clear) in sums.items() if clear > 0}
    dates, sites = sorted({d for _, d in level}), []
    columns = []
    for site in sorted({s for s, _ in level}):
        own = np.array([level[site, d] for d in dates if (site, d) in level])
        if own.std() >= 1e-9:
            sites.append(site)
            columns.append([(level[site, d] - own.mean()) / own.std() if (site, d) in level else 0.0 for d in dates])
    table = np.array(columns).T
    vectors = defaultdict(dict)
    for r in found:
        vectors[r.pattern][r.site_id] = (r.loading, r.explained_share)
    assert len(vectors) == min(3, len(sites))
    strengths = np.linalg.svd(table, compute_uv=False) ** 2 / (table**2).sum()
    found = np.array([[vectors[p][s][0] for s in sites] for p in sorted(vectors)])
    assert found @ found.T == pytest.approx(np.eye(len(found)), abs=1e-8)
    for i, vector in enumerate(found):
        share = vectors[i + 1][sites[0]][1]
        assert share == pytest.approx(strengths[i]) == pytest.approx(((table @ vector) ** 2).sum() / (table**2).sum())
        assert vector[np.abs(vector).argmax()] > 0


def test_patterns_of_stored_series(spark, sf001):
    series = jobs.gold_hourly_site_series(spark, sf001).select("site_id", "hour_start", "ghi", "clearsky_ghi").collect()
    check_patterns(series, jobs.shared_weather_patterns(spark, sf001).collect())


def test_patterns_of_few_sites(spark):
    noon = dt.datetime(2020, 1, 1, 12)
    rows = [(s, noon + dt.timedelta(days=d), 500.0 + 40 * ((d * (s + 1)) % 5) * (s < 2), 1000.0) for s in range(3) for d in range(20) if (s, d) != (1, 4)]
    series = spark.createDataFrame(rows, "site_id long, hour_start timestamp_ntz, ghi double, clearsky_ghi double")
    check_patterns(rows, shared_weather_patterns(series).collect())
    assert shared_weather_patterns(series.where("site_id = 2")).collect() == []


def test_trend_and_season_come_back(spark):
    rng, start, rows, truth = np.random.default_rng(5), dt.datetime(2015, 1, 1), [], {}
    for day in range(365 * 4):
        if day % 50 == 7:
            continue
        trend, season = 200 + 0.02 * day, 80 * np.cos(2 * np.pi * day / 365.2425)
        truth[start.date() + dt.timedelta(days=day)] = trend, season
        value = float(trend + season + rng.normal(0, 10))
        rows += [(1, start + dt.timedelta(days=day, hours=h), value) for h in range(24)]
    rows += [(2, start + dt.timedelta(hours=h), 50.0) for h in range(30)]  # one whole day
    series = spark.createDataFrame(rows, "site_id long, hour_start timestamp_ntz, ghi double")
    found = site_trend_season_rest(series).collect()
    assert all(r.trend + r.season + r.rest == pytest.approx(r.ghi) for r in found)
    assert [(r.trend, r.season, r.rest) for r in found if r.site_id == 2] == [pytest.approx((50.0, 0.0, 0.0))]
    own = [r for r in found if r.site_id == 1]
    assert {r.day for r in own} == truth.keys()
    errors = np.array([(r.trend - truth[r.day][0], r.season - truth[r.day][1]) for r in own])
    assert np.sqrt((errors**2).mean(axis=0)).max() < 6
