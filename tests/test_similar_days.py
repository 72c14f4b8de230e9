"""Nearest days against all distances, on made-up and on stored series."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from solarframe.operators import similar_days as similarity
from solarframe.plans import jobs

START = dt.datetime(2020, 1, 1)


def check(series, found, k=5):
    days = {}
    for r in series:
        days.setdefault((r[0], r[1].date()), {})[r[1].hour] = r[2]
    days = {key: [h[i] for i in range(24)] for key, h in days.items() if len(h) == 24 and None not in h.values()}
    keys, curves = sorted(days), np.array([days[key] for key in sorted(days)])
    matches = {}
    for r in sorted(found, key=lambda r: r.rank):
        matches.setdefault((r.site_id, r.day), []).append(r)
    assert matches.keys() == (days.keys() if len(days) > 1 else set())
    for key, curve in zip(keys, curves):
        apart = np.sqrt(((curves - curve) ** 2).mean(axis=1))
        apart[keys.index(key)] = math.inf
        nearest = np.sort(apart)[: min(k, len(keys) - 1)]
        assert [r.distance for r in matches.get(key, [])] == pytest.approx(nearest, abs=1e-6)
        others = [(r.similar_site_id, r.similar_day) for r in matches.get(key, [])]
        assert key not in others and len(set(others)) == len(others)
        assert [r.distance for r in matches.get(key, [])] == pytest.approx([apart[keys.index(o)] for o in others])


@pytest.mark.parametrize("together, cell", [(similarity.TOGETHER, similarity.CELL), (7, 40.0)])
def test_all_days_get_their_nearest(spark, monkeypatch, together, cell):
    monkeypatch.setattr(similarity, "TOGETHER", together)
    monkeypatch.setattr(similarity, "CELL", cell)
    rng = random.Random(9)
    rows = []
    for site in range(4):
        for day in range(70):
            level, noon = (0.0, 12) if day % 9 == 0 else (rng.choice([100, 900, 950, 5000]), rng.uniform(9, 15))
            for hour in range(24):
                ghi = max(0.0, level * math.cos((hour - noon) / 5))
                rows.append((site, START + dt.timedelta(days=day, hours=hour), None if (site, day, hour) == (1, 5, 3) else ghi))
    series = spark.createDataFrame(rows, "site_id long, hour_start timestamp_ntz, ghi double")
    check(rows, similarity.similar_days(series).collect())


def test_few_days(spark):
    rows = [(1, START + dt.timedelta(hours=h), float(h)) for h in range(72)]
    for n in (0, 24, 72):
        series = spark.createDataFrame(rows[:n], "site_id long, hour_start timestamp_ntz, ghi double")
        check(rows[:n], similarity.similar_days(series).collect())


def test_stored_series(spark, tiny):
    series = jobs.gold_hourly_site_series(spark, tiny).select("site_id", "hour_start", "ghi").collect()
    check(series, jobs.similar_days(spark, tiny).collect())
