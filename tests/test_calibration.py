"""Calibration periods against a plain search over all splits."""

import datetime as dt
import random

import numpy as np
import pytest

from solarframe.operators.calibration import period_bounds, sensor_calibration_periods
from solarframe.operators.site_series import latest_file_rows
from solarframe.plans import jobs


def plain_periods(levels):
    n, best = len(levels), None
    for k in range(5, n - 4):
        parts = levels[:k], levels[k:]
        s = sum(((p - p.mean()) ** 2).sum() for p in parts)
        if best is None or s < best[0] - 1e-9:
            best = s, k
    if best:
        s, k = best
        apart = abs(levels[:k].mean() - levels[k:].mean())
        if apart > 1e-6 and apart >= 5 * (s / (n - 2) * (1 / k + 1 / (n - k))) ** 0.5:
            return plain_periods(levels[:k]) + [(a + k, b + k) for a, b in plain_periods(levels[k:])]
    return [(0, n)]


def test_splits_of_made_up_series():
    rng = np.random.default_rng(4)
    for _ in range(60):
        steps = [np.full(rng.integers(1, 40), rng.choice([0.9, 1.0, 1.02, 1.1])) for _ in range(rng.integers(1, 5))]
        levels = np.round(np.concatenate(steps) + rng.normal(0, rng.choice([0.0, 0.005, 0.02]), sum(map(len, steps))), 6)
        assert period_bounds(levels) == plain_periods(levels)


def test_recalibrated_sensor(spark):
    first = dt.datetime(2021, 5, 1, 12)
    rows = []
    for day in range(60):
        at, factor = first + dt.timedelta(days=day), 1.0 if day < 25 else 1.06
        rows += [(1, at, 800.0 * factor, 800.0, 700.0, 710.0), (1, at, 10.0, 800.0, 50.0, 710.0)]  # the second is cloudy
    rows += [(2, first, 500.0, 500.0, 1.0, 1.0), (3, first, float("nan"), 500.0, 1.0, 1.0), (4, first, 5.0, None, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "sensor_id long, timestamp timestamp_ntz, ghi double, clearsky_ghi double, dni double, clearsky_dni double")
    found = sorted(map(tuple, sensor_calibration_periods(frame).collect()))
    day = lambda n: first.date() + dt.timedelta(days=n)
    assert found == [
        (1, day(0), day(24), 25, pytest.approx(1.0)),
        (1, day(25), day(59), 35, pytest.approx(1.06)),
        (2, day(0), day(0), 1, pytest.approx(1.0)),
    ]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_periods_of_all_sensors(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sums = {}
    for r in latest_file_rows(jobs.raw_readings(spark, data_dir)).select("sensor_id", "timestamp", "ghi", "clearsky_ghi", "dni", "clearsky_dni").collect():
        values = (r.ghi, r.clearsky_ghi, r.dni, r.clearsky_dni)
        if None not in values and not any(v != v for v in values) and r.clearsky_ghi >= 200 and r.dni >= 0.8 * r.clearsky_dni:
            pair = sums.setdefault(r.sensor_id, {}).setdefault(r.timestamp.date(), [0.0, 0.0])
            pair[0] += r.ghi
            pair[1] += r.clearsky_ghi
    expected = []
    for sensor, days in sums.items():
        dates = sorted(days)
        levels = np.array([round(days[d][0] / days[d][1], 6) for d in dates])
        expected += [(sensor, dates[a], dates[b - 1], b - a) for a, b in plain_periods(levels)]
    found = jobs.sensor_calibration_periods(spark, data_dir).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(expected, key=lambda r: (r[0] is None, r))
