"""Dark spells, plant yield, nearby sites and gap estimates, worked out plainly from the same hours."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from solarframe.operators.supply import continuous_site_series, dark_spell_storage, nearby_sites, plant_yield
from solarframe.plans import jobs

START = dt.datetime(2020, 1, 1)
SERIES = "site_id long, hour_start timestamp_ntz, ghi double, source string"


def spell(hours):
    """Storage, first and last hour of the worst spell, hour by hour."""
    load = sum(g for _, g in hours) / 2000 / len(hours)
    shortage, start, worst = 0.0, None, (0.0, None, None)
    for at, ghi in hours:
        shortage = max(0.0, shortage + load - ghi / 1000)
        start = None if shortage <= 1e-9 else start or at
        if shortage > worst[0] + 1e-9:
            worst = shortage, start, at
    return load, *worst


def test_dark_spell_hour_by_hour(spark):
    rng = random.Random(1)
    rows = []
    for site in range(5):
        for h in range(24 * 40):
            ghi = max(0.0, 800 * math.sin((h % 24 - 6) / 12 * math.pi)) * rng.choice([0.05, 0.3, 1.0])
            rows.append((site, START + dt.timedelta(hours=h), None if rng.random() < 0.01 else ghi, "measured"))
    rows += [(8, START + dt.timedelta(hours=h), 0.0, "measured") for h in range(24)]
    rows += [(9, START, 5.0, "measured")]  # no whole day
    known = defaultdict(list)
    for site, at, ghi, _ in rows:
        known[site, at.date()].append((at, ghi))
    hours = defaultdict(list)
    for (site, _), day in sorted(known.items()):
        if len(day) == 24 and all(g is not None for _, g in day):
            hours[site] += day
    found = {r.site_id: r for r in dark_spell_storage(spark.createDataFrame(rows, SERIES)).collect()}
    assert found.keys() == hours.keys()
    for site, day_hours in hours.items():
        load, storage, start, end = spell(day_hours)
        r = found[site]
        assert r.hours == len(day_hours) and r.load_kwh == pytest.approx(load) and r.storage_kwh == pytest.approx(storage)
        assert (r.spell_start, r.spell_end) == (start, end)


def test_nearby_sites_are_all_found(spark):
    rng = random.Random(2)
    places = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(300)]
    places += [(400, 89.9, 10.0), (401, 89.9, -170.0), (402, 0.0, 179.9), (403, 0.0, -179.9)]

    def km(a, b):
        (_, lat, lon), (_, lat2, lon2) = a, b
        p, q = math.radians(lat), math.radians(lat2)
        cos = math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(math.radians(lon - lon2))
        return 6371 * math.acos(max(-1.0, min(1.0, cos)))

    expected = {(a[0], b[0]): km(a, b) for a in places for b in places if km(a, b) <= 1000}
    found = nearby_sites(spark.createDataFrame(places, "site_id long, latitude double, longitude double"), 1000.0).collect()
    assert {(r.site_id, r.near_id) for r in found} == expected.keys() and len(found) == len(expected)
    assert all(r.km == pytest.approx(expected[r.site_id, r.near_id], abs=0.2) for r in found)
    assert (400, 401) in expected and (402, 403) in expected


def test_gap_takes_the_weather_next_door(spark):
    noon, clear = dt.datetime(2021, 6, 1, 12), 900.0
    hours = [(1, noon, None, clear), (2, noon, 450.0, clear), (3, noon, 90.0, clear), (4, noon, None, clear), (1, noon - dt.timedelta(hours=12), None, 0.0)]
    sites = [(1, 45.0, 0.0, 0), (2, 46.0, 0.0, 0), (3, -45.0, 0.0, 0), (4, -45.0, 90.0, 6), (5, 0.0, 0.0, 0)]
    series = spark.createDataFrame(hours, "site_id long, hour_start timestamp_ntz, ghi double, clearsky_ghi double")
    places = spark.createDataFrame(sites, "site_id long, latitude double, longitude double, utc_offset_hours int")
    found = {(r.site_id, r.hour_start.hour): (r.ghi, r.source) for r in continuous_site_series(series, places).collect()}
    assert found[1, 12][1] == "estimated" and 400 < found[1, 12][0] < 550  # half of a clear sky, as 111 km away
    assert found[1, 0] == (0.0, "estimated") and found[2, 12] == (450.0, "measured") and found[4, 12] == (None, "missing")


def test_plant_yield_by_hand(spark, sf001):
    sites = {r.site_id: r for r in jobs._sites(spark, sf001).collect()}
    tilts = {r.site_id: r.tilt_deg for r in jobs.best_panel_tilt(spark, sf001).where("is_best").collect()}
    outputs = defaultdict(lambda: defaultdict(list))
    for r in jobs.typical_irradiance_year(spark, sf001).collect():
        if None in (r.ghi, r.dni, r.dhi, r.temperature) or r.site_id not in tilts:
            continue
        site, b, date = sites[r.site_id], math.radians(tilts[r.site_id]), dt.date(r.source_year, r.month, r.day)
        d = math.radians(23.45 * math.sin(math.radians(360 * (284 + date.timetuple().tm_yday) / 365))) * (-1 if site.latitude < 0 else 1)
        f, w = math.radians(abs(site.latitude)), math.radians(15 * (r.hour + 0.5 + site.longitude / 15 - site.utc_offset_hours - 12))
        c = math.sin(d) * math.sin(f - b) + math.cos(d) * math.cos(f - b) * math.cos(w)
        g = r.dni * max(0, c) + r.dhi * (1 + math.cos(b)) / 2 + r.ghi * 0.2 * (1 - math.cos(b)) / 2
        days = ((date.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - date.replace(day=1)).days
        outputs[r.site_id, r.month, days][r.hour].append(max(0, g / 1000 * (1 - 0.004 * (r.temperature + g / 32 - 25))))
    found = {(r.site_id, r.month): r for r in jobs.plant_yield(spark, sf001).collect()}
    assert len(found) == len(outputs) > 0
    for (site, month, days), hours in outputs.items():
        r = found[site, month]
        assert r.hours == sum(map(len, hours.values())) and r.tilt_deg == tilts[site]
        expected = sum(sum(x) / len(x) for x in hours.values()) * days if len(hours) == 24 else None
        assert r.yield_kwh == (None if expected is None else pytest.approx(expected))
