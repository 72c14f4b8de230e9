"""Raw files to prepared readings: header handling, timestamp rules, both CSV routes."""

import os
import tempfile

import pytest

from solarframe.operators.cleaning import (
    normalize_headers,
    prepare_readings,
)
from solarframe.operators.profiles import humidity_band_summary, monthly_daytime_profile, monthly_ghi_ranking

# Made-up readings for the tests, one row per cleaning rule: exact repeats, humidity on band edges,
# null humidity, an unparsable temperature, impossible dates, negative and missing irradiance, and a
# constant pressure column.
EDGE_CSV = """Year,Month,Day,Hour,Minute,Temperature,Clearsky DHI,Clearsky DNI,Clearsky GHI,Dew Point,DHI,DNI,GHI,Relative Humidity,Solar Zenith Angle,Surface Albedo,Pressure,Wind Speed,
2018,1,15,12,0,-2,60,700,300,-6,50,400,200,70,72,0.8,1000,3,
2018,1,15,0,0,-8,0,0,0,-9,0,0,0,90,148,0.8,1000,1,
2018,6,21,12,0,28,120,900,950,8,100,800,900,29.5,29,0.2,1000,2,
2018,6,21,12,0,28,120,900,950,8,100,800,900,29.5,29,0.2,1000,2,
2018,6,21,12,30,26,120,900,950,8,120,600,700,30,30,0.2,1000,4,
2019,6,21,13,0,22,120,900,930,11,140,400,500,50,32,0.2,1000,6,
2018,7,1,12,0,30,120,900,940,9,110,700,800,,29,0.2,1000,1,
2018,7,1,12,30,abc,120,900,940,9,130,500,600,45,30,0.2,1000,5,
2018,3,25,2,30,1,0,0,0,-1,0,0,0,85,118,0.2,1000,2,
2018,2,30,12,0,3,70,750,450,-2,60,450,350,60,60,0.5,1000,3,
2018,3,1,24,0,3,70,750,450,-2,60,450,350,60,60,0.5,1000,3,
2018,3,1,,0,3,70,750,450,-2,60,450,350,60,60,0.5,1000,3,
2018,4,1,12,0,9,90,800,700,2,80,500,-1,55,47,0.2,1000,3,
2018,4,1,12,30,9,90,800,700,2,80,-9999,550,55,47,0.2,1000,3,
2018,4,1,13,0,9,90,800,700,2,,500,550,55,47,0.2,1000,3,
"""


def _write(text: str, bom: bool = False) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "readings.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(("\ufeff" if bom else "") + text)
    return folder


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_preparing_twice_equals_preparing_once(spark, odd):
    from solarframe.plans import jobs

    once = jobs.prepared_readings(spark, odd)
    twice = prepare_readings(once.drop("timestamp"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
