"""Reference SQL for the jobs, in DuckDB's dialect, over the tables registered as views by name.

Each ``NAME.sql`` states what job ``NAME`` returns. Files may use the views in :data:`PREPARED_VIEWS`,
which :func:`load` puts in front of the query; the tests compare every job with its file.
"""

from __future__ import annotations

from importlib import resources

# Prepared readings: a valid local time and non-negative irradiances (NaN passes, null fails). From them, each
# file's latest delivery, and the hourly series of each site.
PREPARED_VIEWS = """
WITH assembled AS (
  SELECT * EXCLUDE (unnamed_18),
         CASE WHEN year >= 0 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
                   AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
              THEN try(make_timestamp(year, month, day, hour, minute, 0)) END AS "timestamp"
  FROM readings
), prepared AS (
  SELECT * FROM assembled WHERE "timestamp" IS NOT NULL AND ghi >= 0 AND dni >= 0 AND dhi >= 0
), daytime AS (
  SELECT * FROM prepared WHERE ghi > 0
), daylight AS (
  SELECT * FROM prepared WHERE ghi > 0 AND CAST(ghi AS VARCHAR) <> 'nan'
), newest_rows AS (
  SELECT DISTINCT * FROM prepared
  WHERE (source_file, landed_at) IN (SELECT (source_file, max(landed_at)) FROM readings GROUP BY source_file)
), sensor_hours AS (
  SELECT site_id, sensor_id, date_trunc('hour', "timestamp") AS hour_start,
         avg(ghi) FILTER (CAST(ghi AS VARCHAR) <> 'nan') AS ghi,
         avg(dni) FILTER (CAST(dni AS VARCHAR) <> 'nan') AS dni,
         avg(dhi) FILTER (CAST(dhi AS VARCHAR) <> 'nan') AS dhi,
         avg(clearsky_ghi) FILTER (CAST(clearsky_ghi AS VARCHAR) <> 'nan') AS clearsky_ghi,
         avg(temperature) FILTER (CAST(temperature AS VARCHAR) <> 'nan') AS temperature,
         avg(relative_humidity) FILTER (CAST(relative_humidity AS VARCHAR) <> 'nan') AS relative_humidity,
         avg(wind_speed) FILTER (CAST(wind_speed AS VARCHAR) <> 'nan') AS wind_speed
  FROM newest_rows GROUP BY site_id, sensor_id, date_trunc('hour', "timestamp")
), site_hours AS (
  SELECT site_id, hour_start, count(*) AS sensors, avg(ghi) AS ghi, avg(dni) AS dni, avg(dhi) AS dhi,
         avg(clearsky_ghi) AS clearsky_ghi, avg(temperature) AS temperature,
         avg(relative_humidity) AS relative_humidity, avg(wind_speed) AS wind_speed
  FROM sensor_hours GROUP BY site_id, hour_start
), hourly_series AS (
  SELECT site_id, hour_start, coalesce(sensors, 0) AS sensors, ghi, dni, dhi, clearsky_ghi, temperature,
         relative_humidity, wind_speed
  FROM (SELECT site_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM site_hours GROUP BY site_id)
  LEFT JOIN site_hours USING (site_id, hour_start)
)
"""


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of job ``name``, with the shared views in front when it uses them."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    if body.upper().startswith("WITH"):
        return PREPARED_VIEWS.rstrip() + ",\n" + body[4:].lstrip()
    return PREPARED_VIEWS + body
