WITH angles AS (
  SELECT *, solar_zenith_angle AS z, greatest(0, cos(radians(solar_zenith_angle))) AS m,
         coalesce(CAST(solar_zenith_angle AS VARCHAR) <> 'nan', false) AND CAST(ghi AS VARCHAR) <> 'nan'
           AND CAST(dni AS VARCHAR) <> 'nan' AND CAST(dhi AS VARCHAR) <> 'nan' AS usable
  FROM prepared
), sums AS (
  SELECT *, dni * m + dhi AS s FROM angles
)
SELECT sensor_id, "year", "month", count(*) AS readings,
       count(*) FILTER (NOT usable) AS untested,
       count(*) FILTER (usable AND (ghi > 2050.5 * m ** 1.2 + 100 OR dhi > 1298.65 * m ** 1.2 + 50 OR dni > 1367)) AS limit_failures,
       count(*) FILTER (usable AND s > 50 AND z < 93) AS closure_tested,
       count(*) FILTER (usable AND s > 50 AND z < 93 AND abs(ghi / s - 1) > if(z < 75, 0.08, 0.15)) AS closure_failures,
       sum(ghi) FILTER (usable AND s > 50 AND z < 93) / sum(s) FILTER (usable AND s > 50 AND z < 93) AS component_ratio,
       count(*) FILTER (usable AND ghi > 50 AND z < 93) AS diffuse_tested,
       count(*) FILTER (usable AND ghi > 50 AND z < 93 AND dhi / ghi > if(z < 75, 1.05, 1.10)) AS diffuse_failures
FROM sums GROUP BY sensor_id, "year", "month"
