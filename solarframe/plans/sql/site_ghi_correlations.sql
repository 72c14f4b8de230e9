WITH f AS (
  SELECT site_id, ghi,
         CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' AND CAST(temperature AS VARCHAR) <> 'nan' THEN temperature END AS t,
         CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' AND CAST(relative_humidity AS VARCHAR) <> 'nan' THEN relative_humidity END AS h,
         CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' AND CAST(solar_zenith_angle AS VARCHAR) <> 'nan' THEN solar_zenith_angle END AS z,
         CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' AND CAST(wind_speed AS VARCHAR) <> 'nan' THEN wind_speed END AS w,
         CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' THEN ghi END AS g
  FROM prepared
), m AS (
  SELECT site_id, count(*) AS n,
         regr_count(g, t) AS n1, regr_sxy(g, t) AS c1, regr_sxx(g, t) AS x1, regr_syy(g, t) AS y1,
         regr_count(g, h) AS n2, regr_sxy(g, h) AS c2, regr_sxx(g, h) AS x2, regr_syy(g, h) AS y2,
         regr_count(g, z) AS n3, regr_sxy(g, z) AS c3, regr_sxx(g, z) AS x3, regr_syy(g, z) AS y3,
         regr_count(g, w) AS n4, regr_sxy(g, w) AS c4, regr_sxx(g, w) AS x4, regr_syy(g, w) AS y4
  FROM f GROUP BY site_id
)
SELECT site_id, n AS "rows",
       CASE WHEN n1 < 2 OR x1 * y1 = 0 THEN NULL ELSE c1 / sqrt(x1 * y1) END AS corr_ghi_temperature,
       CASE WHEN n2 < 2 OR x2 * y2 = 0 THEN NULL ELSE c2 / sqrt(x2 * y2) END AS corr_ghi_relative_humidity,
       CASE WHEN n3 < 2 OR x3 * y3 = 0 THEN NULL ELSE c3 / sqrt(x3 * y3) END AS corr_ghi_solar_zenith_angle,
       CASE WHEN n4 < 2 OR x4 * y4 = 0 THEN NULL ELSE c4 / sqrt(x4 * y4) END AS corr_ghi_wind_speed
FROM m
