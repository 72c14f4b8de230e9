WITH m AS (
  SELECT regr_count(ghi, temperature) AS n1, regr_sxy(ghi, temperature) AS c1, regr_sxx(ghi, temperature) AS x1, regr_syy(ghi, temperature) AS y1,
         regr_count(ghi, relative_humidity) AS n2, regr_sxy(ghi, relative_humidity) AS c2, regr_sxx(ghi, relative_humidity) AS x2, regr_syy(ghi, relative_humidity) AS y2,
         regr_count(ghi, solar_zenith_angle) AS n3, regr_sxy(ghi, solar_zenith_angle) AS c3, regr_sxx(ghi, solar_zenith_angle) AS x3, regr_syy(ghi, solar_zenith_angle) AS y3,
         regr_count(ghi, wind_speed) AS n4, regr_sxy(ghi, wind_speed) AS c4, regr_sxx(ghi, wind_speed) AS x4, regr_syy(ghi, wind_speed) AS y4
  FROM prepared
)
SELECT CASE WHEN n1 < 2 OR x1 * y1 = 0 THEN NULL ELSE c1 / sqrt(x1 * y1) END AS corr_ghi_temperature,
       CASE WHEN n2 < 2 OR x2 * y2 = 0 THEN NULL ELSE c2 / sqrt(x2 * y2) END AS corr_ghi_relative_humidity,
       CASE WHEN n3 < 2 OR x3 * y3 = 0 THEN NULL ELSE c3 / sqrt(x3 * y3) END AS corr_ghi_solar_zenith_angle,
       CASE WHEN n4 < 2 OR x4 * y4 = 0 THEN NULL ELSE c4 / sqrt(x4 * y4) END AS corr_ghi_wind_speed
FROM m
