WITH long AS (
  SELECT feature, regr_count(relative_humidity, v) AS n, regr_sxy(relative_humidity, v) AS sxy,
         regr_sxx(relative_humidity, v) AS sxx, regr_syy(relative_humidity, v) AS syy
  FROM prepared UNPIVOT INCLUDE NULLS (v FOR feature IN
    (temperature, ghi, dni, dhi, solar_zenith_angle, wind_speed, pressure, surface_albedo))
  GROUP BY feature
), r AS (
  SELECT feature, CASE WHEN n < 2 OR sxx * syy = 0 THEN NULL ELSE sxy / sqrt(sxx * syy) END AS r FROM long
)
SELECT max(r) FILTER (feature = 'temperature') AS temperature,
       max(r) FILTER (feature = 'ghi') AS ghi,
       max(r) FILTER (feature = 'dni') AS dni,
       max(r) FILTER (feature = 'dhi') AS dhi,
       max(r) FILTER (feature = 'solar_zenith_angle') AS solar_zenith_angle,
       max(r) FILTER (feature = 'wind_speed') AS wind_speed,
       max(r) FILTER (feature = 'pressure') AS pressure,
       max(r) FILTER (feature = 'surface_albedo') AS surface_albedo
FROM r
