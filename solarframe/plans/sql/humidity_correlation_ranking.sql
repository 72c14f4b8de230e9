WITH long AS (
  SELECT feature, regr_count(relative_humidity, v) AS n, regr_sxy(relative_humidity, v) AS sxy,
         regr_sxx(relative_humidity, v) AS sxx, regr_syy(relative_humidity, v) AS syy
  FROM prepared UNPIVOT INCLUDE NULLS (v FOR feature IN
    (temperature, ghi, dni, dhi, solar_zenith_angle, wind_speed, pressure, surface_albedo))
  GROUP BY feature
), r AS (
  SELECT feature,
         CASE WHEN n < 2 OR sxx * syy = 0 OR isnan(sxy / sqrt(sxx * syy)) THEN NULL
              ELSE sxy / sqrt(sxx * syy) END AS r
  FROM long
)
SELECT feature, r AS correlation_with_relative_humidity, abs(r) AS abs_correlation
FROM r ORDER BY abs_correlation DESC NULLS LAST, feature
