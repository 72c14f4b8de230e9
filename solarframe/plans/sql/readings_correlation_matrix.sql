WITH r AS (SELECT row_number() OVER () AS rid, * FROM prepared),
long AS (
  SELECT rid, feature, CASE WHEN CAST(v AS VARCHAR) <> 'nan' THEN v END AS v
  FROM r UNPIVOT INCLUDE NULLS (v FOR feature IN (temperature, clearsky_dhi, clearsky_dni, clearsky_ghi,
    dew_point, dhi, dni, ghi, relative_humidity, solar_zenith_angle, surface_albedo, pressure, wind_speed))
), pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.v AS x, b.v AS y
  FROM long a JOIN long b ON a.rid = b.rid AND a.feature < b.feature
), m AS (
  SELECT feature_a, feature_b, regr_count(y, x) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx,
         regr_syy(y, x) AS syy
  FROM pairs GROUP BY feature_a, feature_b
)
SELECT feature_a, feature_b, n AS pairs,
       CASE WHEN n < 2 OR sxx * syy = 0 THEN NULL ELSE sxy / sqrt(sxx * syy) END AS correlation
FROM m
