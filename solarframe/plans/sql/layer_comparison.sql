WITH prof AS (
  SELECT month, avg(ghi) AS avg_ghi, avg(dni) AS avg_dni, avg(dhi) AS avg_dhi, avg(temperature) AS avg_temperature
  FROM daytime GROUP BY month
), n AS (SELECT count(*) AS rows_processed FROM prepared)
SELECT l.layer, prof.*, n.rows_processed
FROM prof, n, (VALUES ('bronze'), ('silver')) l(layer)
