WITH t AS (SELECT DISTINCT sensor_id, "timestamp" FROM prepared),
m AS (
  SELECT t.sensor_id, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
         s.interval_minutes, count(*) AS observed
  FROM t JOIN sensors s ON t.sensor_id = s.sensor_id GROUP BY 1, 2, 3, 4
)
SELECT sensor_id, year, month, observed,
       CAST(floor(day(last_day(make_date(year, month, 1))) * 1440 / interval_minutes) AS BIGINT) AS expected,
       observed / floor(day(last_day(make_date(year, month, 1))) * 1440 / interval_minutes) AS completeness
FROM m
