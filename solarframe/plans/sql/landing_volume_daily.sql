SELECT CAST(timezone('UTC', landed_at) AS DATE) AS arrival_day, count(*) AS "rows",
       count(DISTINCT (source_file, landed_at)) AS deliveries, count(DISTINCT source_file) AS files,
       count(DISTINCT sensor_id) AS sensors
FROM readings GROUP BY 1
