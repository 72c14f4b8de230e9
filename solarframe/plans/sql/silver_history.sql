WITH deliveries AS (
  SELECT source_file, landed_at, lead(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS valid_to
  FROM (SELECT DISTINCT source_file, landed_at FROM readings)
)
SELECT p.*, p.landed_at AS valid_from, valid_to
FROM prepared p JOIN deliveries d ON p.source_file = d.source_file AND p.landed_at = d.landed_at
