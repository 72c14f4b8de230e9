WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM readings GROUP BY source_file)
SELECT p.* FROM prepared p JOIN latest l ON p.source_file = l.source_file AND p.landed_at = l.landed_at
