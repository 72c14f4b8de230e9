WITH n AS (SELECT sensor_id, count(*) AS c FROM prepared GROUP BY sensor_id)
SELECT lower(trim(model, E' \t\n\r\x0B\x0C')) AS model_key, count(*) AS sensors,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS readings, count(DISTINCT s.site_id) AS sites
FROM sensors s LEFT JOIN n ON s.sensor_id = n.sensor_id
GROUP BY 1
