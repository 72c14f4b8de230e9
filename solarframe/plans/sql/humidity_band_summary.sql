SELECT CASE WHEN relative_humidity < 30 THEN '<30' WHEN relative_humidity < 50 THEN '30-50'
            WHEN relative_humidity < 70 THEN '50-70' ELSE '>=70' END AS humidity_band,
       avg(ghi) AS avg_ghi, avg(temperature) AS avg_temperature, count(*) AS "rows"
FROM daytime GROUP BY 1 ORDER BY 1
