SELECT *, CASE WHEN relative_humidity < 30 THEN '<30' WHEN relative_humidity < 50 THEN '30-50'
               WHEN relative_humidity < 70 THEN '50-70' ELSE '>=70' END AS humidity_band
FROM daytime
