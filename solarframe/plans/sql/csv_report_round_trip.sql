SELECT month, avg(ghi) AS avg_ghi, avg(dni) AS avg_dni, avg(dhi) AS avg_dhi, avg(temperature) AS avg_temperature
FROM daytime GROUP BY month ORDER BY month
