SELECT month, avg(ghi) AS avg_ghi, avg(temperature) AS avg_temperature,
       avg(relative_humidity) AS avg_relative_humidity, avg(wind_speed) AS avg_wind_speed
FROM daytime GROUP BY month ORDER BY avg_ghi DESC, month
