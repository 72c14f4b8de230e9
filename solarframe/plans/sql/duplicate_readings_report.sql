SELECT sensor_id, "timestamp", count(*) AS copies, count(DISTINCT landed_at) AS deliveries,
       count(DISTINCT (temperature, clearsky_dhi, clearsky_dni, clearsky_ghi, dew_point, dhi, dni, ghi,
                       relative_humidity, solar_zenith_angle, surface_albedo, pressure, wind_speed)) = 1 AS identical
FROM prepared GROUP BY sensor_id, "timestamp" HAVING count(*) >= 2
