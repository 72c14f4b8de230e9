SELECT "timestamp", month, temperature, dhi, dni, ghi, relative_humidity, solar_zenith_angle, wind_speed FROM prepared
