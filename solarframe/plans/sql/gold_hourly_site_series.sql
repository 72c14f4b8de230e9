SELECT * FROM hourly_series
