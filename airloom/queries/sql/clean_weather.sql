SELECT * FROM weather_rows WHERE snapshot_ts IS NOT NULL
