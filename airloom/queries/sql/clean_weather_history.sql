SELECT * EXCLUDE (snapshot_ts) FROM weather_rows WHERE snapshot_ts IS NULL
