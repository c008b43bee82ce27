SELECT * FROM air_rows WHERE snapshot_ts IS NOT NULL
