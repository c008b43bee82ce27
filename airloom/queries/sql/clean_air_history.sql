SELECT * EXCLUDE (snapshot_ts) FROM air_rows WHERE snapshot_ts IS NULL
