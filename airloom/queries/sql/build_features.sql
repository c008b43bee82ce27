SELECT * EXCLUDE (snapshot_ts, complete) FROM derived_rows WHERE snapshot_ts IS NULL AND complete
