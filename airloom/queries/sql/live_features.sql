SELECT * EXCLUDE (complete)
FROM derived_rows
WHERE complete AND snapshot_ts = (SELECT max(snapshot_ts) FROM stream_snapshot_ready WHERE ready)
