SELECT *, NOT EXISTS (
           SELECT 1 FROM prediction_log l WHERE l.estacion = s.estacion AND l.magnitud = s.magnitud AND l.ts = s.ts
       ) AS is_new
FROM snapshot_predictions s
WHERE created_at = (SELECT max(snapshot_ts) FROM stream_snapshot_ready WHERE ready)
