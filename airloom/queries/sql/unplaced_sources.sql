SELECT network, site_id, CASE WHEN row_id IS NULL THEN 'unlisted' ELSE 'no_position' END AS reason,
       count(*) AS n_rows, min(snapshot_ts) AS first_snapshot, max(snapshot_ts) AS last_snapshot
FROM (
    SELECT 'air' AS network, estacion AS site_id, snapshot_ts FROM air_feed
    UNION ALL SELECT 'meteo', estacion, snapshot_ts FROM weather_feed
    UNION ALL SELECT 'traffic', idelem, snapshot_ts FROM traffic_feed
)
LEFT JOIN site_entries USING (network, site_id)
WHERE site_id IS NOT NULL AND st_x IS NULL
GROUP BY ALL
