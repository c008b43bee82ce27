SELECT snapshot_ts,
       count(*) FILTER (feed = 'air') AS n_air,
       count(*) FILTER (feed = 'weather') AS n_weather,
       count(*) FILTER (feed = 'traffic') AS n_traffic,
       count(DISTINCT feed) = 3 AS ready
FROM (
    SELECT snapshot_ts, 'air' AS feed FROM air_feed
    UNION ALL SELECT snapshot_ts, 'weather' FROM weather_feed
    UNION ALL SELECT snapshot_ts, 'traffic' FROM traffic_feed
)
GROUP BY ALL
