SELECT estacion_meteo, ts,
       arg_max(vv, snapshot_ts) AS vv, arg_max(dv, snapshot_ts) AS dv, arg_max(t, snapshot_ts) AS t,
       arg_max(hr, snapshot_ts) AS hr, arg_max(pb, snapshot_ts) AS pb, arg_max(p, snapshot_ts) AS p,
       max(snapshot_ts) AS updated_at
FROM clean_weather
GROUP BY ALL
