SELECT estacion, ts::DATE AS ts_date, count(*) AS n_measured, count(*) FILTER (scored IS NULL) AS n_unscored,
       min(ts) FILTER (scored IS NULL) AS first_unscored
FROM (
    SELECT DISTINCT estacion, ts FROM all_readings
    WHERE source = 'air_archive' AND is_valid AND magnitud = 12 AND valor >= 0 AND ts >= TIMESTAMP '2026-03-02'
)
LEFT JOIN (
    SELECT DISTINCT estacion, ts, true AS scored FROM prediction_log WHERE magnitud = 12 AND isfinite(y_pred)
) USING (estacion, ts)
GROUP BY ALL
