SELECT card.*, summary.n_rows, last_ts, colour,
       week.rmse AS period_rmse, week.mae AS period_mae, week.alerts AS period_alerts, status, alert_times
FROM station_scorecard card
JOIN station_summary summary USING (estacion)
JOIN period_metrics week USING (estacion)
LEFT JOIN station_map_stats USING (estacion)
LEFT JOIN latest_alerts USING (estacion)
WHERE n_days = 7
