SELECT estacion, station_name, latitud, longitud, mae AS mean_error, alerts,
       CASE WHEN alerts > 5 THEN 'red' WHEN alerts > 0 THEN 'orange' ELSE 'green' END AS colour
FROM station_scorecard
JOIN station_display USING (estacion)
