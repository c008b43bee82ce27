SELECT estacion, count(*) AS alerts,
       array_to_string(list(strftime(ts, '%H:%M %d/%m') ORDER BY ts DESC)[:5], ', ') AS alert_times
FROM alert_details
GROUP BY estacion
