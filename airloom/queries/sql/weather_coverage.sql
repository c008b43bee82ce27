SELECT estacion, year, month, estacion_meteo, count(*) AS n_hours,
       count(*) FILTER (n_present = 6) AS n_complete,
       count(*) FILTER (n_present BETWEEN 1 AND 5) AS n_partial,
       count(*) FILTER (n_present = 0) AS n_none,
       n_complete / n_hours AS coverage
FROM (
    SELECT DISTINCT estacion, ts, year, month, estacion_meteo, list_count([vv, dv, t, hr, pb, p]) AS n_present
    FROM historical_dataset
)
GROUP BY estacion, year, month, estacion_meteo
