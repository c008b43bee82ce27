WITH first_readings AS (
    SELECT * FROM all_readings
    WHERE source = 'air_archive' AND is_valid
    QUALIFY row_number() OVER (PARTITION BY estacion, magnitud, ts ORDER BY row_id) = 1
), marked AS (
    SELECT *, (valor = lag(valor) OVER series AND ts = lag(ts) OVER series + INTERVAL 1 HOUR) IS NOT TRUE AS opens
    FROM first_readings
    WINDOW series AS (PARTITION BY estacion, magnitud ORDER BY ts)
)
SELECT estacion, magnitud, valor, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY estacion, magnitud ORDER BY ts) AS run FROM marked)
WHERE valor >= 0
GROUP BY estacion, magnitud, valor, run
HAVING n_hours >= 12
