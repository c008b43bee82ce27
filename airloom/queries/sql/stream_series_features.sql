SELECT estacion, magnitud, ts, valor,
       lag(valor, 1) OVER series AS valor_lag1,
       lag(valor, 24) OVER series AS valor_lag24,
       CASE WHEN count(*) OVER before24 = 24 THEN avg(valor) OVER before24 END AS valor_roll24,
       CASE WHEN count(*) OVER before24 = 24 THEN stddev_samp(valor) OVER before24 END AS valor_std24
FROM stream_dedup_late
WHERE valor >= 0
WINDOW series AS (PARTITION BY estacion, magnitud ORDER BY ts),
       before24 AS (PARTITION BY estacion, magnitud ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
