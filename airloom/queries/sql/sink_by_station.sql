SELECT estacion, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, sum(valor) AS sum_valor
FROM build_features
WHERE magnitud = 12
GROUP BY ALL
