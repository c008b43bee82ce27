-- Every usable reading with all derived columns. `earlier` holds up to 24 values, the latest first.
SELECT snapshot_ts, estacion, magnitud, ts, valor, vv, dv, t, hr, pb, p,
       (isodow(ts) - 1)::INT AS day_of_week, (isodow(ts) >= 6)::INT AS weekend,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
       earlier[1] AS valor_lag1, earlier[2] AS valor_lag2, earlier[3] AS valor_lag3, earlier[4] AS valor_lag4,
       earlier[6] AS valor_lag6, earlier[12] AS valor_lag12, earlier[24] AS valor_lag24, vv_lag1, dv_lag1,
       earlier[1] - earlier[2] AS valor_diff1, earlier[1] - earlier[24] AS valor_diff24,
       CASE WHEN len(earlier) >= 3 THEN list_avg(earlier[:3]) END AS valor_roll3,
       CASE WHEN len(earlier) >= 6 THEN list_avg(earlier[:6]) END AS valor_roll6,
       CASE WHEN len(earlier) >= 12 THEN list_avg(earlier[:12]) END AS valor_roll12,
       CASE WHEN len(earlier) >= 24 THEN list_avg(earlier) END AS valor_roll24,
       CASE WHEN len(earlier) >= 3 THEN list_stddev_samp(earlier[:3]) END AS valor_std3,
       CASE WHEN len(earlier) >= 6 THEN list_stddev_samp(earlier[:6]) END AS valor_std6,
       CASE WHEN len(earlier) >= 12 THEN list_stddev_samp(earlier[:12]) END AS valor_std12,
       CASE WHEN len(earlier) >= 24 THEN list_stddev_samp(earlier) END AS valor_std24,
       len(earlier) = 24 AND t + altitud + altitud_meteo IS NOT NULL
           AND nom_estacion || nom_estacion_meteo IS NOT NULL AS complete
FROM (
    SELECT *, lag(vv) OVER series AS vv_lag1, lag(dv) OVER series AS dv_lag1,
           list_reverse(list(valor) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM usable_rows
    WINDOW series AS (PARTITION BY snapshot_ts, estacion, magnitud ORDER BY ts)
)
