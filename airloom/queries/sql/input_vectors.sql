SELECT snapshot_ts, estacion, magnitud, ts, valor,
       [vv, dv, t, hr, pb, p, hour_sin, hour_cos, month_sin, month_cos, weekend,
        valor_lag1, valor_lag3, valor_lag12, valor_lag24, valor_roll3, valor_roll12, valor_roll24,
        valor_std3, valor_std6, valor_std12, valor_std24, valor_diff1, valor_diff24,
        vv_lag1, dv_lag1, dow_sin, dow_cos] AS features
FROM derived_rows
WHERE complete
