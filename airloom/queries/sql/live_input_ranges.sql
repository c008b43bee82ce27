WITH inputs AS (
    UNPIVOT (SELECT * FROM derived_rows WHERE complete AND magnitud = 12)
    ON vv, dv, t, hr, pb, p, hour_sin, hour_cos, month_sin, month_cos, weekend,
       valor_lag1, valor_lag3, valor_lag12, valor_lag24, valor_roll3, valor_roll12, valor_roll24,
       valor_std3, valor_std6, valor_std12, valor_std24, valor_diff1, valor_diff24,
       vv_lag1, dv_lag1, dow_sin, dow_cos
    INTO NAME feature VALUE amount
), ranges AS (
    SELECT estacion, feature, min(amount) AS train_min, max(amount) AS train_max
    FROM inputs JOIN chronological_split USING (estacion, ts)
    WHERE snapshot_ts IS NULL AND subset = 'train'
    GROUP BY ALL
)
SELECT ranges.*, count(*) AS n_live,
       count(*) FILTER (amount < train_min - 1e-9) AS n_below,
       count(*) FILTER (amount > train_max + 1e-9) AS n_above
FROM ranges JOIN inputs USING (estacion, feature)
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM stream_snapshot_ready WHERE ready)
GROUP BY ALL
