SELECT estacion, ts,
       row_number() OVER (PARTITION BY estacion ORDER BY ts) AS row_no,
       count(*) OVER (PARTITION BY estacion) AS n_rows,
       CASE WHEN row_no <= n_rows * 4 // 5 THEN 'train' ELSE 'test' END AS subset
FROM build_features
WHERE magnitud = 12
QUALIFY n_rows >= 100
