-- The usable readings of each snapshot's dataset and, with a null snapshot_ts, of the history.
SELECT * FROM (
    SELECT * FROM (SELECT * FROM hourly_dataset UNION ALL BY NAME SELECT * FROM historical_dataset)
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, estacion, magnitud, ts ORDER BY row_id) = 1
)
WHERE valor >= 0 AND vv >= 0 AND dv >= 0 AND hr >= 0 AND pb >= 0 AND p >= 0
