WITH winners AS (
    SELECT * FROM all_readings
    WHERE is_valid AND (source = 'air_archive' OR source = 'air_feed' AND is_current)
    QUALIFY row_number() OVER (PARTITION BY source, estacion, magnitud, ts ORDER BY snapshot_ts DESC, row_id) = 1
)
SELECT estacion, magnitud, ts,
       CASE WHEN live.row_id IS NULL THEN archived.valor ELSE live.valor END AS valor,
       live.snapshot_ts,
       CASE WHEN archived.row_id IS NULL THEN 'inserted'
            WHEN live.row_id IS NULL OR live.valor IS NOT DISTINCT FROM archived.valor THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM (SELECT * FROM winners WHERE source = 'air_archive') archived
FULL JOIN (SELECT * FROM winners WHERE source = 'air_feed') live USING (estacion, magnitud, ts)
