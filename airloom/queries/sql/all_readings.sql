-- Every hour of every wide row in the four wide tables.
WITH wide AS (
    SELECT 'air_feed' AS source, * FROM air_feed
    UNION ALL BY NAME SELECT 'air_archive' AS source, * FROM air_archive
    UNION ALL BY NAME SELECT 'weather_feed' AS source, * FROM weather_feed
    UNION ALL BY NAME SELECT 'weather_archive' AS source, * FROM weather_archive
), hourly AS (
    SELECT source, row_id, snapshot_ts, file_year, estacion, magnitud,
           CASE WHEN ano BETWEEN 1900 AND 2200 THEN try(make_date(ano, mes, dia)) END AS day_start,
           unnest(range(1, 25))::INT AS hora,
           unnest([*COLUMNS('^h\d\d$')]) AS raw_value,
           unnest([*COLUMNS('^v\d\d$')]) AS validacion
    FROM wide
)
SELECT * EXCLUDE (day_start),
       day_start::TIMESTAMP + to_hours(hora) AS ts,
       CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(raw_value AS DOUBLE))
            THEN TRY_CAST(raw_value AS DOUBLE) END AS valor,
       coalesce(validacion = 'V', false) AND estacion IS NOT NULL AND magnitud IS NOT NULL AND ts IS NOT NULL
           AS is_valid,
       coalesce(ts >= snapshot_ts - INTERVAL 48 HOUR, file_year IN (2025, 2026)) AS is_current
FROM hourly
