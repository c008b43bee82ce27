SELECT 1 AS stage_no, 'air_raw' AS stage, count(*) AS n_rows FROM air_archive WHERE file_year IN (2025, 2026)
UNION ALL SELECT 2, 'weather_raw', count(*) FROM weather_archive WHERE file_year IN (2025, 2026)
UNION ALL SELECT 3, 'air_clean', count(*) FROM clean_air_history
UNION ALL SELECT 4, 'weather_clean', count(*) FROM clean_weather_history
UNION ALL SELECT 5, 'nearest', count(*) FROM nearest_weather_station
UNION ALL SELECT 6, 'historical', count(*) FROM historical_dataset
UNION ALL SELECT 7, 'usable', count(*) FROM dedup_readings
UNION ALL SELECT 8, 'features', count(*) FROM build_features
UNION ALL SELECT 9, 'target', count(*) FROM build_features WHERE magnitud = 12
