-- Every row of the three catalogues, typed and projected with Krüger's series to the fourth order.
WITH listed AS (
    SELECT 'air' AS network, row_id, codigo_corto AS site_id, nombre, altitud, longitud, latitud
    FROM air_stations
    UNION ALL BY NAME
    SELECT 'meteo' AS network, row_id, codigo_corto AS site_id, nombre, altitud, longitud, latitud,
           vv_81 = 'X' AND dv_82 = 'X' AND t_83 = 'X' AND hr_86 = 'X' AND pb_87 = 'X' AND p_89 = 'X' AS capable
    FROM weather_stations
    UNION ALL BY NAME
    SELECT 'traffic' AS network, row_id, id AS site_id, cod_cent, longitud, latitud
    FROM traffic_sensors
), parsed AS (
    SELECT * EXCLUDE (altitud, longitud, latitud),
           [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN [altitud, replace(longitud, ',', '.'), replace(latitud, ',', '.')]] AS numbers
    FROM listed
), conformal AS (
    SELECT * EXCLUDE (numbers), numbers[1] AS altitud, numbers[2] AS longitud, numbers[3] AS latitud,
           CASE WHEN abs(longitud) <= 30 AND abs(latitud) <= 80 THEN sin(radians(latitud)) END AS sine,
           sinh(atanh(sine) - 0.08181919104281579 * atanh(0.08181919104281579 * sine)) AS tau,
           atan2(tau, cos(radians(longitud + 3))) AS xi,
           atanh(sin(radians(longitud + 3)) / sqrt(1 + tau * tau)) AS eta,
           [8.377318247344e-4, 7.608527788826e-7, 1.197638019173e-9, 2.443376242510e-12] AS alpha
    FROM parsed
)
SELECT * EXCLUDE (sine, tau, xi, eta, alpha),
       500000 + 0.9996e0 * 6367449.145771048
           * (eta + list_sum([alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS st_x,
       0.9996e0 * 6367449.145771048
           * (xi + list_sum([alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS st_y
FROM conformal
