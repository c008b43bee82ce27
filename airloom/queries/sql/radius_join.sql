SELECT estacion, site_id AS id, dist_m,
       dist_m <= 100 AS buffer_100, dist_m <= 200 AS buffer_200, dist_m <= 300 AS buffer_300
FROM site_distances
WHERE network = 'traffic' AND dist_m <= 400
  AND estacion IN (SELECT estacion FROM clean_air) AND site_id IN (SELECT id FROM clean_traffic)
