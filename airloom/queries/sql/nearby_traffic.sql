SELECT r.*, estacion, dist_m, exp(-dist_m / 150) AS weight
FROM traffic_rows r
JOIN site_distances ON network = 'traffic' AND site_id = idelem
WHERE dist_m <= 300 AND fecha IS NOT NULL
