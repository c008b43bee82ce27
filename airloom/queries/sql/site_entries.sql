SELECT * FROM all_listings
WHERE site_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY network, site_id ORDER BY row_id) = 1
