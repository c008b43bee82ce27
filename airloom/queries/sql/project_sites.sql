SELECT network, row_id, site_id, longitud, latitud, st_x, st_y FROM all_listings
