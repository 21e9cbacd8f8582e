-- Listed against best geocoded coordinates, with the haversine distance in km.
WITH b AS (SELECT place_query, arg_min(lat, (candidate_rank, candidate_id)) AS geo_lat,
                  arg_min(lon, (candidate_rank, candidate_id)) AS geo_lon FROM gazetteer GROUP BY place_query)
SELECT l.province_name, l.lat AS listed_lat, l.lon AS listed_lon, b.geo_lat, b.geo_lon,
  2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.geo_lat - l.lat) / 2), 2)
      + cos(radians(l.lat)) * cos(radians(b.geo_lat)) * pow(sin(radians(b.geo_lon - l.lon) / 2), 2)))) AS distance_km
FROM locations l JOIN b ON b.place_query = l.province_name || ', Vietnam'
