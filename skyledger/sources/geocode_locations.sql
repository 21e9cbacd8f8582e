-- Best geocoder answer per listed place, rounded to 4 places half to even.
WITH b AS (SELECT place_query, arg_min(lat, (candidate_rank, candidate_id)) AS lat,
                  arg_min(lon, (candidate_rank, candidate_id)) AS lon FROM gazetteer GROUP BY place_query)
SELECT DISTINCT l.province_name, round_even(b.lat, 4) AS lat, round_even(b.lon, 4) AS lon
FROM locations l JOIN b ON b.place_query = l.province_name || ', Vietnam'
