-- Requests a run may commit: ok and before the first exhausted request of the run and place.
WITH s AS (SELECT run_id, province_name, min((requested_at, fetch_id)) AS stop
           FROM fetch_results WHERE status = 'exhausted' GROUP BY 1, 2)
SELECT f.fetch_id, f.run_id, f.province_name, f.block_start, f.block_end
FROM fetch_results f LEFT JOIN s ON f.run_id = s.run_id AND f.province_name = s.province_name
WHERE f.status = 'ok' AND (s.stop IS NULL OR (f.requested_at, f.fetch_id) < s.stop)
