-- Blocks requested more than once for one place, and how many distinct answers they got.
SELECT province_name, block_start, block_end, count(*) AS requests, count(*) FILTER (WHERE status = 'ok') AS ok_requests,
  count(DISTINCT payload) AS distinct_payloads, arg_min(fetch_id, (requested_at, fetch_id)) AS first_fetch
FROM fetch_results GROUP BY 1, 2, 3 HAVING count(*) > 1
