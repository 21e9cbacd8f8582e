-- Requests by outcome, attempts and request times per run and place.
SELECT run_id, province_name, count(*) AS requests, count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE status = 'skipped') AS skipped, count(*) FILTER (WHERE status = 'exhausted') AS exhausted,
  sum(attempts) AS attempts, min(requested_at) AS first_request, max(requested_at) AS last_request
FROM fetch_results GROUP BY run_id, province_name
