-- Late rows and the worst delay per place, by a running maximum in arrival order.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations),
w AS (SELECT province_name, ts, max(ts) OVER (PARTITION BY province_name ORDER BY ingest_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM v WHERE ts IS NOT NULL)
SELECT province_name, count(*) AS rows, count(*) FILTER (WHERE prev > ts) AS late_rows,
       coalesce(max(CASE WHEN prev > ts THEN CAST(floor(epoch(prev - ts) / 3600) AS BIGINT) END), 0) AS max_delay_hours
FROM w GROUP BY province_name
