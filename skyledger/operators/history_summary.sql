-- Span, rows, distinct hours and days and repeated rows per place.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations)
SELECT province_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows,
       count(DISTINCT ts) AS distinct_hours, count(DISTINCT CAST(ts AS DATE)) AS distinct_days,
       count(*) - count(DISTINCT ts) AS repeated_rows
FROM v WHERE ts IS NOT NULL GROUP BY province_name
