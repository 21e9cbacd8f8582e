-- Maximal runs of dates without a valid time inside each place's span.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations),
d AS (SELECT DISTINCT province_name, CAST(ts AS DATE) AS d FROM v WHERE ts IS NOT NULL),
n AS (SELECT province_name, d, lead(d) OVER (PARTITION BY province_name ORDER BY d) AS nd FROM d)
SELECT province_name, CAST(d + 1 AS DATE) AS gap_start, CAST(nd - 1 AS DATE) AS gap_end,
       CAST(nd - d - 1 AS BIGINT) AS gap_days
FROM n WHERE nd - d > 1
