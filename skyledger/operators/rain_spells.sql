-- Longest runs of consecutive dates of a place that are all wet or all dry.
WITH v AS (SELECT province_name, precipitation AS rain, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations),
f AS (SELECT province_name, CAST(ts AS DATE) AS d, sum(CAST(CAST(CASE WHEN rain IS NULL OR isnan(rain) THEN 0 ELSE rain END AS FLOAT) AS DOUBLE)) AS rain FROM v WHERE ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, coalesce(d - lag(d) OVER w <> 1 OR (rain > 0) <> (lag(rain) OVER w > 0), true) AS starts FROM f WINDOW w AS (PARTITION BY province_name ORDER BY d)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY province_name ORDER BY d) AS spell FROM s)
SELECT province_name, CASE WHEN bool_and(rain > 0) THEN 'wet' ELSE 'dry' END AS kind, min(d) AS spell_start, max(d) AS spell_end, count(*) AS days, sum(rain) AS total_rain
FROM n GROUP BY province_name, spell
