-- Place-days with hourly temperatures outside the same row's daily extremes.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations)
SELECT province_name, CAST(ts AS DATE) AS obs_date, count(*) AS rows,
       count(*) FILTER (WHERE temperature_2m > daily_temperature_2m_max OR temperature_2m < daily_temperature_2m_min) AS violations
FROM v WHERE ts IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE temperature_2m > daily_temperature_2m_max OR temperature_2m < daily_temperature_2m_min) > 0
