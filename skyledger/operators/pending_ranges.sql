-- Date range still to fetch per listed place, as of 2026-01-01.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations),
m AS (SELECT province_name, CAST(max(ts) AS DATE) AS last_date FROM v WHERE ts IS NOT NULL GROUP BY province_name),
r AS (SELECT l.province_name, l.lat, l.lon, coalesce(CAST(m.last_date + 1 AS DATE), DATE '2000-01-01') AS range_start,
             DATE '2025-12-31' AS range_end
      FROM locations l LEFT JOIN m ON l.province_name = m.province_name)
SELECT * FROM r WHERE range_start <= range_end
