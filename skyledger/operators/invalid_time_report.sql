-- Rows, invalid rows and blank rows per place.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations)
SELECT province_name, count(*) AS total_rows, count(*) FILTER (WHERE ts IS NULL) AS invalid_rows,
       count(*) FILTER (WHERE obs_time IS NULL OR regexp_full_match(obs_time, '\s*')) AS blank_rows
FROM v GROUP BY province_name
