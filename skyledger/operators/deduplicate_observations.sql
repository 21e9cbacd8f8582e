-- First arrival and number of copies per place and valid time.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations)
SELECT province_name, ts, min(ingest_seq) AS ingest_seq, count(*) AS copies
FROM v WHERE ts IS NOT NULL GROUP BY province_name, ts
