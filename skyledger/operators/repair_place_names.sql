-- One row per true place and hour; misspelt names count under the listed name they equal once trimmed and normalised.
WITH v AS (SELECT ingest_seq, province_name, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations),
plain AS (SELECT nfc_normalize(regexp_replace(province_name, '^\s+|\s+$', '', 'g')) AS k, min(province_name) AS meant FROM locations GROUP BY 1),
t AS (SELECT v.*, CASE WHEN province_name IN (SELECT province_name FROM locations) THEN province_name ELSE coalesce(meant, province_name) END AS place
  FROM v LEFT JOIN plain ON k = nfc_normalize(regexp_replace(province_name, '^\s+|\s+$', '', 'g')) WHERE ts IS NOT NULL)
SELECT place AS province_name, ts, min(ingest_seq) AS ingest_seq, arg_min(province_name, ingest_seq) AS original_name, count(*) AS copies
FROM t GROUP BY place, ts
