-- Mart objects and row counts over the history merged with the committed valid answers.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations),
ok AS (SELECT * FROM fetch_results WHERE status = 'ok'),
p AS (SELECT *, payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' AS is_obj FROM ok),
s AS (SELECT *, CASE WHEN is_obj THEN json_extract(payload, '$.hourly') END AS h,
                CASE WHEN is_obj THEN json_extract(payload, '$.daily') END AS d FROM p),
n AS (SELECT *, CASE WHEN json_type(h) = 'OBJECT' AND json_type(h, '$.time') = 'ARRAY' THEN json_array_length(h, '$.time') END AS hn,
                CASE WHEN json_type(d) = 'OBJECT' AND json_type(d, '$.time') = 'ARRAY' THEN json_array_length(d, '$.time') END AS dn
      FROM s),
vd AS (SELECT *, CASE
    WHEN NOT is_obj THEN 'unparseable'
    WHEN json_type(h) IS DISTINCT FROM 'OBJECT' OR json_type(d) IS DISTINCT FROM 'OBJECT' OR hn IS NULL OR dn IS NULL THEN 'missing_section'
    WHEN coalesce(list_bool_or(list_transform(json_keys(h), lambda k: json_type(h, '$."' || k || '"') = 'ARRAY'
              AND json_array_length(h, '$."' || k || '"') <> hn)), false)
      OR coalesce(list_bool_or(list_transform(json_keys(d), lambda k: json_type(d, '$."' || k || '"') = 'ARRAY'
              AND json_array_length(d, '$."' || k || '"') <> dn)), false) THEN 'ragged'
    WHEN hn = 0 THEN 'empty' ELSE 'valid' END AS verdict FROM n),
st AS (SELECT run_id, province_name, min((requested_at, fetch_id)) AS stop
       FROM fetch_results WHERE status = 'exhausted' GROUP BY 1, 2),
cm AS (SELECT vd.* FROM vd LEFT JOIN st ON vd.run_id = st.run_id AND vd.province_name = st.province_name
       WHERE vd.verdict IN ('valid', 'empty') AND (st.stop IS NULL OR (vd.requested_at, vd.fetch_id) < st.stop)),
raw_inc AS (SELECT fetch_id, run_id, province_name, requested_at,
              unnest(CAST(json_extract(h, '$.time') AS VARCHAR[])) AS x,
              generate_subscripts(CAST(json_extract(h, '$.time') AS VARCHAR[]), 1) - 1 AS pos
            FROM cm),
inc AS (SELECT fetch_id, run_id, province_name, requested_at, pos, CASE WHEN regexp_full_match(trim(x), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(trim(x), 'T', ' ') AS TIMESTAMP) END AS ts FROM raw_inc),
hist AS (SELECT province_name, ts, min(ingest_seq) AS seq FROM v WHERE ts IS NOT NULL GROUP BY 1, 2),
keys AS (SELECT province_name, ts FROM hist UNION SELECT province_name, ts FROM inc WHERE ts IS NOT NULL),
days AS (SELECT DISTINCT province_name, CAST(ts AS DATE) AS d FROM keys)
SELECT 'raw_climate' AS object, (SELECT count(*) FROM keys) AS row_count
UNION ALL SELECT 'location_dim', (SELECT count(DISTINCT province_name) FROM keys)
UNION ALL SELECT 'date_dim', (SELECT count(DISTINCT d) FROM days)
UNION ALL SELECT 'climate_daily_facts', (SELECT count(*) FROM days)
UNION ALL SELECT 'climate_monthly_summary', (SELECT count(*) FROM (SELECT DISTINCT year(d), month(d), province_name FROM days))
UNION ALL SELECT 'temperature_trends', (SELECT count(*) FROM days)
UNION ALL SELECT 'rainfall_patterns', (SELECT count(*) FROM (SELECT DISTINCT year(d), month(d), province_name FROM days))
