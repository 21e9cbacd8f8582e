-- Winner of every place-hour when all accepted answers merge into the stored history.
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
acc AS (SELECT * FROM vd WHERE verdict IN ('valid', 'empty')),
raw_inc AS (SELECT fetch_id, province_name, requested_at,
              unnest(CAST(json_extract(h, '$.time') AS VARCHAR[])) AS x,
              generate_subscripts(CAST(json_extract(h, '$.time') AS VARCHAR[]), 1) - 1 AS pos
            FROM acc),
inc AS (SELECT fetch_id, province_name, requested_at, pos, CASE WHEN regexp_full_match(trim(x), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(trim(x), 'T', ' ') AS TIMESTAMP) END AS ts FROM raw_inc),
hist AS (SELECT province_name, ts, min(ingest_seq) AS seq FROM v WHERE ts IS NOT NULL GROUP BY 1, 2),
f AS (SELECT province_name, ts, arg_min(fetch_id, (requested_at, fetch_id, pos)) AS fid
      FROM inc WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(h.province_name, f.province_name) AS province_name, coalesce(h.ts, f.ts) AS ts,
       CASE WHEN h.seq IS NOT NULL THEN 'stored' ELSE 'fetched' END AS origin,
       coalesce(h.seq, f.fid) AS source_id
FROM hist h FULL OUTER JOIN f ON h.province_name = f.province_name AND h.ts = f.ts
