-- Valid answers whose hours or days do not cover the requested block.
WITH ok AS (SELECT * FROM fetch_results WHERE status = 'ok'),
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
v AS (SELECT * FROM vd WHERE verdict = 'valid'),
hrs AS (SELECT fetch_id, CASE WHEN regexp_full_match(trim(x), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(trim(x), 'T', ' ') AS TIMESTAMP) END AS t
        FROM (SELECT fetch_id, unnest(CAST(json_extract(h, '$.time') AS VARCHAR[])) AS x FROM v)),
hs AS (SELECT v.fetch_id,
         count(DISTINCT t) FILTER (WHERE CAST(t AS DATE) BETWEEN v.block_start AND v.block_end) AS hours,
         count(t) FILTER (WHERE NOT (CAST(t AS DATE) BETWEEN v.block_start AND v.block_end)) AS outside
       FROM v LEFT JOIN hrs ON hrs.fetch_id = v.fetch_id GROUP BY v.fetch_id),
dys AS (SELECT fetch_id, TRY_CAST(x AS DATE) AS day
        FROM (SELECT fetch_id, unnest(CAST(json_extract(d, '$.time') AS VARCHAR[])) AS x FROM v)
        WHERE regexp_full_match(trim(x), '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
bd AS (SELECT fetch_id, CAST(unnest(generate_series(block_start, block_end, INTERVAL 1 DAY)) AS DATE) AS day FROM v),
md AS (SELECT bd.fetch_id, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dys WHERE dys.fetch_id = bd.fetch_id AND dys.day = bd.day)) AS missing_days
       FROM bd GROUP BY bd.fetch_id),
out AS (SELECT v.fetch_id, v.province_name, v.block_start, v.block_end,
          CAST(24 * (v.block_end - v.block_start + 1) AS BIGINT) AS expected_hours,
          coalesce(hs.hours, 0) AS hours, coalesce(hs.outside, 0) AS outside, coalesce(md.missing_days, 0) AS missing_days
        FROM v LEFT JOIN hs ON hs.fetch_id = v.fetch_id LEFT JOIN md ON md.fetch_id = v.fetch_id)
SELECT * FROM out WHERE hours < expected_hours OR outside > 0 OR missing_days > 0
