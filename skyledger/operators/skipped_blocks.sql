-- Requests that added no hours, with the first reason that applies.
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
st AS (SELECT run_id, province_name, min((requested_at, fetch_id)) AS stop
       FROM fetch_results WHERE status = 'exhausted' GROUP BY 1, 2),
o AS (SELECT f.*, f.status = 'ok' AND (st.stop IS NULL OR (f.requested_at, f.fetch_id) < st.stop) AS committed, vd.verdict
      FROM fetch_results f LEFT JOIN st ON f.run_id = st.run_id AND f.province_name = st.province_name
      LEFT JOIN vd ON f.fetch_id = vd.fetch_id),
r AS (SELECT fetch_id, run_id, province_name, block_start, block_end, CASE
        WHEN status = 'skipped' THEN 'skipped'
        WHEN status = 'exhausted' THEN 'exhausted'
        WHEN status = 'ok' AND NOT committed THEN 'after_exhausted'
        WHEN committed AND verdict NOT IN ('valid', 'empty') THEN 'rejected'
        WHEN committed AND verdict = 'empty' THEN 'empty' END AS reason FROM o)
SELECT * FROM r WHERE reason IS NOT NULL
