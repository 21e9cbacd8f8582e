-- Hours strictly between two known values at most six full hours apart, on the straight line through both.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations),
f AS (SELECT * FROM v WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY province_name, ts ORDER BY ingest_seq) = 1),
k AS (UNPIVOT (SELECT province_name, ts, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, pressure_msl, surface_pressure FROM f) ON temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, pressure_msl, surface_pressure INTO NAME measure VALUE x),
n AS (SELECT *, lead(ts) OVER w AS next_ts, lead(x) OVER w AS next_x FROM k WHERE NOT isnan(x) WINDOW w AS (PARTITION BY province_name, measure ORDER BY ts)),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', ts) + INTERVAL 1 HOUR, next_ts, INTERVAL 1 HOUR)) AS hour FROM n WHERE next_ts < ts + INTERVAL 9 HOUR),
g AS (SELECT *, count(*) OVER (PARTITION BY province_name, measure, ts) AS hours FROM h WHERE hour < next_ts)
SELECT province_name, hour AS ts, measure, x + (next_x - x) * (epoch(hour) - epoch(ts)) / (epoch(next_ts) - epoch(ts)) AS value FROM g WHERE hours <= 6
