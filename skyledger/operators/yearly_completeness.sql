-- Distinct valid hours per place and year against 24 per day of the place's span in that year.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations),
h AS (SELECT DISTINCT province_name, ts FROM v WHERE ts IS NOT NULL),
s AS (SELECT province_name, CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day FROM h GROUP BY 1),
y AS (SELECT province_name, year(ts) AS year, count(*) AS hours FROM h GROUP BY 1, 2),
j AS (SELECT y.*, greatest(s.first_day, make_date(CAST(y.year AS BIGINT), 1, 1)) AS a,
             least(s.last_day, make_date(CAST(y.year AS BIGINT), 12, 31)) AS b FROM y JOIN s USING (province_name))
SELECT province_name, CAST(year AS BIGINT) AS year, hours, CAST(24 * (b - a + 1) AS BIGINT) AS expected_hours,
       hours / (24 * (b - a + 1)) AS completeness
FROM j
