-- Relational type of each of the 45 interchange columns, from all rows.
SELECT CAST(1 AS INTEGER) AS position, 'province_name' AS column_name, (SELECT CASE WHEN coalesce(bool_and(NOT (province_name IS NOT NULL AND province_name <> '') OR regexp_full_match(province_name, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')), true) THEN 'NUMERIC' WHEN coalesce(bool_and(NOT (province_name IS NOT NULL AND province_name <> '') OR (regexp_full_match(trim(province_name), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') AND TRY_CAST(replace(trim(province_name), 'T', ' ') AS TIMESTAMP) IS NOT NULL)), true) THEN 'TIMESTAMP' ELSE 'TEXT' END FROM observations) AS sql_type
UNION ALL SELECT CAST(2 AS INTEGER) AS position, 'condition_code' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(3 AS INTEGER) AS position, 'daily_condition_code' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(4 AS INTEGER) AS position, 'temperature_2m' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(5 AS INTEGER) AS position, 'relative_humidity_2m' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(6 AS INTEGER) AS position, 'dew_point_2m' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(7 AS INTEGER) AS position, 'apparent_temperature' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(8 AS INTEGER) AS position, 'pressure_msl' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(9 AS INTEGER) AS position, 'surface_pressure' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(10 AS INTEGER) AS position, 'precipitation' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(11 AS INTEGER) AS position, 'cloud_cover' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(12 AS INTEGER) AS position, 'cloud_cover_low' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(13 AS INTEGER) AS position, 'cloud_cover_mid' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(14 AS INTEGER) AS position, 'cloud_cover_high' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(15 AS INTEGER) AS position, 'wind_speed_10m' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(16 AS INTEGER) AS position, 'wind_speed_100m' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(17 AS INTEGER) AS position, 'wind_direction_10m' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(18 AS INTEGER) AS position, 'wind_direction_100m' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(19 AS INTEGER) AS position, 'wind_gusts_10m' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(20 AS INTEGER) AS position, 'shortwave_radiation' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(21 AS INTEGER) AS position, 'sunshine_duration' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(22 AS INTEGER) AS position, 'et0_fao_evapotranspiration' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(23 AS INTEGER) AS position, 'vapour_pressure_deficit' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(24 AS INTEGER) AS position, 'daily_temperature_2m_max' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(25 AS INTEGER) AS position, 'daily_temperature_2m_min' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(26 AS INTEGER) AS position, 'daily_temperature_2m_mean' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(27 AS INTEGER) AS position, 'daily_apparent_temperature_max' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(28 AS INTEGER) AS position, 'daily_apparent_temperature_min' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(29 AS INTEGER) AS position, 'daily_apparent_temperature_mean' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(30 AS INTEGER) AS position, 'daily_precipitation_sum' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(31 AS INTEGER) AS position, 'daily_precipitation_hours' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(32 AS INTEGER) AS position, 'daily_daylight_duration' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(33 AS INTEGER) AS position, 'daily_sunshine_duration' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(34 AS INTEGER) AS position, 'daily_shortwave_radiation_sum' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(35 AS INTEGER) AS position, 'daily_wind_speed_10m_max' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(36 AS INTEGER) AS position, 'daily_wind_gusts_10m_max' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(37 AS INTEGER) AS position, 'daily_wind_direction_10m_dominant' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(38 AS INTEGER) AS position, 'daily_relative_humidity_2m_mean' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(39 AS INTEGER) AS position, 'daily_dew_point_2m_mean' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(40 AS INTEGER) AS position, 'daily_cloud_cover_mean' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(41 AS INTEGER) AS position, 'daily_surface_pressure_mean' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(42 AS INTEGER) AS position, 'daily_et0_fao_evapotranspiration' AS column_name, 'NUMERIC' AS sql_type
UNION ALL SELECT CAST(43 AS INTEGER) AS position, 'daily_sunrise' AS column_name, (SELECT CASE WHEN coalesce(bool_and(NOT (daily_sunrise IS NOT NULL AND daily_sunrise <> '') OR regexp_full_match(daily_sunrise, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')), true) THEN 'NUMERIC' WHEN coalesce(bool_and(NOT (daily_sunrise IS NOT NULL AND daily_sunrise <> '') OR (regexp_full_match(trim(daily_sunrise), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') AND TRY_CAST(replace(trim(daily_sunrise), 'T', ' ') AS TIMESTAMP) IS NOT NULL)), true) THEN 'TIMESTAMP' ELSE 'TEXT' END FROM observations) AS sql_type
UNION ALL SELECT CAST(44 AS INTEGER) AS position, 'daily_sunset' AS column_name, (SELECT CASE WHEN coalesce(bool_and(NOT (daily_sunset IS NOT NULL AND daily_sunset <> '') OR regexp_full_match(daily_sunset, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')), true) THEN 'NUMERIC' WHEN coalesce(bool_and(NOT (daily_sunset IS NOT NULL AND daily_sunset <> '') OR (regexp_full_match(trim(daily_sunset), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') AND TRY_CAST(replace(trim(daily_sunset), 'T', ' ') AS TIMESTAMP) IS NOT NULL)), true) THEN 'TIMESTAMP' ELSE 'TEXT' END FROM observations) AS sql_type
UNION ALL SELECT CAST(45 AS INTEGER) AS position, 'ts' AS column_name, (SELECT CASE WHEN coalesce(bool_and(NOT (obs_time IS NOT NULL AND obs_time <> '') OR regexp_full_match(obs_time, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')), true) THEN 'NUMERIC' WHEN coalesce(bool_and(NOT (obs_time IS NOT NULL AND obs_time <> '') OR (regexp_full_match(trim(obs_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') AND TRY_CAST(replace(trim(obs_time), 'T', ' ') AS TIMESTAMP) IS NOT NULL)), true) THEN 'TIMESTAMP' ELSE 'TEXT' END FROM observations) AS sql_type
