-- Repeated place-hours whose later copies differ from the first arrival.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations AS o(ingest_seq, province_name, condition_code, daily_condition_code)),
r AS (SELECT * FROM v WHERE ts IS NOT NULL),
f AS (SELECT province_name, ts, count(*) AS copies, min(ingest_seq) AS first_seq FROM r GROUP BY 1, 2 HAVING count(*) > 1),
fr AS (SELECT r.* FROM r JOIN f ON r.province_name = f.province_name AND r.ts = f.ts AND r.ingest_seq = f.first_seq)
SELECT f.province_name, f.ts, f.copies, f.first_seq,
  count(*) FILTER (WHERE r.ingest_seq <> f.first_seq AND (
    r.condition_code IS DISTINCT FROM fr.condition_code OR r.daily_condition_code IS DISTINCT FROM fr.daily_condition_code OR
    r.temperature_2m IS DISTINCT FROM fr.temperature_2m OR r.relative_humidity_2m IS DISTINCT FROM fr.relative_humidity_2m OR
    r.dew_point_2m IS DISTINCT FROM fr.dew_point_2m OR r.apparent_temperature IS DISTINCT FROM fr.apparent_temperature OR
    r.pressure_msl IS DISTINCT FROM fr.pressure_msl OR r.surface_pressure IS DISTINCT FROM fr.surface_pressure OR
    r.precipitation IS DISTINCT FROM fr.precipitation OR r.cloud_cover IS DISTINCT FROM fr.cloud_cover OR
    r.cloud_cover_low IS DISTINCT FROM fr.cloud_cover_low OR r.cloud_cover_mid IS DISTINCT FROM fr.cloud_cover_mid OR
    r.cloud_cover_high IS DISTINCT FROM fr.cloud_cover_high OR r.wind_speed_10m IS DISTINCT FROM fr.wind_speed_10m OR
    r.wind_speed_100m IS DISTINCT FROM fr.wind_speed_100m OR r.wind_direction_10m IS DISTINCT FROM fr.wind_direction_10m OR
    r.wind_direction_100m IS DISTINCT FROM fr.wind_direction_100m OR r.wind_gusts_10m IS DISTINCT FROM fr.wind_gusts_10m OR
    r.shortwave_radiation IS DISTINCT FROM fr.shortwave_radiation OR r.sunshine_duration IS DISTINCT FROM fr.sunshine_duration OR
    r.et0_fao_evapotranspiration IS DISTINCT FROM fr.et0_fao_evapotranspiration OR r.vapour_pressure_deficit IS DISTINCT FROM fr.vapour_pressure_deficit OR
    r.daily_temperature_2m_max IS DISTINCT FROM fr.daily_temperature_2m_max OR r.daily_temperature_2m_min IS DISTINCT FROM fr.daily_temperature_2m_min OR
    r.daily_temperature_2m_mean IS DISTINCT FROM fr.daily_temperature_2m_mean OR r.daily_apparent_temperature_max IS DISTINCT FROM fr.daily_apparent_temperature_max OR
    r.daily_apparent_temperature_min IS DISTINCT FROM fr.daily_apparent_temperature_min OR r.daily_apparent_temperature_mean IS DISTINCT FROM fr.daily_apparent_temperature_mean OR
    r.daily_precipitation_sum IS DISTINCT FROM fr.daily_precipitation_sum OR r.daily_precipitation_hours IS DISTINCT FROM fr.daily_precipitation_hours OR
    r.daily_daylight_duration IS DISTINCT FROM fr.daily_daylight_duration OR r.daily_sunshine_duration IS DISTINCT FROM fr.daily_sunshine_duration OR
    r.daily_shortwave_radiation_sum IS DISTINCT FROM fr.daily_shortwave_radiation_sum OR r.daily_wind_speed_10m_max IS DISTINCT FROM fr.daily_wind_speed_10m_max OR
    r.daily_wind_gusts_10m_max IS DISTINCT FROM fr.daily_wind_gusts_10m_max OR r.daily_wind_direction_10m_dominant IS DISTINCT FROM fr.daily_wind_direction_10m_dominant OR
    r.daily_relative_humidity_2m_mean IS DISTINCT FROM fr.daily_relative_humidity_2m_mean OR r.daily_dew_point_2m_mean IS DISTINCT FROM fr.daily_dew_point_2m_mean OR
    r.daily_cloud_cover_mean IS DISTINCT FROM fr.daily_cloud_cover_mean OR r.daily_surface_pressure_mean IS DISTINCT FROM fr.daily_surface_pressure_mean OR
    r.daily_et0_fao_evapotranspiration IS DISTINCT FROM fr.daily_et0_fao_evapotranspiration OR
    r.daily_sunrise IS DISTINCT FROM fr.daily_sunrise OR r.daily_sunset IS DISTINCT FROM fr.daily_sunset)) AS differing
FROM f JOIN r ON r.province_name = f.province_name AND r.ts = f.ts
JOIN fr ON fr.province_name = f.province_name AND fr.ts = f.ts
GROUP BY f.province_name, f.ts, f.copies, f.first_seq
HAVING differing > 0
