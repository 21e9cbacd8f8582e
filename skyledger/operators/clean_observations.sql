-- Rows with a readable time, missing numbers set to 0.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations AS o(ingest_seq, province_name, condition_code, daily_condition_code))
SELECT ingest_seq, province_name, coalesce(condition_code, 0) AS condition_code, coalesce(daily_condition_code, 0) AS daily_condition_code,
  CASE WHEN temperature_2m IS NULL OR isnan(temperature_2m) THEN 0 ELSE temperature_2m END AS temperature_2m, CASE WHEN relative_humidity_2m IS NULL OR isnan(relative_humidity_2m) THEN 0 ELSE relative_humidity_2m END AS relative_humidity_2m, CASE WHEN dew_point_2m IS NULL OR isnan(dew_point_2m) THEN 0 ELSE dew_point_2m END AS dew_point_2m, CASE WHEN apparent_temperature IS NULL OR isnan(apparent_temperature) THEN 0 ELSE apparent_temperature END AS apparent_temperature, CASE WHEN pressure_msl IS NULL OR isnan(pressure_msl) THEN 0 ELSE pressure_msl END AS pressure_msl, CASE WHEN surface_pressure IS NULL OR isnan(surface_pressure) THEN 0 ELSE surface_pressure END AS surface_pressure, CASE WHEN precipitation IS NULL OR isnan(precipitation) THEN 0 ELSE precipitation END AS precipitation, CASE WHEN cloud_cover IS NULL OR isnan(cloud_cover) THEN 0 ELSE cloud_cover END AS cloud_cover, CASE WHEN cloud_cover_low IS NULL OR isnan(cloud_cover_low) THEN 0 ELSE cloud_cover_low END AS cloud_cover_low, CASE WHEN cloud_cover_mid IS NULL OR isnan(cloud_cover_mid) THEN 0 ELSE cloud_cover_mid END AS cloud_cover_mid, CASE WHEN cloud_cover_high IS NULL OR isnan(cloud_cover_high) THEN 0 ELSE cloud_cover_high END AS cloud_cover_high, CASE WHEN wind_speed_10m IS NULL OR isnan(wind_speed_10m) THEN 0 ELSE wind_speed_10m END AS wind_speed_10m, CASE WHEN wind_speed_100m IS NULL OR isnan(wind_speed_100m) THEN 0 ELSE wind_speed_100m END AS wind_speed_100m, CASE WHEN wind_direction_10m IS NULL OR isnan(wind_direction_10m) THEN 0 ELSE wind_direction_10m END AS wind_direction_10m, CASE WHEN wind_direction_100m IS NULL OR isnan(wind_direction_100m) THEN 0 ELSE wind_direction_100m END AS wind_direction_100m, CASE WHEN wind_gusts_10m IS NULL OR isnan(wind_gusts_10m) THEN 0 ELSE wind_gusts_10m END AS wind_gusts_10m, CASE WHEN shortwave_radiation IS NULL OR isnan(shortwave_radiation) THEN 0 ELSE shortwave_radiation END AS shortwave_radiation, CASE WHEN sunshine_duration IS NULL OR isnan(sunshine_duration) THEN 0 ELSE sunshine_duration END AS sunshine_duration, CASE WHEN et0_fao_evapotranspiration IS NULL OR isnan(et0_fao_evapotranspiration) THEN 0 ELSE et0_fao_evapotranspiration END AS et0_fao_evapotranspiration, CASE WHEN vapour_pressure_deficit IS NULL OR isnan(vapour_pressure_deficit) THEN 0 ELSE vapour_pressure_deficit END AS vapour_pressure_deficit, CASE WHEN daily_temperature_2m_max IS NULL OR isnan(daily_temperature_2m_max) THEN 0 ELSE daily_temperature_2m_max END AS daily_temperature_2m_max, CASE WHEN daily_temperature_2m_min IS NULL OR isnan(daily_temperature_2m_min) THEN 0 ELSE daily_temperature_2m_min END AS daily_temperature_2m_min, CASE WHEN daily_temperature_2m_mean IS NULL OR isnan(daily_temperature_2m_mean) THEN 0 ELSE daily_temperature_2m_mean END AS daily_temperature_2m_mean, CASE WHEN daily_apparent_temperature_max IS NULL OR isnan(daily_apparent_temperature_max) THEN 0 ELSE daily_apparent_temperature_max END AS daily_apparent_temperature_max, CASE WHEN daily_apparent_temperature_min IS NULL OR isnan(daily_apparent_temperature_min) THEN 0 ELSE daily_apparent_temperature_min END AS daily_apparent_temperature_min, CASE WHEN daily_apparent_temperature_mean IS NULL OR isnan(daily_apparent_temperature_mean) THEN 0 ELSE daily_apparent_temperature_mean END AS daily_apparent_temperature_mean, CASE WHEN daily_precipitation_sum IS NULL OR isnan(daily_precipitation_sum) THEN 0 ELSE daily_precipitation_sum END AS daily_precipitation_sum, CASE WHEN daily_precipitation_hours IS NULL OR isnan(daily_precipitation_hours) THEN 0 ELSE daily_precipitation_hours END AS daily_precipitation_hours, CASE WHEN daily_daylight_duration IS NULL OR isnan(daily_daylight_duration) THEN 0 ELSE daily_daylight_duration END AS daily_daylight_duration, CASE WHEN daily_sunshine_duration IS NULL OR isnan(daily_sunshine_duration) THEN 0 ELSE daily_sunshine_duration END AS daily_sunshine_duration, CASE WHEN daily_shortwave_radiation_sum IS NULL OR isnan(daily_shortwave_radiation_sum) THEN 0 ELSE daily_shortwave_radiation_sum END AS daily_shortwave_radiation_sum, CASE WHEN daily_wind_speed_10m_max IS NULL OR isnan(daily_wind_speed_10m_max) THEN 0 ELSE daily_wind_speed_10m_max END AS daily_wind_speed_10m_max, CASE WHEN daily_wind_gusts_10m_max IS NULL OR isnan(daily_wind_gusts_10m_max) THEN 0 ELSE daily_wind_gusts_10m_max END AS daily_wind_gusts_10m_max, CASE WHEN daily_wind_direction_10m_dominant IS NULL OR isnan(daily_wind_direction_10m_dominant) THEN 0 ELSE daily_wind_direction_10m_dominant END AS daily_wind_direction_10m_dominant, CASE WHEN daily_relative_humidity_2m_mean IS NULL OR isnan(daily_relative_humidity_2m_mean) THEN 0 ELSE daily_relative_humidity_2m_mean END AS daily_relative_humidity_2m_mean, CASE WHEN daily_dew_point_2m_mean IS NULL OR isnan(daily_dew_point_2m_mean) THEN 0 ELSE daily_dew_point_2m_mean END AS daily_dew_point_2m_mean, CASE WHEN daily_cloud_cover_mean IS NULL OR isnan(daily_cloud_cover_mean) THEN 0 ELSE daily_cloud_cover_mean END AS daily_cloud_cover_mean, CASE WHEN daily_surface_pressure_mean IS NULL OR isnan(daily_surface_pressure_mean) THEN 0 ELSE daily_surface_pressure_mean END AS daily_surface_pressure_mean, CASE WHEN daily_et0_fao_evapotranspiration IS NULL OR isnan(daily_et0_fao_evapotranspiration) THEN 0 ELSE daily_et0_fao_evapotranspiration END AS daily_et0_fao_evapotranspiration,
  daily_sunrise, daily_sunset, ts
FROM v WHERE ts IS NOT NULL
