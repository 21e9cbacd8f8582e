-- The deduplicated history as interchange rows: labelled columns, the time as text.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN TRY_CAST(replace(regexp_replace(obs_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts FROM observations AS o(ingest_seq, province_name, condition_code, daily_condition_code)),
f AS (SELECT *, row_number() OVER (PARTITION BY province_name, ts ORDER BY ingest_seq) AS rn
      FROM v WHERE ts IS NOT NULL)
SELECT
  province_name AS "Tinh_thanh",
  condition_code AS "Mã thời tiết",
  daily_condition_code AS "Mã thời tiết ngày",
  temperature_2m AS "Nhiệt độ (°C)",
  relative_humidity_2m AS "Độ ẩm tương đối (%)",
  dew_point_2m AS "Điểm sương (°C)",
  apparent_temperature AS "Nhiệt độ cảm nhận (°C)",
  pressure_msl AS "Áp suất mực biển (hPa)",
  surface_pressure AS "Áp suất bề mặt (hPa)",
  precipitation AS "Lượng mưa (mm)",
  cloud_cover AS "Độ phủ mây (%)",
  cloud_cover_low AS "Mây thấp (%)",
  cloud_cover_mid AS "Mây trung (%)",
  cloud_cover_high AS "Mây cao (%)",
  wind_speed_10m AS "Tốc độ gió 10m (m/s)",
  wind_speed_100m AS "Tốc độ gió 100m (m/s)",
  wind_direction_10m AS "Hướng gió 10m (°)",
  wind_direction_100m AS "Hướng gió 100m (°)",
  wind_gusts_10m AS "Tốc độ gió giật 10m (m/s)",
  shortwave_radiation AS "Bức xạ ngắn (W/m2)",
  sunshine_duration AS "Thời gian nắng (s)",
  et0_fao_evapotranspiration AS "Bốc hơi tham chiếu FAO giờ (mm)",
  vapour_pressure_deficit AS "Thiếu hụt áp suất hơi (kPa)",
  daily_temperature_2m_max AS "Nhiệt độ tối đa ngày (°C)",
  daily_temperature_2m_min AS "Nhiệt độ tối thiểu ngày (°C)",
  daily_temperature_2m_mean AS "Nhiệt độ trung bình ngày (°C)",
  daily_apparent_temperature_max AS "Nhiệt độ cảm nhận tối đa ngày (°C)",
  daily_apparent_temperature_min AS "Nhiệt độ cảm nhận tối thiểu ngày (°C)",
  daily_apparent_temperature_mean AS "Nhiệt độ cảm nhận trung bình ngày (°C)",
  daily_precipitation_sum AS "Tổng lượng mưa ngày (mm)",
  daily_precipitation_hours AS "Số giờ có mưa (h)",
  daily_daylight_duration AS "Thời lượng ban ngày (s)",
  daily_sunshine_duration AS "Tổng thời gian nắng ngày (s)",
  daily_shortwave_radiation_sum AS "Tổng bức xạ ngắn ngày (W/m2)",
  daily_wind_speed_10m_max AS "Tốc độ gió 10m tối đa ngày (m/s)",
  daily_wind_gusts_10m_max AS "Tốc độ gió giật 10m tối đa ngày (m/s)",
  daily_wind_direction_10m_dominant AS "Hướng gió ưu thế 10m (°)",
  daily_relative_humidity_2m_mean AS "Độ ẩm trung bình ngày (%)",
  daily_dew_point_2m_mean AS "Điểm sương trung bình ngày (°C)",
  daily_cloud_cover_mean AS "Mây trung bình (%)",
  daily_surface_pressure_mean AS "Áp suất bề mặt trung bình (hPa)",
  daily_et0_fao_evapotranspiration AS "Bốc hơi tham chiếu FAO ngày (mm)",
  daily_sunrise AS "Giờ mặt trời mọc",
  daily_sunset AS "Giờ mặt trời lặn",
  strftime(ts, '%Y-%m-%d %H:%M:%S') AS "Datetime"
FROM f WHERE rn = 1
