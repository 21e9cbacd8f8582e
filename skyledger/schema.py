"""Column names, types and interchange labels of the climate history.

Inside Spark every column has an ASCII name: the archive service's variable
name, prefixed with ``daily_`` for the day's values that repeat on each hour.
The Vietnamese labels are applied only at the CSV and JDBC boundary.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROVINCE = "province_name"
TS = "ts"

# Hourly variables requested from the archive service, in request order.
HOURLY_DOUBLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "pressure_msl",
    "surface_pressure",
    "precipitation",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "wind_speed_10m",
    "wind_speed_100m",
    "wind_direction_10m",
    "wind_direction_100m",
    "wind_gusts_10m",
    "shortwave_radiation",
    "sunshine_duration",
    "et0_fao_evapotranspiration",
    "vapour_pressure_deficit",
]

# Daily variables requested from the archive service (without the daily_ prefix).
DAILY_DOUBLES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "apparent_temperature_mean",
    "precipitation_sum",
    "precipitation_hours",
    "daylight_duration",
    "sunshine_duration",
    "shortwave_radiation_sum",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
    "relative_humidity_2m_mean",
    "dew_point_2m_mean",
    "cloud_cover_mean",
    "surface_pressure_mean",
    "et0_fao_evapotranspiration",
]
DAILY_SUN = ["sunrise", "sunset"]

DAILY_PREFIX = "daily_"

# The archive service and the stored tables call the condition code of an hour or a day by another name.
SERVICE_CODE = "weather_code"
STORED_NAMES = {SERVICE_CODE: "condition_code", DAILY_PREFIX + SERVICE_CODE: "daily_condition_code"}

# The 41 numeric measures of a history row (2 codes, 20 hourly, 19 daily).
NUMERIC_MEASURES = (
    ["condition_code", "daily_condition_code"]
    + HOURLY_DOUBLES
    + [DAILY_PREFIX + c for c in DAILY_DOUBLES]
)
INT_MEASURES = ["condition_code", "daily_condition_code"]
DOUBLE_MEASURES = HOURLY_DOUBLES + [DAILY_PREFIX + c for c in DAILY_DOUBLES]
SUN_COLUMNS = [DAILY_PREFIX + c for c in DAILY_SUN]

# The 45 history columns in interchange order: place, both condition codes, hourly
# measures, daily measures, sunrise and sunset, and the local time last.
HISTORY_COLUMNS = [PROVINCE] + NUMERIC_MEASURES + SUN_COLUMNS + [TS]


def history_schema(time_type: T.DataType = T.TimestampNTZType()) -> T.StructType:
    """Schema of the 45-column history table; the time column may be text."""
    fields = [T.StructField(PROVINCE, T.StringType())]
    fields += [T.StructField(c, T.IntegerType()) for c in INT_MEASURES]
    fields += [T.StructField(c, T.DoubleType()) for c in DOUBLE_MEASURES]
    fields += [T.StructField(c, T.StringType()) for c in SUN_COLUMNS]
    fields.append(T.StructField(TS, time_type))
    return T.StructType(fields)


# CSV and database labels of the 45 history columns, in interchange order.
CSV_LABELS = {
    "province_name": "Tinh_thanh",
    "condition_code": "Mã thời tiết",
    "daily_condition_code": "Mã thời tiết ngày",
    "temperature_2m": "Nhiệt độ (°C)",
    "relative_humidity_2m": "Độ ẩm tương đối (%)",
    "dew_point_2m": "Điểm sương (°C)",
    "apparent_temperature": "Nhiệt độ cảm nhận (°C)",
    "pressure_msl": "Áp suất mực biển (hPa)",
    "surface_pressure": "Áp suất bề mặt (hPa)",
    "precipitation": "Lượng mưa (mm)",
    "cloud_cover": "Độ phủ mây (%)",
    "cloud_cover_low": "Mây thấp (%)",
    "cloud_cover_mid": "Mây trung (%)",
    "cloud_cover_high": "Mây cao (%)",
    "wind_speed_10m": "Tốc độ gió 10m (m/s)",
    "wind_speed_100m": "Tốc độ gió 100m (m/s)",
    "wind_direction_10m": "Hướng gió 10m (°)",
    "wind_direction_100m": "Hướng gió 100m (°)",
    "wind_gusts_10m": "Tốc độ gió giật 10m (m/s)",
    "shortwave_radiation": "Bức xạ ngắn (W/m2)",
    "sunshine_duration": "Thời gian nắng (s)",
    "et0_fao_evapotranspiration": "Bốc hơi tham chiếu FAO giờ (mm)",
    "vapour_pressure_deficit": "Thiếu hụt áp suất hơi (kPa)",
    "daily_temperature_2m_max": "Nhiệt độ tối đa ngày (°C)",
    "daily_temperature_2m_min": "Nhiệt độ tối thiểu ngày (°C)",
    "daily_temperature_2m_mean": "Nhiệt độ trung bình ngày (°C)",
    "daily_apparent_temperature_max": "Nhiệt độ cảm nhận tối đa ngày (°C)",
    "daily_apparent_temperature_min": "Nhiệt độ cảm nhận tối thiểu ngày (°C)",
    "daily_apparent_temperature_mean": "Nhiệt độ cảm nhận trung bình ngày (°C)",
    "daily_precipitation_sum": "Tổng lượng mưa ngày (mm)",
    "daily_precipitation_hours": "Số giờ có mưa (h)",
    "daily_daylight_duration": "Thời lượng ban ngày (s)",
    "daily_sunshine_duration": "Tổng thời gian nắng ngày (s)",
    "daily_shortwave_radiation_sum": "Tổng bức xạ ngắn ngày (W/m2)",
    "daily_wind_speed_10m_max": "Tốc độ gió 10m tối đa ngày (m/s)",
    "daily_wind_gusts_10m_max": "Tốc độ gió giật 10m tối đa ngày (m/s)",
    "daily_wind_direction_10m_dominant": "Hướng gió ưu thế 10m (°)",
    "daily_relative_humidity_2m_mean": "Độ ẩm trung bình ngày (%)",
    "daily_dew_point_2m_mean": "Điểm sương trung bình ngày (°C)",
    "daily_cloud_cover_mean": "Mây trung bình (%)",
    "daily_surface_pressure_mean": "Áp suất bề mặt trung bình (hPa)",
    "daily_et0_fao_evapotranspiration": "Bốc hơi tham chiếu FAO ngày (mm)",
    "daily_sunrise": "Giờ mặt trời mọc",
    "daily_sunset": "Giờ mặt trời lặn",
    "ts": "Datetime",
}
