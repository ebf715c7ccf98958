"""The fixed station-file layout and field-request resolution.

A station CSV file has 125 text columns in a fixed order. Only the 16 ``Hourly*``
columns are measurements that an analysis request can select.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 125 column names of a station CSV file, in file order.
STATION_COLUMNS = [
    "STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE", "SOURCE",
    "HourlyAltimeterSetting", "HourlyDewPointTemperature", "HourlyDryBulbTemperature",
    "HourlyPrecipitation", "HourlyPresentWeatherType", "HourlyPressureChange",
    "HourlyPressureTendency", "HourlyRelativeHumidity", "HourlySkyConditions",
    "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility",
    "HourlyWetBulbTemperature", "HourlyWindDirection", "HourlyWindGustSpeed", "HourlyWindSpeed",
    "Sunrise", "Sunset",
    "DailyAverageDewPointTemperature", "DailyAverageDryBulbTemperature",
    "DailyAverageRelativeHumidity", "DailyAverageSeaLevelPressure", "DailyAverageStationPressure",
    "DailyAverageWetBulbTemperature", "DailyAverageWindSpeed", "DailyCoolingDegreeDays",
    "DailyDepartureFromNormalAverageTemperature", "DailyHeatingDegreeDays",
    "DailyMaximumDryBulbTemperature", "DailyMinimumDryBulbTemperature", "DailyPeakWindDirection",
    "DailyPeakWindSpeed", "DailyPrecipitation", "DailySnowDepth", "DailySnowfall",
    "DailySustainedWindDirection", "DailySustainedWindSpeed", "DailyWeather",
    "MonthlyAverageRH", "MonthlyDaysWithGT001Precip", "MonthlyDaysWithGT010Precip",
    "MonthlyDaysWithGT32Temp", "MonthlyDaysWithGT90Temp", "MonthlyDaysWithLT0Temp",
    "MonthlyDaysWithLT32Temp", "MonthlyDepartureFromNormalAverageTemperature",
    "MonthlyDepartureFromNormalCoolingDegreeDays", "MonthlyDepartureFromNormalHeatingDegreeDays",
    "MonthlyDepartureFromNormalMaximumTemperature", "MonthlyDepartureFromNormalMinimumTemperature",
    "MonthlyDepartureFromNormalPrecipitation", "MonthlyDewpointTemperature",
    "MonthlyGreatestPrecip", "MonthlyGreatestPrecipDate", "MonthlyGreatestSnowDepth",
    "MonthlyGreatestSnowDepthDate", "MonthlyGreatestSnowfall", "MonthlyGreatestSnowfallDate",
    "MonthlyMaxSeaLevelPressureValue", "MonthlyMaxSeaLevelPressureValueDate",
    "MonthlyMaxSeaLevelPressureValueTime", "MonthlyMaximumTemperature", "MonthlyMeanTemperature",
    "MonthlyMinSeaLevelPressureValue", "MonthlyMinSeaLevelPressureValueDate",
    "MonthlyMinSeaLevelPressureValueTime", "MonthlyMinimumTemperature", "MonthlySeaLevelPressure",
    "MonthlyStationPressure", "MonthlyTotalLiquidPrecipitation", "MonthlyTotalSnowfall",
    "MonthlyWetBulb",
    "AWND", "CDSD", "CLDD", "DSNW", "HDSD", "HTDD", "DYTS", "DYHF",
    "NormalsCoolingDegreeDay", "NormalsHeatingDegreeDay",
    "ShortDurationEndDate005", "ShortDurationEndDate010", "ShortDurationEndDate015",
    "ShortDurationEndDate020", "ShortDurationEndDate030", "ShortDurationEndDate045",
    "ShortDurationEndDate060", "ShortDurationEndDate080", "ShortDurationEndDate100",
    "ShortDurationEndDate120", "ShortDurationEndDate150", "ShortDurationEndDate180",
    "ShortDurationPrecipitationValue005", "ShortDurationPrecipitationValue010",
    "ShortDurationPrecipitationValue015", "ShortDurationPrecipitationValue020",
    "ShortDurationPrecipitationValue030", "ShortDurationPrecipitationValue045",
    "ShortDurationPrecipitationValue060", "ShortDurationPrecipitationValue080",
    "ShortDurationPrecipitationValue100", "ShortDurationPrecipitationValue120",
    "ShortDurationPrecipitationValue150", "ShortDurationPrecipitationValue180",
    "REM", "BackupDirection", "BackupDistance", "BackupDistanceUnit", "BackupElements",
    "BackupElevation", "BackupEquipment", "BackupLatitude", "BackupLongitude", "BackupName",
    "WindEquipmentChangeDate",
]

# The measurement columns a request may select: those whose name starts with 'Hourly'.
HOURLY_FIELDS = [c for c in STATION_COLUMNS if c.startswith("Hourly")]

# The request used when an analysis run names no fields.
DEFAULT_REQ_FIELDS = "WindSpeed, BulbTemperature"

# What the default request resolves to, in schema order.
DEFAULT_FIELDS = ["HourlyDryBulbTemperature", "HourlyWetBulbTemperature", "HourlyWindSpeed"]

STATION_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STATION_COLUMNS])

# The header line of a station file exactly as the download service writes it.
HEADER_LINE = ",".join(f'"{c}"' for c in STATION_COLUMNS)


class FieldRequestError(ValueError):
    """A field request that selects nothing or names a token that matches no hourly column."""


def request_tokens(req_fields: str) -> list[str]:
    """Split a field request on commas, trim spaces and drop empty tokens."""
    return [t.strip(" ") for t in req_fields.split(",") if t.strip(" ")]


def resolve_fields(req_fields: str | None = DEFAULT_REQ_FIELDS) -> list[str]:
    """Resolve a comma-separated field request to hourly columns, in schema order.

    A column is selected when its name contains any token, ignoring case. Each column
    appears once whatever the token order. A request with no token, or with a token
    that matches no hourly column, raises :class:`FieldRequestError`.
    """
    if req_fields is None:
        req_fields = DEFAULT_REQ_FIELDS
    tokens = [t.lower() for t in request_tokens(req_fields)]
    if not tokens:
        raise FieldRequestError(f"field request {req_fields!r} has no token")
    unmatched = [t for t in tokens if not any(t in f.lower() for f in HOURLY_FIELDS)]
    if unmatched:
        raise FieldRequestError(f"tokens {unmatched} match no hourly column")
    return [f for f in HOURLY_FIELDS if any(t in f.lower() for t in tokens)]


def field_label(field: str) -> str:
    """A field's map label: its column name with 'Hourly' removed."""
    return field.replace("Hourly", "")
