"""Column names and types of solar readings, from the raw landed CSV to the prepared table.

Raw files carry the instrument export's header names (``Clearsky DHI``, ``Wind Speed``...). Inside the
library every column uses the table name: lower case with underscores (``clearsky_dhi``, ``wind_speed``).
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Header names of the 19 fields of a raw readings file, in file order.
RAW_HEADERS = [
    "Year", "Month", "Day", "Hour", "Minute", "Temperature",
    "Clearsky DHI", "Clearsky DNI", "Clearsky GHI", "Dew Point",
    "DHI", "DNI", "GHI", "Relative Humidity", "Solar Zenith Angle",
    "Surface Albedo", "Pressure", "Wind Speed", "Unnamed: 18",
]


def table_name(raw_header: str) -> str:
    """Table name of a raw header: lower case, runs of other characters become one underscore."""
    return re.sub(r"[^0-9a-z]+", "_", raw_header.lower()).strip("_")


RAW_TO_TABLE = {h: table_name(h) for h in RAW_HEADERS}

DATE_PARTS = ["year", "month", "day", "hour", "minute"]

# The thirteen measures, in file order.
MEASURES = [
    "temperature", "clearsky_dhi", "clearsky_dni", "clearsky_ghi", "dew_point",
    "dhi", "dni", "ghi", "relative_humidity", "solar_zenith_angle",
    "surface_albedo", "pressure", "wind_speed",
]

TRAILING_FIELD = "unnamed_18"

FIELDS = DATE_PARTS + MEASURES + [TRAILING_FIELD]

# Columns the landing area adds to every raw row: where the row came from and when it arrived.
LANDING_COLUMNS = ["site_id", "sensor_id", "source_file", "landed_at"]

# Measures the humidity study correlates relative humidity with.
HUMIDITY_FEATURES = [
    "temperature", "ghi", "dni", "dhi", "solar_zenith_angle", "wind_speed", "pressure", "surface_albedo",
]

# Measures the irradiance study correlates ghi with, by output column.
GHI_PARTNERS = ["temperature", "relative_humidity", "solar_zenith_angle", "wind_speed"]

# Nine columns that the repeated monthly analyses need.
WORKING_SET_COLUMNS = [
    "timestamp", "month", "temperature", "dhi", "dni", "ghi",
    "relative_humidity", "solar_zenith_angle", "wind_speed",
]


def _field_type(name: str) -> T.DataType:
    if name in DATE_PARTS:
        return T.IntegerType()
    if name == TRAILING_FIELD:
        return T.StringType()
    return T.DoubleType()


def raw_csv_schema() -> T.StructType:
    """Declared schema of a raw file: 19 nullable fields under their raw header names, bound by position."""
    return T.StructType([T.StructField(h, _field_type(table_name(h)), True) for h in RAW_HEADERS])


def field_schema() -> T.StructType:
    """The 19 raw fields under their table names."""
    return T.StructType([T.StructField(n, _field_type(n), True) for n in FIELDS])


def bronze_schema() -> T.StructType:
    """Landed readings: landing columns followed by the 19 raw fields."""
    landing = [
        T.StructField("site_id", T.LongType(), True),
        T.StructField("sensor_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
    return T.StructType(landing + list(field_schema().fields))


PREPARED_COLUMNS = LANDING_COLUMNS + DATE_PARTS + MEASURES + ["timestamp"]
