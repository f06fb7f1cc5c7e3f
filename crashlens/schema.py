"""Column names, types and groupings of the incident tables.

The incident table has 46 columns. Stored tables use lower-case names with the
unit as a suffix (``distance_mi``, ``temperature_f``); raw extract files carry
the original field names (``Distance(mi)``, ``Temperature(F)``) in the same
order. Both spellings are listed here so every operator refers to one source.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (stored name, extract-file field name, Spark type), in table order.
INCIDENT_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("id", "ID", T.StringType()),
    ("source", "Source", T.StringType()),
    ("severity", "Severity", T.IntegerType()),
    ("start_time", "Start_Time", T.TimestampType()),
    ("end_time", "End_Time", T.TimestampType()),
    ("start_lat", "Start_Lat", T.DoubleType()),
    ("start_lng", "Start_Lng", T.DoubleType()),
    ("end_lat", "End_Lat", T.DoubleType()),
    ("end_lng", "End_Lng", T.DoubleType()),
    ("distance_mi", "Distance(mi)", T.DoubleType()),
    ("description", "Description", T.StringType()),
    ("street", "Street", T.StringType()),
    ("city", "City", T.StringType()),
    ("county", "County", T.StringType()),
    ("state", "State", T.StringType()),
    ("zipcode", "Zipcode", T.StringType()),
    ("country", "Country", T.StringType()),
    ("timezone", "Timezone", T.StringType()),
    ("airport_code", "Airport_Code", T.StringType()),
    ("weather_timestamp", "Weather_Timestamp", T.TimestampType()),
    ("temperature_f", "Temperature(F)", T.DoubleType()),
    ("wind_chill_f", "Wind_Chill(F)", T.DoubleType()),
    ("humidity_pct", "Humidity(%)", T.DoubleType()),
    ("pressure_in", "Pressure(in)", T.DoubleType()),
    ("visibility_mi", "Visibility(mi)", T.DoubleType()),
    ("wind_direction", "Wind_Direction", T.StringType()),
    ("wind_speed_mph", "Wind_Speed(mph)", T.DoubleType()),
    ("precipitation_in", "Precipitation(in)", T.DoubleType()),
    ("weather_condition", "Weather_Condition", T.StringType()),
    ("amenity", "Amenity", T.BooleanType()),
    ("bump", "Bump", T.BooleanType()),
    ("crossing", "Crossing", T.BooleanType()),
    ("give_way", "Give_Way", T.BooleanType()),
    ("junction", "Junction", T.BooleanType()),
    ("no_exit", "No_Exit", T.BooleanType()),
    ("railway", "Railway", T.BooleanType()),
    ("roundabout", "Roundabout", T.BooleanType()),
    ("station", "Station", T.BooleanType()),
    ("stop", "Stop", T.BooleanType()),
    ("traffic_calming", "Traffic_Calming", T.BooleanType()),
    ("traffic_signal", "Traffic_Signal", T.BooleanType()),
    ("turning_loop", "Turning_Loop", T.BooleanType()),
    ("sunrise_sunset", "Sunrise_Sunset", T.StringType()),
    ("civil_twilight", "Civil_Twilight", T.StringType()),
    ("nautical_twilight", "Nautical_Twilight", T.StringType()),
    ("astronomical_twilight", "Astronomical_Twilight", T.StringType()),
]

INCIDENT_NAMES: list[str] = [name for name, _, _ in INCIDENT_COLUMNS]
SOURCE_FIELD_NAMES: list[str] = [field for _, field, _ in INCIDENT_COLUMNS]
INCIDENT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, _, dtype in INCIDENT_COLUMNS]
)

# The change feed: delivery metadata followed by the 46 incident columns.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("op", T.StringType(), True),
    ]
    + list(INCIDENT_SCHEMA.fields)
)

# Raw extract lines, one row per line of an extract file.
CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The 13 road-feature flags, in table order.
ROAD_FLAGS: list[str] = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
]

# Numeric measurement columns of the raw table.
NUMERIC_COLUMNS: list[str] = [
    name for name, _, dtype in INCIDENT_COLUMNS
    if isinstance(dtype, (T.IntegerType, T.DoubleType))
]

# The four day/night indicators.
LIGHT_COLUMNS: list[str] = [
    "sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight",
]

# Unit-suffixed names and the plain names cleaning gives them.
UNIT_RENAMES: dict[str, str] = {
    "distance_mi": "Distance",
    "temperature_f": "Temperature",
    "wind_chill_f": "Wind_Chill",
    "humidity_pct": "Humidity",
    "pressure_in": "Pressure",
    "visibility_mi": "Visibility",
    "wind_speed_mph": "Wind_Speed",
    "precipitation_in": "Precipitation",
}
