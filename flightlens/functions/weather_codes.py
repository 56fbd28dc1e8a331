"""Weather condition codes of the hourly feeds and of the forecast service.

Both decodings are literal map expressions evaluated inside the JVM, so decoding a
column never needs a join or a shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hourly-feed condition codes 1 to 27: (code, condition name, extreme weather flag).
WEATHER_CODES: list[tuple[int, str, bool]] = [
    (1, "Clear", False),
    (2, "Fair", False),
    (3, "Cloudy", False),
    (4, "Overcast", False),
    (5, "Fog", True),
    (6, "Freezing Fog", True),
    (7, "Light Rain", False),
    (8, "Rain", False),
    (9, "Heavy Rain", True),
    (10, "Freezing Rain", True),
    (11, "Heavy Freezing Rain", True),
    (12, "Sleet", True),
    (13, "Heavy Sleet", True),
    (14, "Light Snowfall", False),
    (15, "Snowfall", True),
    (16, "Heavy Snowfall", True),
    (17, "Rain Shower", False),
    (18, "Heavy Rain Shower", True),
    (19, "Sleet Shower", True),
    (20, "Heavy Sleet Shower", True),
    (21, "Snow Shower", False),
    (22, "Heavy Snow Shower", True),
    (23, "Lightning", True),
    (24, "Hail", True),
    (25, "Thunderstorm", True),
    (26, "Heavy Thunderstorm", True),
    (27, "Storm", True),
]

# Forecast-service condition ids grouped under the hourly-feed condition names.
FORECAST_CONDITION_IDS: list[tuple[str, list[int]]] = [
    ("Clear", [800]),
    ("Fair", [801]),
    ("Cloudy", [802]),
    ("Overcast", [803, 804]),
    ("Fog", [701, 711, 721, 731, 741, 751, 761, 762]),
    ("Light Rain", [300, 310, 500]),
    ("Rain", [301, 311, 501]),
    ("Heavy Rain", [302, 312, 502, 503, 504]),
    ("Freezing Rain", [511]),
    ("Sleet", [611, 615]),
    ("Heavy Sleet", [616]),
    ("Light Snowfall", [600]),
    ("Snowfall", [601]),
    ("Heavy Snowfall", [602]),
    ("Rain Shower", [313, 321, 520, 521]),
    ("Heavy Rain Shower", [314, 522, 531]),
    ("Sleet Shower", [612]),
    ("Heavy Sleet Shower", [613]),
    ("Snow Shower", [620, 621]),
    ("Heavy Snow Shower", [622]),
    ("Thunderstorm", [200, 201, 210, 211, 221, 230, 231]),
    ("Heavy Thunderstorm", [202, 212, 232]),
    ("Storm", [771, 781]),
]

EXTREME_BY_CONDITION: dict[str, bool] = {name: extreme for _, name, extreme in WEATHER_CODES}


def _map_literal(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def condition_of(code: Column) -> Column:
    """Condition name of a numeric code; null for any value outside 1..27, fractions included."""
    m = _map_literal((float(c), name) for c, name, _ in WEATHER_CODES)
    return F.try_element_at(m, code.cast("double"))


def extreme_of(code: Column) -> Column:
    """Extreme-weather flag of a numeric code; null for unknown codes."""
    m = _map_literal((float(c), ext) for c, _, ext in WEATHER_CODES)
    return F.try_element_at(m, code.cast("double"))


def forecast_condition_of(weather_id: Column) -> Column:
    """Condition name of a forecast condition id; null for ids outside the crosswalk."""
    m = _map_literal((i, name) for name, ids in FORECAST_CONDITION_IDS for i in ids)
    return F.try_element_at(m, weather_id.cast("long"))


def extreme_of_condition(condition: Column) -> Column:
    m = _map_literal(EXTREME_BY_CONDITION.items())
    return F.try_element_at(m, condition)


def weather_code_table(spark: SparkSession) -> DataFrame:
    """The literal code table: ``Code int, WeatherCondition string, ExtremeWeather boolean``."""
    return spark.createDataFrame(
        WEATHER_CODES, "Code int, WeatherCondition string, ExtremeWeather boolean")
