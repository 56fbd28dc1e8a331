"""Column functions on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightlens.functions.calendar import federal_holidays, is_holiday
from flightlens.functions.clock import hhmm_to_timestamp
from flightlens.functions.text import strip_year_suffix
from flightlens.functions.weather_codes import condition_of, extreme_of, forecast_condition_of


def test_holiday_calendar_rule():
    days = federal_holidays()
    assert len(days) == 309
    assert dt.date(2021, 7, 5) in days and dt.date(2021, 7, 4) not in days
    assert dt.date(2021, 12, 31) in days
    assert dt.date(1999, 11, 25) not in days
    for d in ["2023-11-10", "2023-11-23", "2023-12-25", "2024-01-01", "2024-01-15", "2024-02-19"]:
        assert dt.date.fromisoformat(d) in days


def test_is_holiday_column(spark):
    df = spark.createDataFrame([(dt.date(2021, 7, 4),), (dt.date(2021, 7, 5),), (None,)], "d date")
    got = [r[0] for r in df.select(is_holiday(F.col("d"))).collect()]
    assert got == [False, True, False]


def test_strip_year_suffix(spark):
    rows = [("Old Air (1990 - 1999)",), ("New Air (2000 - )",), ("A Air  (1972 - ) ",),
            ("B Co. (1967 - ) (merged)",), ("C Air (1999 no close",), ("Plain",)]
    df = spark.createDataFrame(rows, "n string")
    got = [r[0] for r in df.select(strip_year_suffix(F.col("n"))).collect()]
    assert got == ["Old Air", "New Air", "A Air ", "B Co.", "C Air (1999 no close", "Plain"]


def test_hhmm_to_timestamp(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15), 5), (dt.date(2024, 1, 15), 2359),
                                (dt.date(2024, 1, 15), 2400), (dt.date(2024, 1, 15), 130)], "d date, t int")
    got = [r[0] for r in df.select(hhmm_to_timestamp(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 15, 0, 5), dt.datetime(2024, 1, 15, 23, 59), None,
                   dt.datetime(2024, 1, 15, 1, 30)]


def test_weather_code_decoding(spark):
    df = spark.createDataFrame([(25.0,), (99.0,), (1.5,), (None,), (4.0,)], "c double")
    got = [tuple(r) for r in df.select(condition_of(F.col("c")), extreme_of(F.col("c"))).collect()]
    assert got == [("Thunderstorm", True), (None, None), (None, None), (None, None), ("Overcast", False)]


def test_forecast_condition_crosswalk(spark):
    df = spark.createDataFrame([(800,), (804,), (531,), (999,)], "i long")
    got = [r[0] for r in df.select(forecast_condition_of(F.col("i"))).collect()]
    assert got == ["Clear", "Overcast", "Heavy Rain Shower", None]


def test_holiday_expression_matches_calendar(spark):
    df = spark.sql("SELECT explode(sequence(DATE'1999-06-01', DATE'2030-06-30', INTERVAL 1 DAY)) AS d")
    got = {r.d for r in df.filter(is_holiday(F.col("d"))).collect()}
    assert got == set(federal_holidays(1999, 2031, dt.date(1999, 6, 1), dt.date(2030, 6, 30)))

