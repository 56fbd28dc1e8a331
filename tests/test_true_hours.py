"""Local clocks in UTC, weather by clock time, and what follows from them, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flightlens.functions.clock import arrival_utc, local_clock, utc_of
from flightlens.operators import staging, timeseries
from flightlens.operators.peers import used_spots, with_peer_weather
from flightlens.sources import tables

NY, LA, LONDON = "America/New_York", "America/Los_Angeles", "Europe/London"


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("day, clock, place, expected", [
    ("2024-01-15", 930, NY, "2024-01-15 14:30"),
    ("2024-01-31", 2400, NY, "2024-02-01 05:00"),
    ("2024-03-10", 159, NY, "2024-03-10 06:59"),
    ("2024-03-10", 230, NY, "2024-03-10 07:30"),   # clocks skip this hour
    ("2024-03-10", 300, NY, "2024-03-10 07:00"),
    ("2023-11-05", 130, NY, "2023-11-05 05:30"),   # clocks repeat this hour
    ("2023-11-05", 200, NY, "2023-11-05 07:00"),
    ("2024-01-15", 2460, NY, None), ("2024-01-15", None, NY, None), ("2024-01-15", 930, None, None)])
def test_local_clocks(spark, zone, day, clock, place, expected):
    row = spark.createDataFrame([(dt.date.fromisoformat(day), clock, place)], "d date, c int, z string")
    got = row.select(utc_of(local_clock(F.col("d"), F.col("c")), F.col("z"))).first()[0]
    assert got == (expected and dt.datetime.fromisoformat(expected))


@pytest.mark.parametrize("departure, minutes, clock, place, expected", [
    ("2024-01-16 04:00", 320.0, 120, LA, "2024-01-16 09:20"),    # 23:00 in New York to 01:20 in Los Angeles
    ("2024-01-16 04:00", 420.0, 1100, LONDON, "2024-01-16 11:00"),
    ("2024-01-16 14:00", 60.0, 655, LA, "2024-01-16 14:55"),     # lands before its own local departure clock
    ("2024-01-31 22:00", 130.0, 2400, LONDON, "2024-02-01 00:00"),
    ("2024-03-10 05:00", 300.0, 300, LA, "2024-03-10 10:00"),    # over the hour that clocks skip
    ("2023-11-05 06:30", 180.0, 130, LA, "2023-11-05 08:30"),
    ("2024-01-16 04:00", None, 120, LA, None), (None, 60.0, 120, LA, None), ("2024-01-16 04:00", 60.0, 120, None, None)])
def test_arrival_day_fits_the_duration(spark, zone, departure, minutes, clock, place, expected):
    at = departure and dt.datetime.fromisoformat(departure)
    row = spark.createDataFrame([(at, minutes, clock, place)], "d timestamp_ntz, m double, c int, z string")
    got = row.select(arrival_utc(F.col("d"), F.col("m"), F.col("c"), F.col("z"))).first()[0]
    assert got == (expected and dt.datetime.fromisoformat(expected))


def test_shifts_see_missing_hours(spark, zone):
    draw = random.Random(7)
    start = dt.datetime(2023, 11, 30, 12)
    values = {(a, start + dt.timedelta(hours=h)): draw.choice([None, float(h)]) for a in "AB" for h in range(60) if draw.random() < 0.7}
    # Each row comes in one of two feeds, some in both.
    feed = [(a, t, v, period) for (a, t), v in values.items() for period in draw.choice([[202311], [202312], [202311, 202312]])]
    rows = spark.createDataFrame(feed, "IATA_code string, time timestamp_ntz, temp double, feed_period int").select(
        "*", *(F.lit(None).cast("double").alias(raw) for raw, _, _ in staging.WEATHER_FILL[1:]))
    found = {(r.Airport, r.Timestamp): r for r in timeseries.shifts_by_time(staging.weather_series(rows)).collect()}
    assert found.keys() == values.keys()
    filled, last = {}, {"A": 15.2, "B": 15.2}
    for key in sorted(values):
        last[key[0]] = filled[key] = last[key[0]] if values[key] is None else values[key]
    for (a, t), row in found.items():
        assert row.Temperature == filled[a, t]
        for name, hours in (("Lag2", -2), ("Lag1", -1), ("Lead1", 1), ("Lead2", 2)):
            assert row[f"Temperature{name}"] == filled.get((a, t + dt.timedelta(hours=hours)))


def test_peers_donate_by_state_and_hour(spark):
    at, later = dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 6)
    weather = spark.createDataFrame([("B", at, 1.0, "Fog"), ("C", at, 2.0, "Clear"), ("A", at, 3.0, None), ("E", at, 9.0, "Rain")],
                                    "Airport string, Timestamp timestamp_ntz, Temperature double, WeatherCondition string")
    flights = spark.createDataFrame(
        [(a, s, t) for a, s, t in [("A", "X", at), ("B", "X", at), ("B", "X", at), ("C", "X", at), ("D", "X", at), ("D", "Y", at),
                                   ("D", "X", later), ("D", "X", None)]], "airport string, state string, hour timestamp_ntz")
    full = with_peer_weather(weather, used_spots(flights, "airport", "state", "hour", None), [["Temperature"], ["WeatherCondition"]])
    found = {(r.Airport, r.State, r.Timestamp.hour): (r.Temperature, r.WeatherCondition, r.Hit) for r in full.collect()}
    assert found == {
        ("B", None, 5): (1.0, "Fog", True), ("C", None, 5): (2.0, "Clear", True), ("E", None, 5): (9.0, "Rain", True),
        ("A", "X", 5): (3.0, "Fog", True),       # its own temperature, but a peer's condition
        ("D", "X", 5): (3.0, "Fog", False),      # the lowest airport code that has each value
        ("D", "Y", 5): (None, None, False),      # no flight of that state used an airport with weather
        ("D", "X", 6): (None, None, False)}
