"""The repaired weather archive and the drift of model inputs, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from flightlens.operators import archive, drift
from flightlens.plans import inputs, reporting, weather
from flightlens.sources.tables import AIRPORT_WEATHER_TYPES, STATION_HOURLY_TYPES, WEATHER_MEASURES, ddl

START = dt.datetime(2024, 1, 31, 20)


def made_up_hours(rnd, keys, rows):
    """Random weather rows, many of them null or repeated."""
    return [(rnd.choice(keys), START + dt.timedelta(minutes=rnd.choice([0, 0, 30]), hours=rnd.randrange(12)))
            + tuple(rnd.choice([None, None, 0.0, float(rnd.randrange(-9, 9))]) for _ in WEATHER_MEASURES)
            for _ in range(rows)]


def test_archive_matches_a_plain_search(spark):
    rnd = random.Random(3)
    feeds = [(*r, 202401 + i % 2) for i, r in enumerate(made_up_hours(rnd, ["AAA", "BBB"], 14))]
    observed = made_up_hours(rnd, ["S1", "S2", "S3"], 40)
    observed += [("S1", START - dt.timedelta(days=1)) + (1.0,) * len(WEATHER_MEASURES)]
    near = [("AAA", 1, "S2"), ("AAA", 2, "S1"), ("CCC", 1, "S3"), ("CCC", 2, "S2"), ("NIL", 1, "S1")]
    airports = [("AAA", 1.0, 1.0), ("CCC", 0.0, 5.0), ("NIL", 0.0, 0.0)]
    found = archive.repair_weather(
        spark.createDataFrame(feeds, ddl(AIRPORT_WEATHER_TYPES)),
        spark.createDataFrame(airports, "IATA_code string, Latitude double, Longitude double"),
        spark.createDataFrame([(*n, 1.0) for n in near], "IATA_code string, rank int, station_id string, distance_km double"),
        spark.createDataFrame(observed, ddl(STATION_HOURLY_TYPES))).collect()

    def largest(rows, key, hour, measure):
        at = 2 + WEATHER_MEASURES.index(measure)
        return max((r[at] for r in rows if r[0] == key and r[1].replace(minute=0) == hour and r[at] is not None), default=None)

    hours = sorted(r[1].replace(minute=0) for r in feeds)
    expected = {}
    for step in range(int((hours[-1] - hours[0]).total_seconds() // 3600) + 1):
        hour = hours[0] + dt.timedelta(hours=step)
        for code in ("AAA", "BBB", "CCC"):
            values, lent = [], 0
            for measure in archive.ARCHIVE_MEASURES:
                value = largest(feeds, code, hour, measure)
                if value is None:
                    value = next((v for c, _, s in near if c == code
                                  for v in [largest(observed, s, hour, measure)] if v is not None), None)
                    lent += value is not None
                values.append(value)
            expected[code, hour] = (*values, lent)
    assert len(found) == len(expected)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected


def test_archive_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], ddl(AIRPORT_WEATHER_TYPES))
    airports = spark.createDataFrame([("AAA", 1.0, 1.0)], "IATA_code string, Latitude double, Longitude double")
    near = spark.createDataFrame([("AAA", 1, "S1", 1.0)], "IATA_code string, rank int, station_id string, distance_km double")
    observed = spark.createDataFrame(made_up_hours(random.Random(1), ["S1"], 5), ddl(STATION_HOURLY_TYPES))
    assert archive.repair_weather(none, airports, near, observed).isEmpty()


def test_archive_is_written_by_month(spark, sf0001, tmp_path):
    rows = weather.write_repaired_archive(spark, sf0001, str(tmp_path / "archive"))
    feeds = inputs.tables.airport_weather(spark, sf0001)
    first, last = feeds.agg(F.min("time"), F.max("time")).first()
    hours = int((last.replace(minute=0) - first.replace(minute=0)).total_seconds() // 3600) + 1
    assert rows.count() == hours * rows.select("Airport").distinct().count()
    assert rows.select("Airport", "Timestamp").distinct().count() == rows.count()
    assert (tmp_path / "archive" / f"month={first:%Y%m}").exists()


def test_drift_of_small_columns(spark):
    rows = [(2023, 12, 1.0, "a"), (2024, 1, 1.0, "a"), (2024, 1, 2.0, "b"), (2024, 1, 3.0, None),
            (2024, 2, 2.0, "b"), (2024, 2, 3.0, "c")]
    flights = spark.createDataFrame(rows, "Year long, Month long, n double, t string")
    # Texts: |1/2 - 0| + |1/4 - 1/2| + |1/4 - 0| + |0 - 1/2|, halved.
    found = {r.column: tuple(r)[1:] for r in drift.input_drift(flights, ["n"], ["t"]).collect()}
    assert found == {"n": (4, 2, 0.5), "t": (4, 2, 0.75)}
    one_month = drift.input_drift(flights.where("Month = 2"), ["n"], ["t"]).collect()
    assert {tuple(r)[1:] for r in one_month} == {(0, 2, None)}
    assert {tuple(r)[1:] for r in drift.input_drift(flights.limit(0), ["n"], ["t"]).collect()} == {(0, 0, None)}


def test_drift_of_all_inputs_matches_a_plain_comparison(spark, sf0001):
    flights = inputs.dashboard(spark, sf0001).toPandas()
    month = flights.Year * 100 + flights.Month
    late, earlier = flights[month == month.max()], flights[month < month.max()]
    found = reporting.model_input_drift(spark, sf0001).collect()
    assert [r.column for r in found if r.drift is None] == [] and len(found) == 25
    for r in found:
        shares = [part[r.column].value_counts(normalize=True) for part in (earlier, late)]
        gaps = shares[0].sub(shares[1], fill_value=0).sort_index()
        expected = gaps.abs().sum() / 2 if r.column in drift.TEXTS else gaps.cumsum().abs().max()
        assert abs(r.drift - expected) < 1e-9 and (r.earlier_rows, r.latest_rows) == (len(earlier), len(late))
