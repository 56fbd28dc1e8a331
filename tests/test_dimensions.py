"""Airline and airport dimensions, nearest stations and station fallback."""

from __future__ import annotations

import datetime as dt
import math
import random

from flightlens.operators import dimensions
from flightlens.sources.tables import STATION_HOURLY_TYPES, ddl


def test_clean_airlines_keeps_last_line(spark):
    lookup = spark.createDataFrame([(1, "ZZ", "Old Air (1990 - 1999)"), (2, "ZZ", "New Air (2000 - )"),
                                    (3, "zz", "Lower Case Air")], "line_no long, Code string, Description string")
    got = {r.Code: r.Description for r in dimensions.clean_airlines(lookup).collect()}
    assert got == {"ZZ": "New Air", "zz": "Lower Case Air"}


def registry_line(code, lat, lon, country="USA"):
    """A made-up registry line with 16 colon-separated fields."""
    return f"KX{code}:{code}:TEST FIELD:TESTTOWN:{country}:0:0:0:N:0:0:0:W:10:{lat}:{lon}"


def test_clean_airports_sums_duplicates_and_patches(spark):
    lines = [registry_line("AAA", "0.000", "0.000"), registry_line("AAA", "40.000", "-70.000"),
             registry_line("BBB", "30.0", "-80.0"), registry_line("BBB", "30.0", "-80.0"),
             registry_line("ABY", "1.0", "1.0"), registry_line("FOR", "1.0", "1.0", country="CANADA"),
             registry_line("N/A", "1.0", "1.0"), "BROKEN:LINE", ""]
    reg = spark.createDataFrame(list(enumerate(lines)), "line_no long, record string")
    got = {r.IATA_code: (r.Latitude, r.Longitude) for r in dimensions.clean_airports(reg).collect()}
    assert got == {"AAA": (40.0, -70.0), "BBB": (60.0, -160.0), "ABY": (36.0, -86.0)}


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    x = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))


def test_nearest_stations_match_brute_force(spark):
    rnd = random.Random(7)
    airports = [(f"A{i:02d}", rnd.uniform(-60, 70), rnd.uniform(-180, 180)) for i in range(25)]
    airports.append(("POL", 89.9, 10.0))
    stations = [(f"S{i:03d}", rnd.uniform(-60, 70), rnd.uniform(-180, 180)) for i in range(200)]
    stations += [("T001", airports[0][1] + 0.01, airports[0][2]), ("T000", airports[0][1] + 0.01, airports[0][2])]
    stations.append(("NUL", None, None))
    a_df = spark.createDataFrame(airports, "IATA_code string, Latitude double, Longitude double")
    s_df = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    got = {}
    for r in dimensions.nearest_stations(a_df, s_df, k=5).collect():
        got.setdefault(r.IATA_code, []).append((r.rank, r.station_id, r.distance_km))
    for code, lat, lon in airports:
        want = sorted((haversine((lat, lon), (sl, so)), sid) for sid, sl, so in stations if sl is not None)[:5]
        ranked = sorted(got[code])
        assert [s for _, s, _ in ranked] == [s for _, s in want]
        assert all(abs(d - w[0]) < 1e-6 for (_, _, d), w in zip(ranked, want))
    assert [s for _, s, _ in sorted(got["A00"])][:2] == ["T000", "T001"]


def test_station_fallback_skips_stations_without_rows(spark):
    cands = spark.createDataFrame([("AAA", 1, "S1", 1.0), ("AAA", 2, "S2", 2.0), ("BBB", 1, "S1", 1.0)],
                                  "IATA_code string, rank int, station_id string, distance_km double")
    obs = spark.createDataFrame([("S2", dt.datetime(2024, 1, 10, 5)) + (None,) * 11,
                                 ("S2", dt.datetime(2024, 1, 31, 22)) + (None,) * 11,
                                 ("S1", dt.datetime(2024, 2, 10, 0)) + (None,) * 11],
                                ddl(STATION_HOURLY_TYPES))
    rows = dimensions.airport_observations(cands, obs).collect()
    assert sorted((r.IATA_code, r.period, r.time.month, r.time.day) for r in rows) == [
        ("AAA", 202401, 1, 10), ("AAA", 202401, 1, 31), ("AAA", 202402, 2, 10), ("BBB", 202402, 2, 10)]
    airports = spark.createDataFrame([("AAA",), ("BBB",)], "IATA_code string")
    report = {(r.IATA_code, r.period): (r.chosen_rank, r.station_id, r.rows)
              for r in dimensions.station_fallback_report(airports, cands, obs).collect()}
    assert report == {("AAA", 202401): (2, "S2", 2), ("AAA", 202402): (1, "S1", 1),
                      ("BBB", 202401): (None, None, 0), ("BBB", 202402): (1, "S1", 1)}


def test_positions_show_stations_chosen_by_summed_coordinates(spark):
    lines = [registry_line("AAA", "0.000", "0.000"), registry_line("AAA", "40.000", "-70.000"),
             registry_line("BBB", "30.0", "-80.0"), registry_line("BBB", "31.0", "-80.0"),
             registry_line("ABY", "0.0", "0.0"), registry_line("NIL", "x", "1.0"), registry_line("FOR", "1", "1", "PERU")]
    reg = spark.createDataFrame(list(enumerate(lines)), "line_no long, record string")
    stations = spark.createDataFrame([("S1", 40.0, -71.0), ("S2", 30.0, -80.0), ("S3", 61.0, -160.0), ("S4", 36.0, -86.0)],
                                     "station_id string, latitude double, longitude double")
    got = {r.IATA_code: r for r in dimensions.airport_positions(reg, stations).collect()}
    assert {code: (r.records, r.Latitude, r.Longitude, r.station_id, r.used_station_id, r.station_wrong)
            for code, r in got.items()} == {
        "AAA": (2, 40.0, -70.0, "S1", "S1", False), "BBB": (2, 30.0, -80.0, "S2", "S3", True),
        "ABY": (1, 36.0, -86.0, "S4", "S4", False), "NIL": (1, None, None, None, got["NIL"].used_station_id, None)}
    assert abs(got["AAA"].distance_km - haversine((40.0, -70.0), (40.0, -71.0))) < 1e-6
