"""Staging, forward fill, shifts, rolling frames, peer fill and reports on small rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightlens.operators import enrich, reports, staging, timeseries
from flightlens.sources.tables import AIRPORT_WEATHER_TYPES, FLIGHT_RECORD_TYPES, ddl


def weather_rows(spark, rows):
    """Rows of (airport, time, temp, coco, feed); other measures null."""
    full = []
    for airport, t, temp, coco, feed in rows:
        full.append((airport, t, temp, None, None, None, None, None, None, None, None, None, coco, feed))
    return spark.createDataFrame(full, ddl(AIRPORT_WEATHER_TYPES))


def h(day, hour, month=1):
    return dt.datetime(2024, month, day, hour)


def test_forward_fill_and_defaults(spark):
    w = weather_rows(spark, [("AAA", h(1, 0), None, 25.0, 202401), ("AAA", h(1, 1), 3.0, 99.0, 202401),
                             ("AAA", h(1, 2), None, None, 202401), ("AAA", h(1, 3), 7.0, None, 202401)])
    out = staging.stage_weather(w).orderBy("Timestamp").collect()
    assert [r.Temperature for r in out] == [15.2, 3.0, 3.0, 7.0]
    assert [r.WeatherCode for r in out] == [25.0, 99.0, 99.0, 99.0]
    assert [r.WeatherCondition for r in out] == ["Thunderstorm", None, None, None]
    assert all(r.DewPoint == 8.0 and r.Pressure == 1014.8 for r in out)


def test_repeated_hours_merge_by_largest_value(spark):
    w = weather_rows(spark, [("AAA", h(1, 0), 1.0, None, 202401), ("AAA", h(1, 0), None, 3.0, 202401),
                             ("AAA", h(1, 0), 2.0, None, 202401)])
    out = staging.stage_weather(w).collect()
    assert len(out) == 1 and out[0].Temperature == 2.0 and out[0].WeatherCode == 3.0


def test_filling_twice_changes_nothing(spark, sf0001):
    from flightlens.plans import inputs
    once = inputs.staged_weather(spark, sf0001)
    again = staging.stage_weather(once.select(
        F.col("Airport").alias("IATA_code"), F.col("Timestamp").alias("time"),
        F.col("Temperature").alias("temp"), F.col("DewPoint").alias("dwpt"),
        F.col("Humidity").alias("rhum"), F.col("Precipitation").alias("prcp"),
        F.col("WindSpeed").alias("wspd"), F.col("Pressure").alias("pres"),
        F.col("WeatherCode").alias("coco"), "feed_period"))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_shift_edges_use_edge_defaults(spark):
    w = weather_rows(spark, [("AAA", dt.datetime(2023, 12, 31, 23), 1.0, 1.0, 202401),
                             ("AAA", h(1, 0), 2.0, 1.0, 202401), ("AAA", h(1, 1), 3.0, 1.0, 202401)])
    shifted = timeseries.shift_features(timeseries.month_rows(staging.stage_weather(w)), n=2)
    out = shifted.orderBy("Timestamp").collect()
    assert [r.TemperatureLag1 for r in out] == [17.2, 2.0]
    assert [r.TemperatureLead1 for r in out] == [3.0, 17.2]
    assert [r.PressureLag2 for r in out] == [1014.1, 1014.1]


def test_rolling_frame_shrinks_at_edges(spark):
    w = weather_rows(spark, [("AAA", h(1, i), float(i + 1), 1.0, 202401) for i in range(8)])
    s = staging.stage_weather(w).withColumn("Precipitation", F.col("Temperature"))
    out = timeseries.rolling_stats(timeseries.month_rows(s)).orderBy("Timestamp").collect()
    assert out[0].TemperatureMean7 == 2.5 and out[0].PrecipitationSum7 == 10.0
    assert out[3].TemperatureMean7 == 4.0 and out[3].PrecipitationSum7 == 28.0
    assert out[0].TemperatureMin7 == 1.0 and out[7].TemperatureMax7 == 8.0


def test_extreme_features_example(spark):
    df = spark.createDataFrame([("AAA", 202401, h(1, 0), -5.0, 0.0, 10.0, 20.0, 22.0)],
                               "Airport string, feed_period int, Timestamp timestamp_ntz, TemperatureLag2 double, "
                               "TemperatureLag1 double, Temperature double, TemperatureLead1 double, TemperatureLead2 double")
    for m in ("Precipitation", "WindSpeed"):
        for s in ("Lag2", "Lag1", "", "Lead1", "Lead2"):
            df = df.withColumn(f"{m}{s}", F.lit(1.0))
    assert timeseries.extreme_features(df).first().TemperatureMaxDeviation == 15.0


def flight(**over):
    """One raw flight record; fields not given take plausible made-up values."""
    base = dict(Year=2024, Quarter=1, Month=1, DayofMonth=15, DayOfWeek=1, FlightDate=dt.date(2024, 1, 15),
                IATA_CODE_Reporting_Airline="AA", Tail_Number="N1", Flight_Number_Reporting_Airline=1,
                Origin="AAA", OriginCityName="A, ST", OriginState="ST", Dest="DDD", DestCityName="D, SX",
                DestState="SX", CRSDepTime=1000, DepTime=1005, DepDelayMinutes=5.0, DepDel15=0.0,
                TaxiOut=10.0, TaxiIn=5.0, CRSArrTime=1200, ArrTime=1210, ArrDelayMinutes=10.0, ArrDel15=0.0,
                Cancelled=0.0, CancellationCode=None, Diverted=0.0, CRSElapsedTime=120.0,
                ActualElapsedTime=125.0, AirTime=100.0, Distance=500.0, CarrierDelay=None,
                WeatherDelay=None, NASDelay=None, SecurityDelay=None, LateAircraftDelay=None,
                file_period=202401)
    base.update(over)
    return tuple(base[n] for n, _ in FLIGHT_RECORD_TYPES)


def airlines(spark):
    return spark.createDataFrame([("AA", "Made-up Air"), ("ZZ", "Unlisted Air")], "Code string, Description string")


def test_stage_flights_filters_and_types(spark):
    raw = spark.createDataFrame([flight(), flight(DepTime=None), flight(IATA_CODE_Reporting_Airline="ZZ"),
                                 flight(CRSDepTime=2400, CRSArrTime=130, Flight_Number_Reporting_Airline=2),
                                 flight(FlightDate=dt.date(2024, 1, 15), DepDel15=1.0, WeatherDelay=None)],
                                ddl(FLIGHT_RECORD_TYPES))
    out = staging.stage_flights(raw, airlines(spark)).collect()
    assert len(out) == 3
    assert out[0].AirlineName == "Made-up Air" and out[0].DepartureDelayed is False
    midnight = [r for r in out if r.ScheduledDepartureTime == 2400][0]
    assert midnight.ScheduledDepartureTimestamp is None
    assert midnight.ScheduledArrivalTimestamp == dt.datetime(2024, 1, 15, 1, 30)
    assert len(staging.STAGED_FLIGHT_COLUMNS) == 39


def test_flight_record_checks_first_reason(spark):
    raw = spark.createDataFrame([flight(), flight(DepTime=None, CRSDepTime=2500), flight(CRSDepTime=1275),
                                 flight(DayOfWeek=3), flight(file_period=202402),
                                 flight(IATA_CODE_Reporting_Airline="ZZ"),
                                 flight(IATA_CODE_Reporting_Airline="YX")], ddl(FLIGHT_RECORD_TYPES))
    got = [r.reason for r in staging.flight_record_checks(raw, airlines(spark)).collect()]
    assert got == ["missing_required", "bad_clock", "date_mismatch", "late_row", "unlisted_carrier",
                   "unknown_carrier"]


def staged_with_weather(spark, flights_rows, weather):
    staged = staging.stage_flights(spark.createDataFrame(flights_rows, ddl(FLIGHT_RECORD_TYPES)), airlines(spark))
    return enrich.build_dashboard(staged, staging.stage_weather(weather))


def test_peer_fill_takes_lowest_airport_then_default(spark):
    rows = [flight(Origin="AAA", Flight_Number_Reporting_Airline=1),
            flight(Origin="CCC", Flight_Number_Reporting_Airline=2),
            flight(Origin="BBB", Flight_Number_Reporting_Airline=3),
            flight(Origin="EEE", OriginState="QQ", Flight_Number_Reporting_Airline=4)]
    weather = weather_rows(spark, [("BBB", h(15, 10), 4.0, 1.0, 202401), ("CCC", h(15, 10), 9.0, 1.0, 202401),
                                   ("DDD", h(15, 12), 1.0, 1.0, 202401)])
    out = {r.OriginAirport: r for r in staged_with_weather(spark, rows, weather).collect()}
    assert out["AAA"].DepartureTemperature == 4.0
    assert out["CCC"].DepartureTemperature == 9.0
    assert out["EEE"].DepartureTemperature == 15.0  # 15.2 rounded
    assert out["EEE"].DepartureWeatherCondition == "Clear"
    assert len(out) == 4


def test_flights_without_weather_at_either_end_drop(spark):
    rows = [flight(Origin="XXX", Dest="YYY")]
    weather = weather_rows(spark, [("BBB", h(15, 10), 4.0, 1.0, 202401)])
    assert staged_with_weather(spark, rows, weather).isEmpty()


def test_delay_totals_example(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d), m, f, None) for d, m, f in
                                [(1, 0.0, False), (2, 10.0, False), (3, 20.0, True), (4, 45.0, True)]],
                               "FlightDate date, DepartureDelayMinutes double, DepartureDelayed boolean, x double")
    for c in enrich.CAUSE_COLUMNS:
        df = df.withColumn(c, F.lit(None).cast("double"))
    r = reports.delay_totals(df).first()
    assert (r.TotalFlights, r.TotalDepartureDelayed, r.TotalDepartureDelayMinutes,
            r.AvgDepartureDelayMinutes) == (4, 2, 75.0, 33.0)
    assert r.TotalCarrierDelayMinutes is None
    summary = reports.delay_cause_summary(reports.delay_totals(df)).collect()
    assert [s.DelayType for s in summary] == ["Carrier", "Weather", "National Airspace System", "Security",
                                              "Late Aircraft"]


def test_next_period_rolls_over(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2023, 11, 2),)], "FlightDate date")
    assert tuple(reports.next_period(df).first()) == (2024, 1)
    assert reports.next_period(df.limit(0)).isEmpty()


def test_delay_percentiles_rank_error(spark, sf001):
    from flightlens.plans import inputs
    dash = inputs.dashboard(spark, sf001).cache()
    got = {r.AirlineName: r for r in reports.delay_percentiles(dash).collect()}
    pdf = dash.select("AirlineName", "DepartureDelayMinutes").toPandas()
    for airline, g in pdf.groupby("AirlineName"):
        vals = g["DepartureDelayMinutes"].to_numpy()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[airline], col)
            assert v in set(vals)
            # With ties a value covers the ranks count(< v) + 1 .. count(<= v).
            below, upto = (vals < v).sum(), (vals <= v).sum()
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_route_weather_and_month_weather_reports(spark, sf0001):
    from flightlens.plans import inputs, reporting
    dash = inputs.dashboard(spark, sf0001)
    split = reporting.route_weather_delays(spark, sf0001)
    assert split.agg(F.sum("flights")).first()[0] == dash.count()
    by_route = {(r.OriginAirport, r.DestinationAirport): r["count"]
                for r in dash.groupBy("OriginAirport", "DestinationAirport").count().collect()}
    summed = {}
    for r in split.collect():
        key = (r.OriginAirport, r.DestinationAirport)
        summed[key] = summed.get(key, 0) + r.flights
    assert summed == by_route
    mw = reporting.airport_month_weather(spark, sf0001).collect()
    month = timeseries.month_rows(inputs.staged_weather(spark, sf0001))
    assert sum(r.hours for r in mw) == month.count()
    assert all(0.0 <= r.extreme_share <= 1.0 for r in mw)


def test_enriched_current_weather_agrees_with_dashboard(spark, sf001):
    from flightlens.plans import inputs, reporting
    enriched = reporting.enrich_flights(spark, sf001)
    dash = inputs.dashboard(spark, sf001)
    keys = ["FlightDate", "AirlineName", "OriginAirport", "DestinationAirport", "DepartureDelayMinutes",
            "TaxiOutTime", "DepartureWeatherCondition", "ArrivalWeatherCondition"]
    rounded = [F.round(F.col(c), 0).alias(c) for c in
               ("DepartureTemperature", "DeparturePressure", "ArrivalHumidity", "ArrivalWindSpeed")]
    a = enriched.select(*keys, *rounded, F.col("DepartureExtremeWeather").cast("bigint").alias("x"))
    b = dash.select(*keys, *[F.col(c) for c in ("DepartureTemperature", "DeparturePressure",
                                                   "ArrivalHumidity", "ArrivalWindSpeed")],
                    F.col("DepartureExtremeWeather").alias("x"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert len(enriched.columns) == 105
    for c in ("DepartureTemperatureLag2", "ArrivalPressureLead1", "DepartureWeatherCode"):
        assert enriched.filter(F.col(c).isNull()).isEmpty()


def test_wide_table_weather_equals_separate_features(spark, sf0001):
    from flightlens.plans import inputs, reporting
    wide = reporting.enrich_flights_wide(spark, sf0001)
    assert len(wide.columns) == 39 + 2 * 60
    month = timeseries.month_rows(inputs.staged_weather(spark, sf0001))
    keys = ["feed_period", "Airport", "Timestamp"]
    separate = timeseries.shift_features(month, n=3).join(timeseries.rolling_stats(month), keys)
    dep = wide.filter(F.col("DepartureTemperature").isNotNull()).select(
        F.col("file_period").alias("feed_period"), F.col("OriginAirport").alias("Airport"),
        F.date_trunc("hour", "ScheduledDepartureTimestamp").cast("timestamp_ntz").alias("Timestamp"),
        *[F.col(f"Departure{c}").alias(c) for c in separate.columns if c not in keys])
    matched = dep.distinct()
    assert matched.count() > 0
    assert matched.exceptAll(separate).isEmpty()


def test_only_repeated_rows_are_grouped_by_all_columns(spark, sf0001):
    from flightlens.sources import tables

    raw = tables.flight_records(spark, sf0001)
    twice = raw.unionByName(raw.limit(7)).cache()
    found = staging.duplicate_flight_rows(twice)
    plain = twice.groupBy(*twice.columns).count().where("count > 1")
    assert found.count() >= 7
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    every = staging.duplicate_flight_rows(twice, broadcast_records=0)
    assert every.exceptAll(plain).isEmpty() and plain.exceptAll(every).isEmpty()
    twice.unpersist()


def test_records_without_copies_are_not_compared(spark, sf0001):
    from flightlens.sources import tables

    raw = tables.flight_records(spark, sf0001)
    own = [c for c in raw.columns if c != "file_period"]
    # Copies made up for the test, delivered again in a later file.
    late = raw.unionByName(raw.limit(7).withColumn("file_period", F.lit(203001))).cache()
    plain = late.select(*own).distinct()
    found = staging.corrected_records(late)
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()
    for records in (found, staging.corrected_records(late, broadcast_records=0)):
        assert records.count() == plain.count() and records.select(*own).exceptAll(plain).isEmpty()
    late.unpersist()
