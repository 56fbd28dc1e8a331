"""Physical plans: filters reach the scan, dimensions are broadcast, no Python in the hot path."""

from __future__ import annotations

import re

from flightlens.operators import enrich
from flightlens.plans import inputs, reporting


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_staging_pushes_filters_and_broadcasts_airlines(spark, sf001):
    plan = plan_text(inputs.staged_flights(spark, sf001))
    assert "In(IATA_CODE_Reporting_Airline" in plan
    assert "IsNotNull(DepTime)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_dashboard_plan_stays_in_the_jvm(spark, sf001):
    plan = plan_text(reporting.build_dashboard(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_reads_only_needed_columns(spark, sf001):
    df = reporting.delay_rate_by_departure_condition(spark, sf001)
    plan = plan_text(df)
    assert "ReadSchema" in plan
    scans = re.findall(r"ReadSchema: struct<([^\n]*)", plan)
    flights = [s for s in scans if "CRSDepTime" in s]
    assert flights and not any("Tail_Number" in s or "AirTime:" in s and "CarrierDelay" in s for s in flights)


def test_flights_are_filled_from_peers_without_a_shuffle_of_their_own(spark, sf0001):
    staged, weather = inputs.staged_flights(spark, sf0001), inputs.staged_weather(spark, sf0001)
    weather = weather.where("Airport > 'M'")
    columns = enrich.DASHBOARD_WEATHER
    expected = enrich.match_weather(staged, weather, columns).where("HasDepartureWeather OR HasArrivalWeather")
    for end in enrich.ENDS:
        expected = enrich.peer_fill(expected, end, columns, enrich.FILL_DEFAULTS)
    filled = enrich.matched_with_current_weather(staged, weather)
    assert "min_by" not in filled._jdf.queryExecution().optimizedPlan().toString()
    names = [*enrich.STAGED_FLIGHT_COLUMNS, *(f"{e.prefix}{c}" for e in enrich.ENDS for c in columns)]
    got, wanted = filled.select(*names).collect(), expected.select(*names).collect()
    assert got and sorted(map(repr, got)) == sorted(map(repr, wanted))


def test_flights_stream_past_weather_that_is_too_large_to_broadcast(spark, sf0001):
    staged, weather = inputs.staged_flights(spark, sf0001), inputs.staged_weather(spark, sf0001)
    columns = enrich.DASHBOARD_WEATHER
    for match in (enrich.match_weather,
                  lambda f, w, c, **k: enrich.match_filled_weather(f, w, c, enrich.FILL_DEFAULTS, **k)):
        large = match(staged, weather, columns, broadcast_rows=None)
        small = match(staged, weather, columns)
        # Sorting would keep all flights of a task in memory, or spill them.
        assert plan_text(large).count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan_text(large)
        got, wanted = large.collect(), small.select(*large.columns).collect()
        assert got and sorted(map(repr, got)) == sorted(map(repr, wanted))


def test_flights_cross_the_network_once_and_without_weather(spark, sf0001):
    staged, weather = inputs.staged_flights(spark, sf0001), inputs.staged_weather(spark, sf0001)
    columns = enrich.DASHBOARD_WEATHER
    for large in (enrich.match_weather(staged, weather, columns, broadcast_rows=None),
                  enrich.match_filled_weather(staged, weather, columns, enrich.FILL_DEFAULTS, broadcast_rows=None)):
        # Lines below the joins; a shuffle between them would carry the first end's weather.
        lines = plan_text(large).splitlines()
        second, first = (i for i, line in enumerate(lines) if "ShuffledHashJoin" in line)
        assert not any("Exchange" in line for line in lines[second:first])
