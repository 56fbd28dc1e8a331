"""Load jobs, partition rewrites, archives and streaming staging over the smallest tables."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightlens.operators import reports, staging
from flightlens.plans import inputs, loads, streams
from flightlens.sources import sinks, tables
from flightlens.session import local_path, shared_dir
from flightlens.sources.archives import _rows_of_archives, read_zipped_csv
from flightlens.sources.tables import FLIGHT_RECORD_TYPES
from flightlens.streaming import jobs


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_first_load_then_refusal(spark, sf0001, tmp_path):
    path = str(tmp_path / "dashboard")
    ran, table = loads.init_dashboard_table(spark, sf0001, path)
    assert ran and same(table, inputs.dashboard(spark, sf0001))
    before = table.count()
    ran_again, after = loads.init_dashboard_table(spark, sf0001, path)
    assert not ran_again and after.count() == before


@pytest.mark.parametrize("load", [lambda *a: loads.init_dashboard_table(*a)[1], loads.correct_dashboard_history])
def test_a_stopped_first_load_shows_nothing_and_can_be_repeated(spark, sf0001, tmp_path, monkeypatch, load):
    path, write = str(tmp_path / "dashboard"), sinks.write_clustered

    def stopped(rows, *rest):
        write(rows.where("flight_month < 202401"), *rest)
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "write_clustered", stopped)
    with pytest.raises(KeyboardInterrupt):
        load(spark, sf0001, path)
    monkeypatch.undo()
    assert not spark.read.parquet(path).isEmpty() and loads.read_dashboard(spark, path).isEmpty()
    assert loads.load_cursor(spark, sf0001, path) == 202311
    with pytest.raises(loads.RefusedLoad):
        loads.append_dashboard_period(spark, sf0001, path, 202402)
    table = load(spark, sf0001, path)
    assert same(table, load(spark, sf0001, str(tmp_path / "another")))
    assert loads.load_cursor(spark, sf0001, path) == 202403


def test_append_twice_equals_once(spark, sf0001, tmp_path):
    path = str(tmp_path / "dashboard")
    periods = sorted(r[0] for r in tables.flight_records(spark, sf0001).select("file_period").distinct().collect())
    loads.append_dashboard_period(spark, sf0001, path, periods[0])
    once = loads.read_dashboard(spark, path).collect()
    loads.append_dashboard_period(spark, sf0001, path, periods[0])
    assert sorted(map(tuple, once)) == sorted(map(tuple, loads.read_dashboard(spark, path).collect()))


def test_catch_up_equals_full_dashboard(spark, sf0001, tmp_path):
    table = loads.catch_up_loads(spark, sf0001, str(tmp_path / "d"), str(tmp_path / "s"))
    assert same(table, inputs.dashboard(spark, sf0001))
    summary = spark.read.option("header", True).csv(str(tmp_path / "s" / "delay_cause_summary"))
    assert summary.count() == 5
    states = sinks.read_map(spark, str(tmp_path / "s" / "airport_state_map"))
    assert states.count() == inputs.dashboard(spark, sf0001).select("OriginAirport").distinct().count()


def test_summaries_read_changed_months_only(spark, sf0001, tmp_path, monkeypatch):
    path, out, read = str(tmp_path / "dashboard"), str(tmp_path / "summaries"), []
    _, table = loads.init_dashboard_table(spark, sf0001, path)
    parts = reports.delay_parts

    def noted(rows, keys):
        read.append(sorted(r[0] for r in rows.select("flight_month").distinct().collect()))
        return parts(rows, keys)

    def totals_match():
        loads.refresh_summaries(spark, path, out)
        monkeypatch.setattr(reports, "delay_parts", parts)
        expected = reports.delay_totals(loads.read_dashboard(spark, path))
        monkeypatch.setattr(reports, "delay_parts", noted)
        return same(spark.read.parquet(f"{out}/delay_totals"), expected)

    monkeypatch.setattr(reports, "delay_parts", noted)
    assert totals_match() and totals_match() and len(read) == 1 and len(read[0]) > 2
    first, second = read[0][:2]
    kept = table.where(F.date_format("FlightDate", "yyyyMM") == str(first)).limit(7).checkpoint()
    sinks.write_partition(kept.withColumn("flight_month", F.lit(first)), path, "flight_month", first)
    assert totals_match() and read[1:] == [[first]]
    sinks.write_partition(kept.limit(0).withColumn("flight_month", F.lit(second)), path, "flight_month", second)
    assert totals_match() and read[2:] == [[]]


def test_rewrite_period_leaves_other_months(spark, sf0001, tmp_path):
    path = str(tmp_path / "staged")
    loads.write_staged(spark, sf0001, path)
    period = spark.read.parquet(path).agg(F.min("file_period")).first()[0]
    sinks.write_partitions(inputs.staged_flights(spark, sf0001).filter(F.col("file_period") == period).limit(3),
                           path, ["file_period"])
    result = loads.rewrite_staged_period(spark, sf0001, path, period)
    assert same(result, inputs.staged_flights(spark, sf0001))


def test_backfill_equals_monthly_runs(spark, sf0001):
    whole = loads.backfill(spark, sf0001).cache()
    periods = [r[0] for r in whole.select("file_period").distinct().collect()]
    p = sorted(periods)[1]
    assert same(loads.backfill(spark, sf0001, p, p), whole.filter(F.col("file_period") == p))


def test_zip_archives_round_trip(spark, sf0001, tmp_path):
    raw = tables.flight_records(spark, sf0001)
    pdf = raw.toPandas()
    for i, (period, part) in enumerate(pdf.groupby("file_period")):
        buf = io.StringIO()
        part.to_csv(buf, index=False)
        with zipfile.ZipFile(tmp_path / f"month_{period}.zip", "w") as z:
            z.writestr(f"month_{period}.csv", buf.getvalue())
    back = read_zipped_csv(spark, str(tmp_path), FLIGHT_RECORD_TYPES).drop("source_file")
    assert same(back, raw)


def test_archives_are_read_in_place_and_in_small_batches(tmp_path):
    # Both rows and names are made up for the test.
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("a.csv", "Y,x\n" + "\n".join(f"{i},{'' if i == 2 else 'v'}" for i in range(7)))
        z.writestr("notes.txt", "no rows")
    files = pa.RecordBatch.from_pydict({"path": ["a.zip"], "content": [(tmp_path / "a.zip").read_bytes()]})
    batches = list(_rows_of_archives(["x", "y", "z"], "*.csv", 3)(iter([files])))
    assert [b.num_rows for b in batches] == [3, 3, 1]
    rows = pa.Table.from_batches(batches).to_pylist()
    assert rows == [{"x": None if i == 2 else "v", "y": str(i), "z": None, "source_file": "a.zip!a.csv"} for i in range(7)]


def test_streamed_staging_survives_restart(spark, sf0001, tmp_path):
    src = tmp_path / "incoming"
    raw = tables.read_table(spark, sf0001, "flight_records")
    periods = sorted(r[0] for r in raw.select("file_period").distinct().collect())
    raw.filter(F.col("file_period") == periods[0]).write.parquet(str(src / "a"))
    airlines = inputs.airlines(spark, sf0001)
    out, ck = str(tmp_path / "staged"), str(tmp_path / "ck")
    jobs.stage_flights_stream(spark, str(src / "a"), airlines, out, ck).awaitTermination()
    jobs.stage_flights_stream(spark, str(src / "a"), airlines, out, ck).awaitTermination()
    raw.filter(F.col("file_period") != periods[0]).write.mode("append").parquet(str(src / "a"))
    jobs.stage_flights_stream(spark, str(src / "a"), airlines, out, ck).awaitTermination()
    streamed = spark.read.parquet(out).select(*staging.STAGED_FLIGHT_COLUMNS)
    assert same(streamed, inputs.staged_flights(spark, sf0001))


def test_streamed_month_totals_and_weather(spark, sf0001, tmp_path):

    airlines = inputs.airlines(spark, sf0001)
    jobs.month_totals_stream(spark, sf0001, airlines, str(tmp_path / "t"), str(tmp_path / "ck1"),
                             glob="flight_records.parquet").awaitTermination()
    totals = {(r.Year, r.Month): (r.flights, r.delayed) for r in spark.read.parquet(str(tmp_path / "t")).collect()}
    staged = inputs.staged_flights(spark, sf0001)
    batch = {(r.y, r.m): (r.n, r.d) for r in staged.groupBy(F.year("FlightDate").alias("y"), F.month("FlightDate").alias("m"))
             .agg(F.count("*").alias("n"), F.count_if("DepartureDelayed").alias("d")).collect()}
    assert totals == batch

    src = tmp_path / "feeds"
    feed = tables.read_table(spark, sf0001, "airport_weather")
    feed.filter(F.hour("time") % 2 == 0).write.parquet(str(src / "even"))
    out, landing, ck = str(tmp_path / "w"), str(tmp_path / "landing"), str(tmp_path / "ck2")
    jobs.stage_weather_stream(spark, str(src / "even"), landing, out, ck).awaitTermination()
    feed.filter(F.hour("time") % 2 == 1).write.mode("append").parquet(str(src / "even"))
    jobs.stage_weather_stream(spark, str(src / "even"), landing, out, ck).awaitTermination()
    streamed = spark.read.parquet(out).select(*staging.STAGED_WEATHER_COLUMNS)
    assert same(streamed, inputs.staged_weather(spark, sf0001))


def test_csv_binds_by_header_name(spark, sf0001, tmp_path):
    raw = tables.flight_records(spark, sf0001)
    shuffled = list(reversed(raw.columns)) + ["ExtraColumn"]
    (raw.withColumn("ExtraColumn", F.lit("x")).select(*shuffled).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(str(tmp_path / "csv")))
    back = tables.read_csv(spark, str(tmp_path / "csv"), FLIGHT_RECORD_TYPES)
    assert back.columns == [n for n, _ in FLIGHT_RECORD_TYPES]
    assert same(back, raw)


def test_exports_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("b", "X", 2), ("a", "Y", 1)], "k string, v string, p int")
    sinks.export_values(df, "k", "p", str(tmp_path / "vals"))
    assert [r.value for r in sinks.read_values(spark, str(tmp_path / "vals")).collect()] == ["a", "b"]
    sinks.export_map(df, "k", "v", str(tmp_path / "map"))
    assert sorted(map(tuple, sinks.read_map(spark, str(tmp_path / "map"), "k", "v").collect())) == [
        ("a", "Y"), ("b", "X")]


def without(spark, source, target, table, condition):
    """Copy a folder of tables by links, with some rows of one table left out."""
    import os
    os.makedirs(target)
    for name in ("flight_records", "airline_lookup", "airport_weather"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name == table:
            rows = rows.where(f"NOT ({condition})")
        rows.write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_catch_up_passes_a_month_without_weather(spark, sf0001, tmp_path):
    root = without(spark, sf0001, tmp_path / "tables", "airport_weather", "feed_period = 202312")
    table = loads.catch_up_loads(spark, root, str(tmp_path / "dashboard"))
    months = {r[0] for r in table.selectExpr("date_format(FlightDate, 'yyyyMM')").distinct().collect()}
    assert months >= {"202311", "202401", "202402"} and "202312" not in months


def test_a_month_that_became_empty_is_emptied(spark, sf0001, tmp_path):
    path, staged = str(tmp_path / "dashboard"), str(tmp_path / "staged")
    loads.append_dashboard_period(spark, sf0001, path, 202311)
    before = loads.append_dashboard_period(spark, sf0001, path, 202312).where("Month = 11").count()
    loads.write_staged(spark, sf0001, staged)
    root = without(spark, sf0001, tmp_path / "tables", "flight_records", "file_period = 202312")
    after = loads.append_dashboard_period(spark, root, path, 202312)
    assert after.where("Month = 12").isEmpty() and after.count() == before > 0
    rows = loads.rewrite_staged_period(spark, root, staged, 202312)
    assert rows.where("file_period = 202312").isEmpty() and not rows.isEmpty()


def test_months_without_rows_clear_staged_weather_and_quarantine(spark, sf0001, tmp_path):
    weather, quarantine = str(tmp_path / "weather"), str(tmp_path / "quarantine")
    for period in (202311, 202312):
        loads.write_staged_weather(spark, sf0001, weather, period)
        loads.write_quarantine(spark, sf0001, quarantine, period)
    no_weather = without(spark, sf0001, tmp_path / "a", "airport_weather", "feed_period = 202312")
    no_flights = without(spark, sf0001, tmp_path / "b", "flight_records", "file_period = 202312")
    loads.write_staged_weather(spark, no_weather, weather, 202312)
    loads.write_quarantine(spark, no_flights, quarantine, 202312)
    for path, column in ((weather, "feed_period"), (quarantine, "file_period")):
        assert [r[0] for r in spark.read.parquet(path).select(column).distinct().collect()] == [202311]


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path, parts):
    for name in ("flight_records", "airport_weather"):
        tables.read_table(spark, sf0001, name).repartition(parts).write.parquet(str(tmp_path / f"{name}.parquet"))
    tables.read_table(spark, sf0001, "airline_lookup").write.parquet(str(tmp_path / "airline_lookup.parquet"))
    root = str(tmp_path)
    assert same(streams.stream_stage_flights(spark, root), inputs.staged_flights(spark, sf0001))
    assert same(streams.stream_stage_weather(spark, root), inputs.staged_weather(spark, sf0001))
    assert same(streams.stream_month_totals(spark, root), streams.stream_month_totals(spark, sf0001))


def test_first_load_keeps_interim_rows_compressed(spark, sf0001, tmp_path):
    from pathlib import Path

    shared = Path(local_path(shared_dir(spark)))
    before = set(shared.glob("rdd-*"))
    ran, table = loads.init_dashboard_table(spark, sf0001, str(tmp_path / "dashboard"))
    assert ran and table.count() > 0
    assert set(shared.glob("rdd-*")) == before
