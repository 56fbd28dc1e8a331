"""Reading of histories and views, stacking and picking of columns, and what a load keeps beside its table."""

from __future__ import annotations

from pyspark.sql import functions as F
from flightlens.operators import dimensions, timeseries
from flightlens.plans import flights, loads, weather
from flightlens.sources import tables


def test_monthly_load_keeps_staged_weather_and_quarantine(spark, sf0001, tmp_path):
    base = str(tmp_path)
    loads.load_next_period(spark, sf0001, f"{base}/dashboard", staged=f"{base}/staged")
    first = tables.flight_records(spark, sf0001).agg(F.min("file_period")).first()[0]
    bad = flights.flight_record_checks(spark, sf0001).where(F.col("file_period") == first)
    kept = tables.read_history(spark, f"{base}/staged/quarantine").select(*bad.columns)
    assert kept.count() == bad.count() > 0 and kept.exceptAll(bad).isEmpty()
    staged = weather.stage_weather(spark, sf0001).where(F.col("feed_period") == first)
    assert tables.read_history(spark, f"{base}/staged/weather").select(*staged.columns).exceptAll(staged).isEmpty()


def test_views_answer_sql(spark, sf0001):
    tables.register_views(spark, sf0001, ["airline_lookup"])
    assert spark.sql("SELECT count(*) n FROM airline_lookup").first().n == tables.airline_lookup(spark, sf0001).count()


def test_series_stack_by_name_and_measures_are_picked(spark):
    a = spark.createDataFrame([(1, 2.0)], "time int, temp double")
    b = spark.createDataFrame([(3.0, 1), (3.0, 1)], "prcp double, time int")
    both = dimensions.union_series([a, b])
    assert sorted(map(str, both.collect())) == sorted(
        ["Row(time=1, temp=2.0, prcp=None)", *["Row(time=1, temp=None, prcp=3.0)"] * 2])
    assert timeseries.select_measures(both, ["temp"], ["time"]).columns == ["time", "temp"]
