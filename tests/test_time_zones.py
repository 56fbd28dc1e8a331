"""Wall-clock results must not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens.functions.calendar import is_holiday
from flightlens.functions.clock import floor_hour
from flightlens.operators.quality import weather_gap_report
from flightlens.sources.tables import WEATHER_MEASURES


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_that_clocks_skip_stays(spark, zone):
    row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS t").select(
        floor_hour(F.col("t")).cast("string")).first()
    assert row[0] == "2024-03-10 02:00:00"


def test_gap_report_counts_all_hours_of_november(spark, zone):
    measures = ", ".join(f"CAST({'1' if m == 'temp' else 'NULL'} AS DOUBLE) AS {m}" for m in WEATHER_MEASURES)
    feed = spark.sql(f"SELECT 'AAA' AS IATA_code, TIMESTAMP_NTZ'2023-11-20 05:00:00' AS time, 202311 AS feed_period, {measures}")
    row = weather_gap_report(feed).first()
    assert (row["expected_hours"], row["present_hours"]) == (30 * 24 + 6, 1)


def test_holidays_have_no_last_year(spark):
    days = spark.sql("SELECT explode(array(DATE'2031-07-04', DATE'2031-07-05', DATE'2045-12-25')) AS d")
    assert [r[0] for r in days.select(is_holiday(F.col("d"))).collect()] == [True, False, True]
