"""Reporting jobs over the dashboard rows of a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import drift, enrich, reports
from flightlens.plans import inputs


def delay_rate_by_departure_condition(spark: SparkSession, root: str) -> DataFrame:
    """Share of flights leaving late under each departure weather condition."""
    return reports.delay_breakdown(inputs.dashboard(spark, root), ["DepartureWeatherCondition"])


def airline_month_delays(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_breakdown(inputs.dashboard(spark, root), ["AirlineName", "Year", "Month"])


def origin_hour_delays(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_breakdown(inputs.dashboard(spark, root),
                                   ["OriginAirport", "ScheduledDepartureHour"])


def route_delays(spark: SparkSession, root: str) -> DataFrame:
    return reports.route_delays(inputs.dashboard(spark, root))


def holiday_delays(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_breakdown(inputs.dashboard(spark, root), ["Year", "Month", "Holiday"])


def extreme_weather_delays(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_breakdown(inputs.dashboard(spark, root),
                                   ["DepartureExtremeWeather", "ArrivalExtremeWeather"])


def cause_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.cause_share_by_state(inputs.dashboard(spark, root))


def airport_taxi_times(spark: SparkSession, root: str) -> DataFrame:
    return reports.airport_taxi_times(inputs.dashboard(spark, root))


def delay_cuts(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_cuts(inputs.dashboard(spark, root))


def delay_percentiles_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_percentiles(inputs.dashboard(spark, root))


def weather_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return enrich.weather_coverage_report(inputs.staged_flights(spark, root),
                                          inputs.staged_weather(spark, root))


def delay_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_totals(inputs.matched_flights(spark, root))


def delay_cause_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_cause_summary(reports.delay_totals(inputs.matched_flights(spark, root)))


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_totals(inputs.matched_flights(spark, root))


def yearly_averages(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_averages(reports.yearly_totals(inputs.matched_flights(spark, root)))


def lookup_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.lookup_values(inputs.matched_flights(spark, root))


def airport_state_map(spark: SparkSession, root: str) -> DataFrame:
    return reports.airport_state_map(inputs.matched_flights(spark, root))


def next_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.next_period(inputs.matched_flights(spark, root))


def build_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return inputs.dashboard(spark, root)


def weather_matched_flights(spark: SparkSession, root: str) -> DataFrame:
    return inputs.matched_flights(spark, root)


def enrich_flights(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_flights(inputs.staged_flights(spark, root), inputs.staged_weather(spark, root))


def enrich_flights_wide(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_flights_wide(inputs.staged_flights(spark, root),
                                      inputs.staged_weather(spark, root))


def delay_by_weather_change(spark: SparkSession, root: str) -> DataFrame:
    """Delay rate by how departure temperature and pressure changed over the two hours before."""
    return reports.delay_by_weather_change(enrich.departure_weather_changes(
        inputs.staged_flights(spark, root), inputs.staged_weather(spark, root)))


def dashboard_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared type, requiredness and null count of every dashboard column."""
    from flightlens.operators import quality
    return quality.contract_check(inputs.dashboard(spark, root), enrich.DASHBOARD_SCHEMA,
                                  enrich.CAUSE_COLUMNS)


def route_weather_delays(spark: SparkSession, root: str) -> DataFrame:
    """Delay rate per directed route with and without extreme weather at either end."""
    return reports.route_weather_delays(inputs.dashboard(spark, root))


def airport_month_weather(spark: SparkSession, root: str) -> DataFrame:
    """Monthly weather summary per airport from the in-month staged weather."""
    from flightlens.operators import timeseries
    return reports.airport_month_weather(timeseries.month_rows(inputs.staged_weather(spark, root)))


def model_input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the latest month differs from all earlier ones in each model input."""
    return drift.input_drift(inputs.dashboard(spark, root))
