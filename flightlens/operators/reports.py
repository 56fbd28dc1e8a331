"""Reports over the dashboard table: delay breakdowns, totals, summaries and lookups.

Every report is one aggregation with partial (map-side) aggregation, so a hot airline or
hub only adds to a per-task partial count before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.enrich import CAUSE_COLUMNS


def delay_measures(delayed: Column | None = None, minutes: str = "DepartureDelayMinutes") -> list[Column]:
    """flights, delayed, delay_rate and avg_delay_minutes as aggregate expressions."""
    flag = delayed if delayed is not None else (F.col("DepartureDelayed") == 1)
    flights = F.count("*")
    n_delayed = F.count_if(flag)
    return [flights.alias("flights"), n_delayed.alias("delayed"),
            (n_delayed / flights).cast("double").alias("delay_rate"),
            F.avg(minutes).alias("avg_delay_minutes")]


def delay_breakdown(dashboard: DataFrame, dims: list[str]) -> DataFrame:
    """Flights, delayed flights, delay rate and mean delay per combination of ``dims``."""
    return dashboard.groupBy(*dims).agg(*delay_measures())


def route_delays(dashboard: DataFrame) -> DataFrame:
    """Per directed route: mean air time and the delay measures."""
    return (dashboard.groupBy("OriginAirport", "DestinationAirport")
            .agg(F.avg("AirTime").alias("avg_air_time"), *delay_measures()))


# Delay cuts: cut name -> column whose text is the grouped value.
DELAY_CUTS: list[tuple[str, str]] = [
    ("airline", "AirlineName"),
    ("origin", "OriginAirport"),
    ("condition", "DepartureWeatherCondition"),
    ("weekday", "DayOfWeek"),
    ("hour", "ScheduledDepartureHour"),
]


def delay_cuts(dashboard: DataFrame) -> DataFrame:
    """Several breakdowns from one scan, as grouping sets over the cut columns."""
    named = dashboard.select(
        *[F.col(c).cast("string").alias(f"_cut_{name}") for name, c in DELAY_CUTS],
        (F.col("DepartureDelayed") == 1).alias("_delayed"), "DepartureDelayMinutes")
    cut_cols = [f"_cut_{name}" for name, _ in DELAY_CUTS]
    agg = (named.groupingSets([[c] for c in cut_cols], *cut_cols)
           .agg(F.grouping_id().alias("_gid"), *delay_measures(F.col("_delayed"))))
    n = len(cut_cols)
    cut = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, (name, _) in enumerate(DELAY_CUTS):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cut = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(cut)
        value = F.when(F.col("_gid") == gid, F.col(cut_cols[i])).otherwise(value)
    return agg.select(cut.alias("cut"), value.alias("value"), "flights", "delayed", "delay_rate",
                      "avg_delay_minutes")


def delay_percentiles(dashboard: DataFrame, key: str = "AirlineName",
                      accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per key.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges sketches across
    tasks, so a group a third of the data large costs no more memory than a small one.
    With ``accuracy`` 10000 the rank error stays below 1/10000 of the group.
    """
    q = F.percentile_approx("DepartureDelayMinutes", [0.5, 0.9, 0.99], accuracy)
    return (dashboard.groupBy(key).agg(F.count("*").alias("flights"), q.alias("_q"))
            .select(key, "flights", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def cause_share_by_state(dashboard: DataFrame) -> DataFrame:
    """Share of attributed delay minutes due to each cause, per origin state."""
    sums = [F.sum(c).alias(c) for c in CAUSE_COLUMNS]
    any_cause = F.count_if(F.greatest(*[F.col(c).isNotNull() for c in CAUSE_COLUMNS]))
    agg = (dashboard.groupBy("OriginState").agg(*sums, any_cause.alias("_n"))
           .filter(F.col("_n") > 0))
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CAUSE_COLUMNS), F.lit(0.0))
    names = ["carrier_share", "weather_share", "nas_share", "security_share", "late_aircraft_share"]
    with_total = agg.withColumn("cause_minutes", total)
    share = [F.when(F.col("cause_minutes") != 0, F.col(c) / F.col("cause_minutes")).alias(n)
             for c, n in zip(CAUSE_COLUMNS, names)]
    return with_total.select("OriginState", "cause_minutes", *share)


def airport_taxi_times(dashboard: DataFrame) -> DataFrame:
    """Per airport: departures and mean taxi-out as origin, arrivals and mean taxi-in as destination.

    Both roles come from one scan: each row is emitted once per role and aggregated by
    (airport), so no join of two aggregates is needed.
    """
    roles = F.explode(F.array(
        F.struct(F.col("OriginAirport").alias("airport"), F.lit(True).alias("dep"),
                 F.col("TaxiOutTime").alias("taxi")),
        F.struct(F.col("DestinationAirport").alias("airport"), F.lit(False).alias("dep"),
                 F.col("TaxiInTime").alias("taxi"))))
    r = dashboard.select(roles.alias("r")).select("r.*")
    return (r.groupBy("airport")
            .agg(F.count_if(F.col("dep")).alias("departures"),
                 F.avg(F.when(F.col("dep"), F.col("taxi"))).alias("avg_taxi_out"),
                 F.count_if(~F.col("dep")).alias("arrivals"),
                 F.avg(F.when(~F.col("dep"), F.col("taxi"))).alias("avg_taxi_in")))


TOTAL_LABELS = dict(zip(CAUSE_COLUMNS, ["Carrier", "Weather", "NAS", "Security", "LateAircraft"]))


def delay_parts(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Dates, counts and sums per group of flights, from which :func:`merged_totals` makes totals.

    Works on staged or dashboard rows (``DepartureDelayed`` boolean or 0/1).
    """
    delayed = F.col("DepartureDelayed").cast("boolean")
    late = F.when(delayed, F.col("DepartureDelayMinutes"))
    return flights.groupBy(*keys).agg(
        F.min("FlightDate").alias("first_date"), F.max("FlightDate").alias("last_date"), F.count("*").alias("flights"),
        F.count_if(delayed).alias("delayed"), F.sum("DepartureDelayMinutes").alias("minutes"),
        F.sum(late).alias("late_minutes"), F.count(late).alias("late_flights"), *[F.sum(c).alias(c) for c in CAUSE_COLUMNS])


def merged_totals(parts: DataFrame) -> DataFrame:
    """One row of totals over groups of flights, rounded to whole numbers, halves away from zero."""
    def minutes(value: Column, name: str) -> Column:
        return F.round(value, 0).cast("double").alias(name)

    return parts.agg(
        F.min("first_date").alias("MinFlightDate"), F.max("last_date").alias("MaxFlightDate"),
        F.coalesce(F.sum("flights"), F.lit(0)).alias("TotalFlights"),
        F.coalesce(F.sum("delayed"), F.lit(0)).alias("TotalDepartureDelayed"),
        minutes(F.sum("minutes"), "TotalDepartureDelayMinutes"),
        *[minutes(F.sum(c), f"Total{label}DelayMinutes") for c, label in TOTAL_LABELS.items()],
        minutes(F.try_divide(F.sum("late_minutes"), F.sum("late_flights")), "AvgDepartureDelayMinutes"))


def delay_totals(flights: DataFrame) -> DataFrame:
    """One row of totals: dates, flights, delayed flights, minutes, cause sums, mean delay of delayed flights."""
    return merged_totals(delay_parts(flights, []))


# Delay cause labels and the totals column each one reports.
CAUSE_LABELS: list[tuple[str, str]] = [
    ("Carrier", "TotalCarrierDelayMinutes"),
    ("Weather", "TotalWeatherDelayMinutes"),
    ("National Airspace System", "TotalNASDelayMinutes"),
    ("Security", "TotalSecurityDelayMinutes"),
    ("Late Aircraft", "TotalLateAircraftDelayMinutes"),
]


def delay_cause_summary(totals: DataFrame) -> DataFrame:
    """Five labelled rows, one per cause, each repeating the overall totals."""
    renamed = totals.select(*[F.col(c).alias(lab) for lab, c in CAUSE_LABELS],
                            "MinFlightDate", "MaxFlightDate", "TotalFlights",
                            F.col("TotalDepartureDelayed").alias("TotalDelayedFlights"),
                            F.col("TotalDepartureDelayMinutes").alias("TotalDelayedMinutes"),
                            F.col("AvgDepartureDelayMinutes").alias("AvgDepartureDelayedMinutes"))
    ids = ["MinFlightDate", "MaxFlightDate", "TotalFlights", "TotalDelayedFlights",
           "TotalDelayedMinutes", "AvgDepartureDelayedMinutes"]
    long = renamed.unpivot(ids, [lab for lab, _ in CAUSE_LABELS], "DelayType", "DelayTypeMinutes")
    return long.select("DelayType", F.col("DelayTypeMinutes").cast("double").alias("DelayTypeMinutes"),
                       *ids)


def yearly_totals(flights: DataFrame) -> DataFrame:
    delayed = F.col("DepartureDelayed").cast("boolean")
    return (flights.groupBy(F.col("Year").cast("int").alias("Year"))
            .agg(F.count("*").alias("TotalFlights"),
                 F.count_if(delayed).alias("TotalDepartureDelayed"),
                 F.sum("DepartureDelayMinutes").alias("TotalDepartureDelayMinutes")))


def yearly_averages(yearly: DataFrame) -> DataFrame:
    return yearly.agg(
        F.round(F.avg("TotalFlights"), 0).cast("double").alias("YearlyAvgTotalFlights"),
        F.round(F.avg("TotalDepartureDelayed"), 0).cast("double").alias("YearlyAvgTotalDepartureDelayed"),
        F.round(F.avg("TotalDepartureDelayMinutes"), 0).cast("double")
        .alias("YearlyAvgTotalDepartureDelayMinutes"))


LOOKUP_LISTS = ["AirlineName", "OriginAirport", "DestinationAirport"]


def lookup_values(flights: DataFrame, lists: list[str] = LOOKUP_LISTS) -> DataFrame:
    """Sorted distinct values per list, with their 1-based position in code-point order.

    Distinct values are found with one grouping per (list, value); positions come from a
    window per list over the distinct values only, whose size is bounded by the number of
    airlines and airports, not by the number of flights.
    """
    from pyspark.sql import Window
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("list"), F.col(c).alias("value")) for c in lists]))
    distinct = (flights.select(pairs.alias("p")).select("p.*")
                .filter(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("list").orderBy(F.col("value").cast("binary"))
    return distinct.select("list", "value", F.row_number().over(w).cast("int").alias("position"))


def airport_state_map(flights: DataFrame) -> DataFrame:
    """One state per origin airport (the largest when several are seen)."""
    return flights.groupBy("OriginAirport").agg(F.max("OriginState").alias("State"))


def next_period(flights: DataFrame) -> DataFrame:
    """Year and month after the month of the latest flight date; no row for no flights."""
    latest = flights.agg(F.max("FlightDate").alias("d")).filter(F.col("d").isNotNull())
    nxt = F.add_months(F.trunc(F.col("d"), "month"), 1)
    return latest.select(F.year(nxt).cast("int").alias("Year"), F.month(nxt).cast("int").alias("Month"))


def route_weather_delays(dashboard: DataFrame) -> DataFrame:
    """Delay measures per directed route, split by extreme weather at either end."""
    extreme = ((F.col("DepartureExtremeWeather") == 1) | (F.col("ArrivalExtremeWeather") == 1))
    return (dashboard.groupBy("OriginAirport", "DestinationAirport", extreme.alias("extreme_weather"))
            .agg(*delay_measures()))


def delay_by_weather_change(flights: DataFrame) -> DataFrame:
    """Delay measures per whole degree and hectopascal that departure weather changed by.

    Changes are rounded to one decimal first, so that differences of decimal readings round
    like the readings' own decimals.
    """
    whole = [F.round(F.round(f"Departure{c}", 1), 0).alias(c) for c in ("TemperatureChange", "PressureChange")]
    return flights.groupBy(*whole).agg(*delay_measures(F.col("DepartureDelayed")))


def airport_month_weather(month_weather: DataFrame) -> DataFrame:
    """Per airport and month of staged weather: mean temperature, total precipitation,
    hours and the share of hours with extreme weather (unknown codes count as not extreme)."""
    hours = F.count("*")
    return (month_weather.groupBy("feed_period", "Airport")
            .agg(hours.alias("hours"), F.avg("Temperature").alias("avg_temperature"),
                 F.sum("Precipitation").alias("total_precipitation"),
                 (F.count_if(F.coalesce(F.col("ExtremeWeather"), F.lit(False))) / hours)
                 .alias("extreme_share")))
