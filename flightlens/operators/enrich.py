"""Flights matched with weather at both ends: matched flights, fact tables and dashboard.

A flight of file period P has weather at an end when the staged weather feed of P holds
the end's airport at the flight's scheduled hour, inside month P.  The weather side is
reduced to in-month rows, unique per (feed, airport, hour), so the left joins never
multiply flights.  Missing values are taken from peer flights of the same period, state and
scheduled clock hour.  Which values those are depends on airports and hours alone, so they are
worked out on the weather side, and flights find matched and borrowed weather by one join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import floor_hour
from flightlens.operators.peers import used_spots, with_peer_weather
from flightlens.operators.staging import MEASURES, STAGED_FLIGHT_COLUMNS, WEATHER_FILL
from flightlens.operators.timeseries import (
    month_rows, rolling_columns, rolling_exprs, shift_exprs, shift_feature_columns, shift_features)
from flightlens.session import stored


@dataclass(frozen=True)
class End:
    """One end of a flight and the columns that locate it."""

    prefix: str
    airport: str
    state: str
    scheduled: str


DEPARTURE = End("Departure", "OriginAirport", "OriginState", "ScheduledDepartureTimestamp")
ARRIVAL = End("Arrival", "DestinationAirport", "DestinationState", "ScheduledArrivalTimestamp")
ENDS = (DEPARTURE, ARRIVAL)

# Last-resort values for weather columns that neither a match nor a peer supplies.
FILL_DEFAULTS: dict[str, object] = {staged: d for _, staged, d in WEATHER_FILL}
FILL_DEFAULTS.update({"WeatherCondition": "Clear", "ExtremeWeather": False})

CURRENT_COLUMNS = MEASURES + ["WeatherCode", "WeatherCondition", "ExtremeWeather"]


def _hour_key(end: End) -> str:
    return f"_{end.prefix}_hour"


def with_hour_keys(flights: DataFrame) -> DataFrame:
    return flights.select("*", *[floor_hour(F.col(e.scheduled)).alias(_hour_key(e)) for e in ENDS])


def attach_end(flights: DataFrame, weather: DataFrame, end: End, columns: list[str]) -> DataFrame:
    """Left-join one end's weather columns, prefixed with the end name, plus a hit flag.

    ``weather`` must be unique on (feed_period, Airport, Timestamp) and hold in-month
    rows only; a null hour never matches.  Both ends join the same weather frame under
    an alias, so Spark builds (and broadcasts or shuffles) the weather side only once.
    """
    w = weather.alias(end.prefix)
    q = end.prefix
    cond = (same_share(flights, q)
            & (flights["file_period"] == F.col(f"{q}.feed_period"))
            & (flights[end.airport] == F.col(f"{q}.Airport"))
            & (flights[_hour_key(end)] == F.col(f"{q}.Timestamp")))
    joined = flights.join(w, cond, "left")
    return joined.selectExpr(
        *[f"`{c}`" for c in flights.columns],
        f"`{q}`.`Timestamp` IS NOT NULL AS `_{q}_hit`",
        *[f"`{q}`.`{c}` AS `{q}{c}`" for c in columns])


# Largest weather side (rows) broadcast to the flight joins; one month of hourly weather
# for every airport is far below it.
BROADCAST_WEATHER_ROWS = 3_000_000


def few_rows(df: DataFrame, most: int | None) -> bool:
    """Whether ``df`` has at most ``most`` rows.  The count stops there, so that asking is cheap."""
    return most is not None and df.limit(most + 1).count() <= most


def dealt_by_day(flights: DataFrame, weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flights and weather shuffled by day, the weather to be hashed; ``_share`` and ``Share`` number the partition.

    Both ends of a flight lie on its date, so both joins find their weather in the same partition.
    The flights are shuffled once, before they carry any weather, and stream past it unsorted.
    """
    n = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(df: DataFrame, day: Column, share: str) -> DataFrame:
        return df.select("*", F.pmod(F.unix_date(day), F.lit(n)).alias(share)).repartitionById(n, F.col(share))

    return (dealt(flights, F.col("FlightDate"), "_share"),
            dealt(weather, F.col("Timestamp").cast("date"), "Share").hint("shuffle_hash"))


def same_share(flights: DataFrame, side: str) -> Column:
    """Whether flights and weather are in the same partition; true of all if they were not dealt out."""
    return F.col("_share") == F.col(f"{side}.Share") if "_share" in flights.columns else F.lit(True)


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in fewer partitions than cores.

    A month read from a few large files can arrive in a handful of splits, which would
    leave the wide per-flight work to a handful of tasks.  The staged columns are then
    shuffled once; inputs with a split for every core are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def match_weather(staged: DataFrame, staged_weather: DataFrame, columns: list[str],
                  weather: DataFrame | None = None,
                  broadcast_rows: int | None = BROADCAST_WEATHER_ROWS) -> DataFrame:
    """Staged flights with both ends' weather columns and the two ``Has...Weather`` flags.

    Keeps every staged row; ``weather`` defaults to the in-month staged weather rows.  The
    weather side grows with airports and months, not with flights: when its row count is
    at most ``broadcast_rows`` it is broadcast, so the flights are not shuffled for the
    two joins; otherwise both sides are shuffled once, by day.
    """
    side = weather if weather is not None else month_rows(staged_weather)
    side = side.select("feed_period", "Airport", "Timestamp", *columns)
    if few_rows(side, broadcast_rows):
        df, side = spread_if_narrow(staged), F.broadcast(side)
    else:
        df, side = dealt_by_day(staged, side)
    df = with_hour_keys(df)
    for e in ENDS:
        df = attach_end(df, side, e, columns)
    return df.select(
        "*", *[F.col(f"_{e.prefix}_hit").alias(f"Has{e.prefix}Weather") for e in ENDS]
    ).drop("_share", *[f"_{e.prefix}_hit" for e in ENDS])


def weather_matched_flights(staged: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Staged flights with weather at either end of their own month, plus the two flags."""
    m = match_weather(staged, staged_weather, [])
    return (m.filter(F.col("HasDepartureWeather") | F.col("HasArrivalWeather"))
            .select(*STAGED_FLIGHT_COLUMNS, "HasDepartureWeather", "HasArrivalWeather"))


def weather_coverage_report(staged: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Per file period: staged flights, matches at each end, both, and neither (dropped)."""
    m = match_weather(staged, staged_weather, [])
    dep, arr = F.col("HasDepartureWeather"), F.col("HasArrivalWeather")
    return (m.groupBy("file_period")
            .agg(F.count("*").alias("staged"), F.count_if(dep).alias("dep_matched"),
                 F.count_if(arr).alias("arr_matched"), F.count_if(dep & arr).alias("both"),
                 F.count_if(~dep & ~arr).alias("dropped")))


def peer_fill(df: DataFrame, end: End, columns: list[str], defaults: dict[str, object],
              blocks: list[list[str]] | None = None) -> DataFrame:
    """Fill each null of an end's columns from a peer flight, then from a default.

    The peer is a row of the same file period, the same state of that end and the same
    scheduled hour of that end that holds a value; among those the lowest airport code
    donates.  ``blocks`` groups columns that are null together (all of an unmatched end,
    or condition and flag of an unknown code): each block is taken from one donor with
    one ``min_by`` over a struct, which gives the same values as filling column by column
    and keeps the plan small.  Without ``blocks`` every column is its own block.

    The peer group is one state's flights in one clock hour of one month, so its size is
    bounded by traffic in an hour, not by the data volume; a window over it reads the
    flights once (an aggregate joined back would scan and join them a second time).
    Flights without a scheduled hour never match weather, so none of them can donate;
    they are spread over salted groups instead of piling into one.
    """
    hour = f"`{_hour_key(end)}`"
    # A few columns spread the flights without an hour; naming all would force every report
    # to read and carry all of them.
    group = (f"PARTITION BY `file_period`, `{end.state}`, {hour}, CASE WHEN {hour} IS NULL THEN "
             "pmod(xxhash64(`FlightDate`, `OriginAirport`, `DestinationAirport`), 1024) ELSE 0 END")
    blocks = blocks if blocks is not None else [[c] for c in columns]
    names = {f"{end.prefix}{c}": c for c in columns}
    donors = []
    for i, block in enumerate(blocks):
        cols = [f"{end.prefix}{c}" for c in block]
        present = " AND ".join(f"`{c}` IS NOT NULL" for c in cols)
        fields = ", ".join(f"'{c}', `{c}`" for c in cols)
        donors.append(f"min_by(named_struct({fields}), CASE WHEN {present} THEN `{end.airport}` END) "
                      f"OVER ({group}) AS `_donor{i}`")
    with_donors = df.selectExpr("*", *donors)
    block_of = {f"{end.prefix}{c}": i for i, block in enumerate(blocks) for c in block}
    out = []
    for c in df.columns:
        if c in names:
            out.append(f"coalesce(`{c}`, `_donor{block_of[c]}`.`{c}`, {_sql_literal(defaults[names[c]])}) AS `{c}`")
        else:
            out.append(f"`{c}`")
    return with_donors.selectExpr(*out)


def _sql_literal(value: object) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return f"CAST({float(value)!r} AS DOUBLE)"
    return "'" + str(value).replace("'", "''") + "'"


# The 46 columns of the reporting table and their types.
DASHBOARD_SCHEMA: list[tuple[str, str]] = [
    ("Year", "bigint"), ("Quarter", "bigint"), ("Month", "bigint"), ("DayOfMonth", "bigint"),
    ("DayOfWeek", "bigint"), ("FlightDate", "date"), ("Holiday", "bigint"),
    ("AirlineName", "string"), ("OriginAirport", "string"), ("OriginCity", "string"),
    ("OriginState", "string"), ("DestinationAirport", "string"), ("DestinationCity", "string"),
    ("DestinationState", "string"), ("ScheduledDepartureHour", "bigint"),
    ("DepartureDelayed", "bigint"), ("DepartureDelayMinutes", "double"),
    ("TaxiInTime", "double"), ("TaxiOutTime", "double"), ("TotalTaxiTime", "double"),
    ("ScheduledElapsedTime", "double"), ("ActualElapsedTime", "double"), ("AirTime", "double"),
    ("Cancelled", "bigint"), ("CarrierDelayMinutes", "double"), ("WeatherDelayMinutes", "double"),
    ("NASDelayMinutes", "double"), ("SecurityDelayMinutes", "double"),
    ("LateAircraftDelayMinutes", "double"),
    ("DepartureTemperature", "double"), ("DepartureDewPoint", "double"),
    ("DepartureHumidity", "double"), ("DeparturePrecipitation", "double"),
    ("DepartureWindSpeed", "double"), ("DeparturePressure", "double"),
    ("DepartureWeatherCondition", "string"), ("DepartureExtremeWeather", "bigint"),
    ("ArrivalTemperature", "double"), ("ArrivalDewPoint", "double"),
    ("ArrivalHumidity", "double"), ("ArrivalPrecipitation", "double"),
    ("ArrivalWindSpeed", "double"), ("ArrivalPressure", "double"),
    ("ArrivalWeatherCondition", "string"), ("ArrivalExtremeWeather", "bigint"),
    ("WeatherDelayed", "bigint"),
]
DASHBOARD_COLUMNS = [n for n, _ in DASHBOARD_SCHEMA]
CAUSE_COLUMNS = ["CarrierDelayMinutes", "WeatherDelayMinutes", "NASDelayMinutes",
                 "SecurityDelayMinutes", "LateAircraftDelayMinutes"]
DASHBOARD_WEATHER = MEASURES + ["WeatherCondition", "ExtremeWeather"]


def _null_blocks(columns: list[str]) -> list[list[str]]:
    """Columns null together in matched rows: the decoded pair, and everything else.

    Staged weather has no null measure or code and shifts past an edge take defaults,
    so an end's values are all null exactly when the end found no weather hour; the
    condition and flag are also null for an unknown code.
    """
    decoded = [c for c in columns if c in ("WeatherCondition", "ExtremeWeather")]
    rest = [c for c in columns if c not in decoded]
    return [b for b in (rest, decoded) if b]


def used_state(end: End) -> Column:
    """State of an end, marked with the end."""
    return F.concat(F.lit(f"{end.prefix} "), F.col(end.state))


def spots_of_both_ends(flights: DataFrame, times: list[str], period: str | None) -> DataFrame:
    """:func:`used_spots` of both ends from one scan; ``times`` names the time columns of the ends."""
    ends = F.explode(F.array(*[F.struct(F.col(e.airport).alias("airport"), used_state(e).alias("state"),
                                        floor_hour(F.col(at)).alias("hour")) for e, at in zip(ENDS, times)]))
    return used_spots(flights.select(*([period] if period else []), ends.alias("end")),
                      "end.airport", "end.state", "end.hour", period)


def match_filled_weather(staged: DataFrame, weather: DataFrame, columns: list[str], defaults: dict[str, object],
                         broadcast_rows: int | None = BROADCAST_WEATHER_ROWS) -> DataFrame:
    """Flights with weather at either end, both ends' columns filled from peers or else defaults.

    Same values as :func:`match_weather` and then :func:`peer_fill`, but the flights are not
    shuffled to be filled.  ``weather`` has in-month rows, unique on (feed_period, Airport,
    Timestamp).  Both ends join the same frame, in which borrowed weather is marked with the end and
    state that it holds for.
    """
    weather = weather.select("feed_period", "Airport", "Timestamp", *columns)
    spots = spots_of_both_ends(staged, [e.scheduled for e in ENDS], "file_period")
    side = with_peer_weather(weather, spots, _null_blocks(columns))
    if few_rows(weather, broadcast_rows):
        found, side = spread_if_narrow(staged), F.broadcast(side)
    else:
        # Both ends read it, often with different columns, and it takes several joins to make.
        found, side = dealt_by_day(staged, stored(side, "filled-weather"))
    # The keys are worked out in the joins, so that shuffled flights don't carry them.
    for e in ENDS:
        q = e.prefix
        cond = (same_share(found, q) & (F.col("file_period") == F.col(f"{q}.feed_period"))
                & (F.col(e.airport) == F.col(f"{q}.Airport")) & (floor_hour(F.col(e.scheduled)) == F.col(f"{q}.Timestamp"))
                & (F.col(f"{q}.State").isNull() | (F.col(f"{q}.State") == used_state(e))))
        found = found.join(side.alias(q), cond, "left").selectExpr(
            *[f"`{c}`" for c in found.columns], f"coalesce(`{q}`.`Hit`, false) AS `Has{q}Weather`",
            *[f"coalesce(`{q}`.`{c}`, {_sql_literal(defaults[c])}) AS `{q}{c}`" for c in columns])
    return found.filter(F.col("HasDepartureWeather") | F.col("HasArrivalWeather")).drop("_share")


def matched_with_current_weather(staged: DataFrame, staged_weather: DataFrame,
                                 columns: list[str] = DASHBOARD_WEATHER) -> DataFrame:
    """Weather-matched flights with peer-filled current weather at both ends."""
    return match_filled_weather(staged, month_rows(staged_weather), columns, FILL_DEFAULTS)


def dashboard_projection(filled: DataFrame) -> DataFrame:
    """Report-friendly types and derived columns of the 46-column dashboard table."""
    expr = {n: f"`{n}`" for n, _ in DASHBOARD_SCHEMA}
    expr["DayOfWeek"] = "CASE WHEN `DayOfWeek` = 7 THEN 0 ELSE `DayOfWeek` END"
    expr["ScheduledDepartureHour"] = "coalesce(hour(`ScheduledDepartureTimestamp`), 0)"
    expr["TotalTaxiTime"] = "`TaxiInTime` + `TaxiOutTime`"
    for e in ENDS:
        for m in MEASURES:
            expr[f"{e.prefix}{m}"] = f"round(`{e.prefix}{m}`, 0)"
    expr["WeatherDelayed"] = "coalesce(`WeatherDelayMinutes`, 0.0) > 0"
    return filled.selectExpr(*[f"CAST({expr[n]} AS {t}) AS `{n}`" for n, t in DASHBOARD_SCHEMA])


def build_dashboard(staged: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """One 46-column reporting row per weather-matched flight."""
    return dashboard_projection(matched_with_current_weather(staged, staged_weather))


# Change of a measure over the two rows before, and the measure.
CHANGES: dict[str, str] = {"TemperatureChange": "Temperature", "PressureChange": "Pressure"}


def departure_weather_changes(staged: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Weather-matched flights with the change of departure temperature and pressure over two hours.

    Changes count rows of the airport's month, with edge defaults before its first row.  A flight
    without departure weather takes both from a peer, or 0 where none has any.
    """
    keys = ["feed_period", "Airport", "Timestamp"]
    shifted = shift_features(month_rows(staged_weather), 2, list(CHANGES.values()),
                             keep=[*keys, *CHANGES.values()])
    changes = shifted.select(*keys, *[(F.col(m) - F.col(f"{m}Lag2")).alias(c) for c, m in CHANGES.items()])
    matched = match_weather(staged, staged_weather, list(CHANGES), weather=changes)
    matched = matched.filter(F.col("HasDepartureWeather") | F.col("HasArrivalWeather"))
    return peer_fill(matched, DEPARTURE, list(CHANGES), dict.fromkeys(CHANGES, 0.0), [list(CHANGES)])


def enrich_flights(staged: DataFrame, staged_weather: DataFrame, n_shifts: int = 2) -> DataFrame:
    """Fact table: staged flights with filled current and shifted weather at both ends.

    Per end: six measures, code, condition and flag, plus each measure 1..n rows back and
    ahead within the airport's month.  Flights without weather at either end are
    dropped before peers fill the gaps; shifted columns fall back to their measure's
    fill default.
    """
    in_month = month_rows(staged_weather)
    shifted = shift_features(in_month, n=n_shifts, keep=["feed_period", "Airport", "Timestamp",
                                                         *CURRENT_COLUMNS])
    shift_cols = shift_feature_columns(n_shifts)
    columns = CURRENT_COLUMNS + shift_cols
    defaults = dict(FILL_DEFAULTS)
    for c in shift_cols:
        defaults[c] = FILL_DEFAULTS[next(mm for mm in MEASURES if c.startswith(mm))]
    m = match_filled_weather(staged, shifted, columns, defaults)
    ordered = [f"{e.prefix}{c}" for c in columns for e in ENDS]
    return m.select(*STAGED_FLIGHT_COLUMNS, *ordered)


def enrich_flights_wide(staged: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Variant fact table: per end, 9 current, 15 rolling and 36 shifted weather columns.

    Rolling statistics use a centred 7-row frame and shifts reach 1 to 3 rows, both
    within the airport's month.  Nothing is filled afterwards.
    """
    in_month = month_rows(staged_weather)
    keys = ["feed_period", "Airport", "Timestamp"]
    # Shifts and rolling frames share the (feed, airport) partitioning and the time order,
    # so they are computed in one projection over one sort.
    wide = in_month.select(*keys, *CURRENT_COLUMNS, *shift_exprs(3), *rolling_exprs())
    columns = CURRENT_COLUMNS + rolling_columns() + shift_feature_columns(3)
    m = match_weather(staged, staged_weather, columns, weather=wide)
    m = m.filter(F.col("HasDepartureWeather") | F.col("HasArrivalWeather"))
    ordered = [f"{e.prefix}{c}" for c in columns for e in ENDS]
    return m.select(*STAGED_FLIGHT_COLUMNS, *ordered)
