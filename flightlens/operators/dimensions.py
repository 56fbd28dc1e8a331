"""Dimension tables: airlines, airports, weather stations and per-airport observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import period_of
from flightlens.functions.geo import haversine_km, unit_vector
from flightlens.functions.text import strip_year_suffix
from flightlens.session import shared_dir

# Airports whose registry coordinates are wrong; replaced when the code is present.
AIRPORT_COORDINATE_PATCHES: list[tuple[str, float, float]] = [
    ("ABY", 36.0, -86.0),
    ("BQK", 31.0, -81.0),
    ("HAR", 40.0, -79.0),
    ("SFB", 29.0, -81.0),
]


def clean_airlines(lookup: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One current name per carrier code: the last line of each code, year range removed.

    ``max_by`` picks the last line per code in one partial-plus-final aggregation, so a
    code repeated many times never gathers its lines in one place.
    """
    last = lookup.groupBy("Code").agg(
        F.max_by("Description", F.col(order_col)).alias("Description"))
    return last.select("Code", strip_year_suffix(F.col("Description")).alias("Description"))


def parse_airport_registry(registry: DataFrame) -> DataFrame:
    """Split colon-separated registry lines into typed fields; empty lines are skipped."""
    parts = F.split(F.col("record"), ":", -1)

    def field(i: int):
        return F.get(parts, i)

    def number(i: int):
        return F.trim(field(i)).try_cast("double")

    iata = field(1)
    return (registry.filter(F.col("record") != "")
            .select(F.col("line_no").cast("long").alias("line_no"),
                    F.size(parts).cast("int").alias("field_count"),
                    field(0).alias("icao"),
                    F.when((iata != "") & (iata != "N/A"), iata).alias("iata"),
                    field(2).alias("name"), field(3).alias("city"), field(4).alias("country"),
                    number(14).alias("latitude"), number(15).alias("longitude")))


def clean_airports(registry: DataFrame, country: str = "USA",
                   patches: list[tuple[str, float, float]] = AIRPORT_COORDINATE_PATCHES) -> DataFrame:
    """US airport codes with coordinates; duplicate codes have their coordinates summed.

    Patched codes get fixed coordinates when present; patches never add airports.  The
    patch list is a literal map, applied as a column expression.
    """
    parsed = parse_airport_registry(registry)
    summed = (parsed.filter(F.col("iata").isNotNull() & (F.col("country") == country))
              .groupBy(F.col("iata").alias("IATA_code"))
              .agg(F.coalesce(F.sum("latitude"), F.lit(0.0)).alias("Latitude"),
                   F.coalesce(F.sum("longitude"), F.lit(0.0)).alias("Longitude")))
    lat_map = F.create_map(*[x for c, la, _ in patches for x in (F.lit(c), F.lit(float(la)))])
    lon_map = F.create_map(*[x for c, _, lo in patches for x in (F.lit(c), F.lit(float(lo)))])
    return summed.select(
        "IATA_code",
        F.coalesce(F.try_element_at(lat_map, F.col("IATA_code")), F.col("Latitude")).alias("Latitude"),
        F.coalesce(F.try_element_at(lon_map, F.col("IATA_code")), F.col("Longitude")).alias("Longitude"))


def _cell(x, size: float):
    return F.floor(x / F.lit(size)).cast("long")


def nearest_stations(airports: DataFrame, stations: DataFrame, k: int = 5,
                     first_cell: float = 0.05, max_levels: int = 8) -> DataFrame:
    """The k stations nearest to each airport by great-circle distance; ties by station id.

    Exact k-nearest search without pairing every airport with every station.  Points are
    placed on the unit sphere, where chord length orders pairs like great-circle
    distance, and bucketed into cubes.  Each level joins unresolved airports with the
    stations of their own cube and its 26 neighbours; an airport is resolved once its
    k-th candidate is closer than the nearest face of that 3x3x3 block, because no station
    outside the block can be closer.  Cubes double in size from level to level; the last
    level's block covers the whole sphere, so every airport is resolved.

    ``airports`` needs ``IATA_code, Latitude, Longitude``; ``stations`` needs
    ``station_id, latitude, longitude``.
    """
    ax, ay, az = unit_vector(F.col("Latitude"), F.col("Longitude"))
    apts = airports.select("IATA_code", "Latitude", "Longitude",
                           ax.alias("ax"), ay.alias("ay"), az.alias("az"))
    sx, sy, sz = unit_vector(F.col("latitude"), F.col("longitude"))
    stns = (stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"),
                    sx.alias("sx"), sy.alias("sy"), sz.alias("sz")))
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    spark = airports.sparkSession
    shared_dir(spark)
    resolved: DataFrame | None = None
    pending = apts.checkpoint(eager=True)
    size = first_cell
    for level in range(max_levels + 1):
        last_level = size >= 2.0 or level == max_levels
        if last_level:
            size = max(size, 2.0)
        keyed_stations = stns.select(
            "*", _cell(F.col("sx"), size).alias("cx"), _cell(F.col("sy"), size).alias("cy"),
            _cell(F.col("sz"), size).alias("cz"))
        probes = (pending
                  .withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
                  .withColumn("dz", F.explode(offsets))
                  .select("IATA_code", "Latitude", "Longitude", "ax", "ay", "az",
                          (_cell(F.col("ax"), size) + F.col("dx")).alias("cx"),
                          (_cell(F.col("ay"), size) + F.col("dy")).alias("cy"),
                          (_cell(F.col("az"), size) + F.col("dz")).alias("cz")))
        cand = probes.join(keyed_stations, ["cx", "cy", "cz"])
        chord = F.sqrt(F.pow(F.col("ax") - F.col("sx"), 2) + F.pow(F.col("ay") - F.col("sy"), 2)
                       + F.pow(F.col("az") - F.col("sz"), 2))
        dist = haversine_km(F.col("Latitude"), F.col("Longitude"), F.col("s_lat"), F.col("s_lon"))
        w = Window.partitionBy("IATA_code").orderBy("distance_km", "station_id")
        ranked = (cand.select("IATA_code", "station_id", chord.alias("chord"), dist.alias("distance_km"))
                  .withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= k))
        if last_level:
            done = ranked
        else:
            stats = ranked.groupBy("IATA_code").agg(F.count("*").alias("n"), F.max("chord").alias("kth"))
            ok = stats.filter((F.col("n") >= k) & (F.col("kth") < F.lit(size))).select("IATA_code")
            done = ranked.join(ok, "IATA_code", "left_semi")
            pending = pending.join(ok, "IATA_code", "left_anti")
        part = done.select("IATA_code", F.col("rank").cast("int").alias("rank"), "station_id",
                           "distance_km")
        resolved = part if resolved is None else resolved.unionByName(part)
        if last_level:
            break
        # Cut the lineage of the unresolved airports; stop as soon as none is left.
        pending = pending.checkpoint(eager=True)
        if pending.isEmpty():
            break
        size *= 2.0
    return resolved


def airport_positions(registry: DataFrame, stations: DataFrame, country: str = "USA",
                      patches: list[tuple[str, float, float]] = AIRPORT_COORDINATE_PATCHES) -> DataFrame:
    """One real position per airport, and whether summed duplicates gave it the wrong weather station.

    The position is that of the first registry line with coordinates that are not both 0, else the
    patch for the code, else null.  ``station_id`` is the station nearest to it and
    ``used_station_id`` the one nearest to the coordinates of :func:`clean_airports`;
    ``station_wrong`` is null where either is.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    located = lat.isNotNull() & lon.isNotNull() & ((lat != 0) | (lon != 0))
    first = (parse_airport_registry(registry).filter(F.col("iata").isNotNull() & (F.col("country") == country))
             .groupBy(F.col("iata").alias("IATA_code"))
             .agg(F.count("*").alias("records"),
                  F.min_by(F.struct(lat, lon), F.when(located, F.col("line_no"))).alias("at")))
    patched = registry.sparkSession.createDataFrame(patches, "IATA_code string, patch_lat double, patch_lon double")
    positions = first.join(F.broadcast(patched), "IATA_code", "left").select(
        "IATA_code", "records", F.coalesce("at.latitude", "patch_lat").alias("Latitude"),
        F.coalesce("at.longitude", "patch_lon").alias("Longitude"))
    nearest = nearest_stations(positions.filter(F.col("Latitude").isNotNull()), stations, k=1)
    used = nearest_stations(clean_airports(registry, country, patches), stations, k=1)
    return (positions.join(nearest.select("IATA_code", "station_id", "distance_km"), "IATA_code", "left")
            .join(used.select("IATA_code", F.col("station_id").alias("used_station_id")), "IATA_code", "left")
            .select("IATA_code", "records", "Latitude", "Longitude", "station_id", "distance_km", "used_station_id",
                    (F.col("station_id") != F.col("used_station_id")).alias("station_wrong")))


def observation_periods(obs: DataFrame, pad_hours: int = 3) -> DataFrame:
    """Tag each observation with every month whose padded window contains it.

    The window of month M runs from its first instant minus ``pad_hours`` to its last
    second plus ``pad_hours``, so rows near a month edge belong to two months.  Only months
    holding at least one observation are periods.
    """
    t = F.col("time")
    own = period_of(t)
    prev_p = period_of(F.timestamp_add("HOUR", F.lit(-pad_hours), t))
    next_p = period_of(F.timestamp_add("HOUR", F.lit(pad_hours), t))
    tagged = obs.withColumn("period", F.explode(F.array_distinct(F.array(prev_p, own, next_p))))
    months = obs.select(own.alias("period")).distinct()
    return tagged.join(F.broadcast(months), "period", "left_semi")


def station_periods(obs: DataFrame, pad_hours: int = 3) -> DataFrame:
    """Rows per (station, period) within the padded month windows."""
    return observation_periods(obs, pad_hours).groupBy("station", "period").agg(F.count("*").alias("rows"))


def choose_stations(candidates: DataFrame, obs: DataFrame, pad_hours: int = 3) -> DataFrame:
    """For each airport and period, the nearest candidate station with at least one row."""
    sp = station_periods(obs, pad_hours)
    return (candidates.join(sp.withColumnRenamed("station", "station_id"), "station_id")
            .groupBy("IATA_code", "period")
            .agg(F.min_by(F.struct("rank", "station_id", "rows"), F.col("rank")).alias("c"))
            .select("IATA_code", "period", F.col("c.rank").alias("chosen_rank"),
                    F.col("c.station_id").alias("station_id"), F.col("c.rows").alias("rows")))


def airport_observations(candidates: DataFrame, obs: DataFrame, pad_hours: int = 3) -> DataFrame:
    """Hourly rows per airport and period, from the nearest candidate station with data.

    ``candidates`` is the output of :func:`nearest_stations`; ``obs`` is the station
    hourly table.  Repeated rows are kept; edge hours appear in two periods.
    """
    chosen = choose_stations(candidates, obs, pad_hours).select(
        "IATA_code", "period", F.col("station_id").alias("station"))
    tagged = observation_periods(obs, pad_hours)
    measures = [c for c in obs.columns if c not in ("station", "time")]
    return (tagged.join(chosen, ["station", "period"])
            .select("IATA_code", F.col("period").cast("int").alias("period"), "time", *measures))


def observation_months(obs: DataFrame) -> DataFrame:
    return obs.select(period_of(F.col("time")).alias("period")).distinct()


def _expand_months(keys: DataFrame, obs: DataFrame) -> DataFrame:
    """Each key row repeated for every month holding observations.

    The months are generated per row with ``sequence`` between the first and last month
    of the data (two scalars), then restricted to months that hold rows.
    """
    bounds = obs.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return keys.withColumn("period", F.lit(None).cast("int")).limit(0)
    lo = F.make_date(F.lit(bounds["lo"].year), F.lit(bounds["lo"].month), F.lit(1))
    hi = F.make_date(F.lit(bounds["hi"].year), F.lit(bounds["hi"].month), F.lit(1))
    expanded = (keys.withColumn("_m", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))))
                .withColumn("period", period_of(F.col("_m"))).drop("_m"))
    return expanded.join(F.broadcast(observation_months(obs)), "period", "left_semi")


def station_fallback_report(airports: DataFrame, candidates: DataFrame, obs: DataFrame,
                            pad_hours: int = 3) -> DataFrame:
    """Which candidate supplied each airport's weather per period; null when none had data."""
    grid = _expand_months(airports.select("IATA_code"), obs)
    chosen = choose_stations(candidates, obs, pad_hours)
    return (grid.join(chosen, ["IATA_code", "period"], "left")
            .select("IATA_code", F.col("period").cast("int").alias("period"),
                    F.col("chosen_rank").cast("int").alias("chosen_rank"), "station_id",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def station_month_coverage(stations: DataFrame, obs: DataFrame) -> DataFrame:
    """Observation counts and time range per catalogued station and month, zero rows included."""
    grid = _expand_months(stations.select("station_id"), obs).withColumnRenamed("period", "month")
    counts = (obs.select(F.col("station").alias("station_id"), "time",
                         period_of(F.col("time")).alias("month"))
              .groupBy("station_id", "month")
              .agg(F.count("*").alias("rows"), F.count_distinct("time").alias("hours"),
                   F.min("time").alias("first_time"), F.max("time").alias("last_time")))
    return (grid.join(counts, ["station_id", "month"], "left")
            .select("station_id", F.col("month").cast("int").alias("month"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("hours", F.lit(0)).cast("long").alias("hours"),
                    "first_time", "last_time"))


def union_series(frames: list[DataFrame]) -> DataFrame:
    """Stack observation tables by column name, keeping duplicates; missing columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
