"""Load jobs: staged tables by period, the dashboard table, monthly and catch-up loads.

The dashboard table is Parquet partitioned by the month of ``FlightDate``
(``flight_month`` = yyyymm) and clustered by airline, cities and departure condition.
Every load replaces whole month partitions, so a rerun after a stop never duplicates a
month, and the load cursor is always read back from the table itself.  A first load of all
months shows whole or not at all.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.clock import period_of
from flightlens.operators import dimensions, enrich, quality, reports, staging
from flightlens.operators.enrich import CAUSE_COLUMNS, DASHBOARD_COLUMNS, DASHBOARD_SCHEMA
from flightlens.plans import inputs
from flightlens.session import scratch_path, stored
from flightlens.sources import sinks, tables

log = logging.getLogger(__name__)

PARTITION = "flight_month"
#: Columns by which the summaries' monthly counts and sums are kept.
ROUTE = ["AirlineName", "OriginAirport", "OriginState", "DestinationAirport"]
CLUSTER = ["AirlineName", "OriginCity", "DestinationCity", "DepartureWeatherCondition"]


class RefusedLoad(RuntimeError):
    """Raised when a load would change a table it must not touch."""


def staged_period(spark: SparkSession, root: str, period: int) -> DataFrame:
    """Staged flights of one file period; the period filter reaches the Parquet scan."""
    raw = tables.flight_records(spark, root).filter(F.col("file_period") == period)
    return staging.stage_flights(raw, inputs.airlines(spark, root))


def staged_weather_period(spark: SparkSession, root: str, period: int) -> DataFrame:
    feed = tables.airport_weather(spark, root).filter(F.col("feed_period") == period)
    return staging.stage_weather(feed)


def rewrite_staged_period(spark: SparkSession, root: str, staged_path: str, period: int) -> DataFrame:
    """Rewrite one month of the staged flights table in place; other months are untouched.

    A month whose records are gone becomes an empty partition.
    """
    sinks.write_partition(staged_period(spark, root, period), staged_path, "file_period", period)
    return read_staged(spark, staged_path)


def read_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    t = spark.read.parquet(staged_path)
    return t.select(*staging.STAGED_FLIGHT_COLUMNS)


def write_staged(spark: SparkSession, root: str, staged_path: str) -> None:
    """Write staged flights for all periods, partitioned by file period."""
    sinks.write_partitions(inputs.staged_flights(spark, root), staged_path, ["file_period"])


def write_staged_weather(spark: SparkSession, root: str, path: str, period: int) -> None:
    sinks.write_partition(staged_weather_period(spark, root, period), path, "feed_period", period)


def write_quarantine(spark: SparkSession, root: str, path: str, period: int) -> None:
    """Write a month's raw flight rows that fail a check, with the first failed check."""
    raw = tables.flight_records(spark, root).filter(F.col("file_period") == period)
    sinks.write_partition(staging.flight_record_checks(raw, inputs.airlines(spark, root)), path, "file_period", period)


def check_dashboard(rows: DataFrame) -> DataFrame:
    """Schema and required-column check of dashboard rows; raises when a column fails."""
    report = quality.contract_check(rows, DASHBOARD_SCHEMA, CAUSE_COLUMNS)
    failed = report.filter(~F.col("ok")).select("column").collect()
    if failed:
        raise RefusedLoad("dashboard rows break their schema: " + ", ".join(r["column"] for r in failed))
    return report


def _with_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PARTITION, period_of(F.col("FlightDate")))


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    t = sinks.read_table_if_exists(spark, path)
    if t is None:
        schema = ", ".join(f"`{n}` {typ}" for n, typ in DASHBOARD_SCHEMA)
        return spark.createDataFrame([], schema)
    return t.select(*DASHBOARD_COLUMNS)


def write_dashboard(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Check the rows and write them as a whole new table; after a stop, run it again."""
    check_dashboard(rows)
    sinks.write_whole(spark, path, lambda: sinks.write_clustered(_with_partition(rows), path, PARTITION, CLUSTER))
    return read_dashboard(spark, path)


def init_dashboard_table(spark: SparkSession, root: str, path: str) -> tuple[bool, DataFrame]:
    """First load of the dashboard table; refused when the target already holds rows.

    Returns whether the load ran, and the table afterwards.  A refused load leaves the
    table exactly as it was and is logged.  What a stopped first load left is no obstacle.
    """
    if sinks.table_has_rows(spark, path):
        log.warning("dashboard table %s already holds rows; first load refused", path)
        return False, read_dashboard(spark, path)
    return True, write_dashboard(spark, stored(inputs.dashboard(spark, root), "dashboard-rows"), path)


def dashboard_rows_for_period(spark: SparkSession, root: str, period: int) -> DataFrame:
    return enrich.build_dashboard(staged_period(spark, root, period),
                                  staged_weather_period(spark, root, period))


def append_dashboard_period(spark: SparkSession, root: str, path: str, period: int) -> DataFrame:
    """Load month ``period`` into the dashboard table, replacing that month's partition.

    Rows of other months stay; running twice gives the same table as running once.  A month
    without dashboard rows becomes an empty partition, which marks it as loaded.
    """
    if sinks.unfinished(spark, path):
        raise RefusedLoad(f"the first load of {path} was stopped; run it again before adding months")
    rows = stored(dashboard_rows_for_period(spark, root, period), "dashboard-rows")
    if rows.isEmpty():
        sinks.write_partition(rows, path, PARTITION, period)
        return read_dashboard(spark, path)
    check_dashboard(rows)
    sinks.write_clustered(_with_partition(rows), path, PARTITION, CLUSTER)
    return read_dashboard(spark, path)


def correct_dashboard_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Repair the dashboard table after late and repeated deliveries.

    Every flight then counts once, in the month it flew.  Only months that such records change
    are replaced; a table without rows is loaded whole.  The months follow from the raw records
    alone, so the job can be run again after a stop.
    """
    raw, feed = tables.flight_records(spark, root), tables.airport_weather(spark, root)
    records = staging.corrected_records(raw)
    loaded = sinks.table_has_rows(spark, path)
    if loaded:
        months = [r["month"] for r in staging.changed_months(raw).collect()]
        records, feed = records.filter(F.col("file_period").isin(months)), feed.filter(F.col("feed_period").isin(months))
    rows = stored(enrich.build_dashboard(staging.stage_flights(records, inputs.airlines(spark, root)),
                                         staging.stage_weather(feed)), "dashboard-rows")
    if not loaded:
        return write_dashboard(spark, rows, path)
    sinks.write_clustered(_with_partition(rows), path, PARTITION, CLUSTER)
    return read_dashboard(spark, path)


def build_dashboard_from_stations(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Build the dashboard from station observations instead of ready airport feeds.

    Below ``base`` it writes the observations picked for each airport, the staged weather and the
    dashboard table, all partitioned by month, and returns the table.
    """
    observed = write_airport_observations(spark, root, f"{base}/observations")
    feed = tables.bind_by_name(observed.withColumnRenamed("period", "feed_period"), tables.AIRPORT_WEATHER_TYPES)
    sinks.write_partitions(staging.stage_weather(feed), f"{base}/weather", ["feed_period"])
    rows = enrich.build_dashboard(inputs.staged_flights(spark, root), spark.read.parquet(f"{base}/weather"))
    return write_dashboard(spark, stored(rows, "dashboard-rows"), f"{base}/dashboard")


def load_cursor(spark: SparkSession, root: str, path: str) -> int:
    """The month to load next: after the table's latest month partition, or the first raw month.

    Partition names alone decide, so a month that was loaded without rows counts too.
    """
    newest = sinks.latest_partition(spark, path, PARTITION)
    if newest is not None:
        return newest + 1 if newest % 100 < 12 else newest + 89
    first = tables.flight_records(spark, root).agg(F.min("file_period").alias("p")).first()["p"]
    if first is None:
        raise RefusedLoad("no raw flight records to load")
    return int(first)


def month_parts(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Counts and sums per month, airline and route of the dashboard table, kept at ``out``.

    Only months written since the last call are read.  They are told by their files' names, so a
    month that was replaced, or whose summary was stopped, is read again.
    """
    schema = f"{PARTITION} int, version string"
    current = spark.createDataFrame(list(sinks.partition_versions(spark, path, PARTITION).items()), schema)
    kept = sinks.read_table_if_exists(spark, out)
    known = spark.createDataFrame([], schema) if kept is None else kept.select(PARTITION, "version").distinct()
    stale = [r[PARTITION] for r in current.join(known, [PARTITION, "version"], "left_anti").collect()]
    if stale:
        rows = spark.read.parquet(path).filter(F.col(PARTITION).isin(stale))
        parts = reports.delay_parts(rows, [PARTITION, *ROUTE]).join(F.broadcast(current), PARTITION)
        sinks.write_partitions(parts.repartition(PARTITION), out, [PARTITION])
        kept = sinks.read_table_if_exists(spark, out)
        if kept is None:
            return parts
    # What an emptied month left behind has an old version.
    return kept.join(F.broadcast(current), [PARTITION, "version"], "left_semi")


def refresh_summaries(spark: SparkSession, path: str, out: str) -> None:
    """Bring totals, the cause summary, the lookup lists and the airport-state map up to date."""
    if sinks.read_table_if_exists(spark, path) is None:
        t = reports.delay_parts(read_dashboard(spark, path), ROUTE)
    else:
        t = month_parts(spark, path, f"{out}/months")
    totals = reports.merged_totals(t).cache()
    totals.write.mode("overwrite").parquet(f"{out}/delay_totals")
    sinks.export_csv(reports.delay_cause_summary(totals), f"{out}/delay_cause_summary")
    values = reports.lookup_values(t).cache()
    for name in reports.LOOKUP_LISTS:
        sinks.export_values(values.filter(F.col("list") == name), "value", "position",
                            f"{out}/lookup_values/{name}")
    sinks.export_map(reports.airport_state_map(t), "OriginAirport", "State", f"{out}/airport_state_map")
    totals.unpersist()
    values.unpersist()


def load_next_period(spark: SparkSession, root: str, path: str, summaries: str | None = None,
                     staged: str | None = None) -> DataFrame:
    """Incremental monthly load: cursor from the table, load the next month, refresh summaries.

    Below ``staged``, if given, the month's staged weather and its quarantined flight rows are
    kept too.  A month without raw rows adds nothing.  Safe to rerun after a stop: the month
    partition is replaced, never appended.
    """
    period = load_cursor(spark, root, path)
    has_raw = not tables.flight_records(spark, root).filter(F.col("file_period") == period).isEmpty()
    if has_raw:
        if staged:
            write_staged_weather(spark, root, f"{staged}/weather", period)
            write_quarantine(spark, root, f"{staged}/quarantine", period)
        append_dashboard_period(spark, root, path, period)
    if summaries:
        refresh_summaries(spark, path, summaries)
    return read_dashboard(spark, path)


def catch_up_loads(spark: SparkSession, root: str, path: str, summaries: str | None = None) -> DataFrame:
    """Repeat the monthly load until the next month has no raw flight records.

    Each round reads the cursor from the table, so a stopped catch-up resumes where the
    table stands.  Summaries are refreshed once, after the last month.  A month that leaves the
    cursor where it was is an error.
    """
    period = load_cursor(spark, root, path)
    while not tables.flight_records(spark, root).filter(F.col("file_period") == period).isEmpty():
        load_next_period(spark, root, path)
        before, period = period, load_cursor(spark, root, path)
        if period <= before:
            raise RefusedLoad(f"loading month {before} did not move the table on")
    if summaries:
        refresh_summaries(spark, path, summaries)
    return read_dashboard(spark, path)


def backfill(spark: SparkSession, root: str, first: int | None = None, last: int | None = None,
             out_path: str | None = None) -> DataFrame:
    """Enrich a range of months in one plan.

    Every window and join is keyed by the period, so one run over many months equals the
    monthly runs; the period bounds prune the Parquet scans.
    """
    raw = tables.flight_records(spark, root)
    feed = tables.airport_weather(spark, root)
    if first is not None:
        raw, feed = raw.filter(F.col("file_period") >= first), feed.filter(F.col("feed_period") >= first)
    if last is not None:
        raw, feed = raw.filter(F.col("file_period") <= last), feed.filter(F.col("feed_period") <= last)
    enriched = enrich.enrich_flights(staging.stage_flights(raw, inputs.airlines(spark, root)),
                                     staging.stage_weather(feed))
    if out_path is None:
        return enriched
    sinks.write_partitions(enriched, out_path, ["file_period"])
    return tables.read_history(spark, out_path)


def write_airport_observations(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the per-airport hourly observations partitioned by period."""
    obs = dimensions.airport_observations(inputs.nearest_stations(spark, root), tables.station_hourly(spark, root))
    sinks.write_partitions(obs, out_path, ["period"])
    return spark.read.parquet(out_path)


def correct_dashboard_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard with every flight once, in its own month, in a new table."""
    return correct_dashboard_history(spark, root, scratch_path(spark, "corrected"))


def build_dashboard_from_stations_job(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard built from station observations, in new tables."""
    return build_dashboard_from_stations(spark, root, scratch_path(spark, "from-stations"))


def init_dashboard_table_job(spark: SparkSession, root: str) -> DataFrame:
    """First load into a new dashboard table in the shared folder; the table afterwards."""
    _, table = init_dashboard_table(spark, root, scratch_path(spark, "dashboard"))
    return table


def catch_up_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly loads from an empty table until no further month has raw flights."""
    base = scratch_path(spark, "catch-up")
    return catch_up_loads(spark, root, f"{base}/dashboard", f"{base}/summaries")


def backfill_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flights of every period in the raw tables, in one run."""
    return backfill(spark, root)
