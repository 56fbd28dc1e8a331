"""Per-airport hourly series features: shifts, centred rolling statistics and extremes.

All windows are partitioned by (feed_period, Airport): a partition is one airport's
month, a few hundred rows however large the data grows, so no window ever gathers an
unbounded group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import in_period
from flightlens.operators.staging import MEASURES

# Values used past the first or last row of a month by the shift features, per measure.
EDGE_DEFAULTS: dict[str, float] = {
    "Temperature": 17.2,
    "DewPoint": 8.0,
    "Humidity": 60.9,
    "Precipitation": 0.1,
    "WindSpeed": 13.8,
    "Pressure": 1014.1,
}

SERIES_KEYS = ["feed_period", "Airport"]


def month_rows(staged_weather: DataFrame) -> DataFrame:
    """Staged weather rows inside their own feed month (padding hours removed)."""
    return staged_weather.filter(in_period(F.col("Timestamp"), F.col("feed_period")))


def _series_window():
    return Window.partitionBy(*SERIES_KEYS).orderBy("Timestamp")


def shift_features(weather: DataFrame, n: int = 2, measures: list[str] = MEASURES,
                   edge_defaults: dict[str, float] = EDGE_DEFAULTS,
                   keep: list[str] | None = None) -> DataFrame:
    """Values 1..n rows before and after each row of an airport's month.

    Past the month's first or last row the edge default of the measure applies; a null
    inside the series stays null.  ``keep`` lists input columns to carry along (by
    default the series keys and the timestamp).
    """
    base = keep if keep is not None else SERIES_KEYS + ["Timestamp"]
    return weather.select(*[F.col(c) for c in base], *shift_exprs(n, measures, edge_defaults))


def shift_exprs(n: int, measures: list[str] = MEASURES,
                edge_defaults: dict[str, float] = EDGE_DEFAULTS) -> list:
    """The shift columns of :func:`shift_features` as window expressions."""
    w = _series_window()
    out = []
    for m in measures:
        d = float(edge_defaults[m])
        for i in range(1, n + 1):
            out.append(F.lag(m, i, d).over(w).alias(f"{m}Lag{i}"))
            out.append(F.lead(m, i, d).over(w).alias(f"{m}Lead{i}"))
    return out


def shift_feature_columns(n: int, measures: list[str] = MEASURES) -> list[str]:
    return [f"{m}{kind}{i}" for m in measures for i in range(1, n + 1) for kind in ("Lag", "Lead")]


def shifts_by_time(series: DataFrame, hours: int = 2, measures: list[str] = MEASURES) -> DataFrame:
    """Adds each measure of the airport's rows exactly 1..hours hours before and after each row.

    ``series`` has one row per ``Airport`` and ``Timestamp``.  Where the hour is missing, the value is
    null and not that of the nearest row.
    """
    row = "named_struct(" + ", ".join(f"'{m}', `{m}`" for m in measures) + ")"
    frames = {f"{kind}{i}": f"INTERVAL '{i}' HOUR {side}" for kind, side in (("Lag", "PRECEDING"), ("Lead", "FOLLOWING"))
              for i in range(1, hours + 1)}
    found = series.selectExpr("*", *(
        f"first({row}) OVER (PARTITION BY Airport ORDER BY Timestamp RANGE BETWEEN {at} AND {at}) AS `_{name}`"
        for name, at in frames.items()))
    order = [f"Lag{i}" for i in range(hours, 0, -1)] + [f"Lead{i}" for i in range(1, hours + 1)]
    return found.select(*series.columns, *(F.col(f"_{name}.{m}").alias(f"{m}{name}") for m in measures for name in order))


# Centred rolling statistics: kind -> measures it applies to.
ROLLING_STATS: list[tuple[str, list[str]]] = [
    ("Mean7", ["Temperature", "DewPoint", "Humidity", "WindSpeed", "Pressure"]),
    ("Min7", ["Temperature", "DewPoint", "Humidity", "Pressure"]),
    ("Max7", ["Temperature", "DewPoint", "Humidity", "Precipitation", "WindSpeed"]),
    ("Sum7", ["Precipitation"]),
]


def rolling_stats(weather: DataFrame, radius: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Centred rolling mean, min, max and sum over ``radius`` rows on each side.

    The frame counts rows, not hours, and shrinks at the month's ends.
    """
    base = keep if keep is not None else SERIES_KEYS + ["Timestamp"]
    return weather.select(*[F.col(c) for c in base], *rolling_exprs(radius))


def rolling_exprs(radius: int = 3) -> list:
    """The columns of :func:`rolling_stats` as window expressions."""
    w = _series_window().rowsBetween(-radius, radius)
    fn = {"Mean7": F.avg, "Min7": F.min, "Max7": F.max, "Sum7": F.sum}
    return [fn[kind](m).over(w).cast("double").alias(f"{m}{kind}")
            for kind, ms in ROLLING_STATS for m in ms]


def rolling_columns() -> list[str]:
    return [f"{m}{kind}" for kind, ms in ROLLING_STATS for m in ms]


def extreme_features(shifted: DataFrame, optimum: float = 10.0) -> DataFrame:
    """Largest deviation of temperature from ``optimum`` and peak precipitation and wind
    over the five rows Lag2, Lag1, current, Lead1, Lead2."""
    def five(m):
        return [F.col(f"{m}Lag2"), F.col(f"{m}Lag1"), F.col(m), F.col(f"{m}Lead1"), F.col(f"{m}Lead2")]
    return shifted.select(
        *SERIES_KEYS, "Timestamp",
        F.greatest(*[F.abs(c - F.lit(optimum)) for c in five("Temperature")]).alias("TemperatureMaxDeviation"),
        F.greatest(*five("Precipitation")).alias("PrecipitationMax"),
        F.greatest(*five("WindSpeed")).alias("WindSpeedMax"))


def select_measures(df: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Columns whose name contains one of the measure names, in table order, plus ``keep``."""
    picked = [c for c in df.columns if any(n in c for n in names)]
    return df.select(*(keep or []), *[c for c in picked if c not in (keep or [])])
