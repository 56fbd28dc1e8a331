"""Jobs without reference SQL, checked against plain-Python versions on small tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from flightlens.operators import quality
from flightlens.sources import tables


def gap_report_by_hand(feed: pd.DataFrame) -> dict:
    out = {}
    for (period, code), g in feed.groupby(["feed_period", "IATA_code"]):
        start = dt.datetime(period // 100, period % 100, 1) - dt.timedelta(hours=3)
        nxt = dt.datetime(period // 100 + (period % 100 == 12), period % 100 % 12 + 1, 1)
        end = nxt + dt.timedelta(hours=2)
        hours = pd.date_range(start, end, freq="h")
        inside = g[(g["time"] >= start) & (g["time"] <= end)]
        present = set(inside["time"].dt.floor("h"))
        with_temp = set(inside[inside["temp"].notna()]["time"].dt.floor("h"))
        longest = run = 0
        for h in hours:
            run = 0 if h in with_temp else run + 1
            longest = max(longest, run)
        out[(period, code)] = (len(hours), len(present), len(hours) - len(present), len(with_temp), longest)
    return out


def test_weather_gap_report_matches_hand_count(spark, data_root):
    import os
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_root, folder)
        if not os.path.isdir(root):
            continue
        feed = tables.airport_weather(spark, root)
        got = {(r.feed_period, r.IATA_code): (r.expected_hours, r.present_hours, r.missing_hours, r.temp_hours,
                                              r.longest_temp_gap)
               for r in quality.weather_gap_report(feed).collect()}
        assert got == gap_report_by_hand(feed.toPandas())
