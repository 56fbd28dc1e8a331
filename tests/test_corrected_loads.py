"""Repair of the dashboard after late and repeated records, and the dashboard from station data."""

from __future__ import annotations

import datetime as dt

from flightlens.operators import staging


def test_late_and_repeated_records_name_their_month(spark):
    day = dt.date
    rows = [(day(2024, 1, 5), 1, 202401), (day(2024, 1, 5), 2, 202401), (day(2024, 2, 1), 1, 202403),
            (day(2024, 3, 1), None, 202403), (day(2024, 3, 1), None, 202403), (day(2024, 4, 1), 1, 202404)]
    raw = spark.createDataFrame(rows, "FlightDate date, Flight int, file_period int")
    assert sorted(r.month for r in staging.changed_months(raw).collect()) == [202402, 202403]
    once = sorted((r.FlightDate, r.Flight or 0, r.file_period) for r in staging.corrected_records(raw).collect())
    assert once == [(day(2024, 1, 5), 1, 202401), (day(2024, 1, 5), 2, 202401), (day(2024, 2, 1), 1, 202402),
                    (day(2024, 3, 1), 0, 202403), (day(2024, 4, 1), 1, 202404)]
