-- uses: staged_flights
SELECT DISTINCT DayOfMonth, ScheduledDepartureTime, ScheduledArrivalTime,
       CASE WHEN DayOfMonth < 10 THEN 0.0 WHEN DayOfMonth < 20 THEN 1.0 WHEN DayOfMonth < 31 THEN 2.0
            WHEN DayOfMonth IS NOT NULL THEN 3.0 END AS DayOfMonthBucket,
       CASE WHEN ScheduledDepartureTime IS NOT NULL THEN CAST(least(greatest(floor(ScheduledDepartureTime / 300), 0), 7) AS DOUBLE) END AS ScheduledDepartureTimeBucket,
       CASE WHEN ScheduledArrivalTime IS NOT NULL THEN CAST(least(greatest(floor(ScheduledArrivalTime / 300), 0), 7) AS DOUBLE) END AS ScheduledArrivalTimeBucket
FROM staged_flights
