-- uses: dashboard
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM dashboard WHERE DepartureDelayed = a.actual
          AND CAST(ScheduledDepartureHour >= 17 AS INTEGER) = p.predicted) AS count
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
