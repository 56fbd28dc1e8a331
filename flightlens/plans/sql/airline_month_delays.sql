-- uses: dashboard
SELECT AirlineName, Year, Month, count(*) AS flights, count(*) FILTER (WHERE DepartureDelayed = 1) AS delayed,
       count(*) FILTER (WHERE DepartureDelayed = 1) / count(*) AS delay_rate,
       avg(DepartureDelayMinutes) AS avg_delay_minutes
FROM dashboard GROUP BY AirlineName, Year, Month
