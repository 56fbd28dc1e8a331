-- uses: dashboard
SELECT 'airline' AS cut, CAST(AirlineName AS VARCHAR) AS value, count(*) AS flights,
       count(*) FILTER (WHERE DepartureDelayed = 1) AS delayed,
       count(*) FILTER (WHERE DepartureDelayed = 1) / count(*) AS delay_rate,
       avg(DepartureDelayMinutes) AS avg_delay_minutes
FROM dashboard GROUP BY 2
UNION ALL
SELECT 'origin' AS cut, CAST(OriginAirport AS VARCHAR) AS value, count(*) AS flights,
       count(*) FILTER (WHERE DepartureDelayed = 1) AS delayed,
       count(*) FILTER (WHERE DepartureDelayed = 1) / count(*) AS delay_rate,
       avg(DepartureDelayMinutes) AS avg_delay_minutes
FROM dashboard GROUP BY 2
UNION ALL
SELECT 'condition' AS cut, CAST(DepartureWeatherCondition AS VARCHAR) AS value, count(*) AS flights,
       count(*) FILTER (WHERE DepartureDelayed = 1) AS delayed,
       count(*) FILTER (WHERE DepartureDelayed = 1) / count(*) AS delay_rate,
       avg(DepartureDelayMinutes) AS avg_delay_minutes
FROM dashboard GROUP BY 2
UNION ALL
SELECT 'weekday' AS cut, CAST(DayOfWeek AS VARCHAR) AS value, count(*) AS flights,
       count(*) FILTER (WHERE DepartureDelayed = 1) AS delayed,
       count(*) FILTER (WHERE DepartureDelayed = 1) / count(*) AS delay_rate,
       avg(DepartureDelayMinutes) AS avg_delay_minutes
FROM dashboard GROUP BY 2
UNION ALL
SELECT 'hour' AS cut, CAST(ScheduledDepartureHour AS VARCHAR) AS value, count(*) AS flights,
       count(*) FILTER (WHERE DepartureDelayed = 1) AS delayed,
       count(*) FILTER (WHERE DepartureDelayed = 1) / count(*) AS delay_rate,
       avg(DepartureDelayMinutes) AS avg_delay_minutes
FROM dashboard GROUP BY 2
