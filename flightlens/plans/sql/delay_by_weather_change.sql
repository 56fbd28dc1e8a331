-- uses: matched_flights, month_weather, weather_shift_features
SELECT TemperatureChange, PressureChange, count(*) AS flights,
       count(*) FILTER (WHERE DepartureDelayed) AS delayed,
       count(*) FILTER (WHERE DepartureDelayed) / count(*) AS delay_rate,
       avg(DepartureDelayMinutes) AS avg_delay_minutes
FROM (
  SELECT DepartureDelayed, DepartureDelayMinutes,
         round(round(coalesce(temperature, first_value(temperature) OVER peers, 0), 1), 0) + 0 AS TemperatureChange,
         round(round(coalesce(pressure, first_value(pressure) OVER peers, 0), 1), 0) + 0 AS PressureChange
  FROM (
    SELECT f.*, w.Temperature - s.TemperatureLag2 AS temperature, w.Pressure - s.PressureLag2 AS pressure
    FROM matched_flights f
    LEFT JOIN month_weather w ON w.feed_period = f.file_period AND w.Airport = f.OriginAirport AND w."Timestamp" = f.dep_hour
    LEFT JOIN weather_shift_features s
      ON s.feed_period = w.feed_period AND s.Airport = w.Airport AND s."Timestamp" = w."Timestamp"
  ) changes
  WINDOW peers AS (PARTITION BY file_period, OriginState, dep_hour ORDER BY temperature IS NULL, OriginAirport)
) filled
GROUP BY TemperatureChange, PressureChange
