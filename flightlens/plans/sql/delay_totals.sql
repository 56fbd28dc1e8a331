-- uses: matched_flights
SELECT min(FlightDate) AS MinFlightDate, max(FlightDate) AS MaxFlightDate, count(*) AS TotalFlights,
       count(*) FILTER (WHERE DepartureDelayed) AS TotalDepartureDelayed,
       round(sum(DepartureDelayMinutes)) + 0.0 AS TotalDepartureDelayMinutes,
       round(sum(CarrierDelayMinutes)) + 0.0 AS TotalCarrierDelayMinutes,
       round(sum(WeatherDelayMinutes)) + 0.0 AS TotalWeatherDelayMinutes,
       round(sum(NASDelayMinutes)) + 0.0 AS TotalNASDelayMinutes,
       round(sum(SecurityDelayMinutes)) + 0.0 AS TotalSecurityDelayMinutes,
       round(sum(LateAircraftDelayMinutes)) + 0.0 AS TotalLateAircraftDelayMinutes,
       round(avg(DepartureDelayMinutes) FILTER (WHERE DepartureDelayed)) + 0.0 AS AvgDepartureDelayMinutes
FROM matched_flights
