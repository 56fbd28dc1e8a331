-- uses: matched_flights
SELECT CAST(Year AS INTEGER) AS Year, count(*) AS TotalFlights,
       count(*) FILTER (WHERE DepartureDelayed) AS TotalDepartureDelayed,
       sum(DepartureDelayMinutes) AS TotalDepartureDelayMinutes
FROM matched_flights GROUP BY Year
