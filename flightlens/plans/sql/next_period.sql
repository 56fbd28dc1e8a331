-- uses: matched_flights
SELECT CAST(year(n) AS INTEGER) AS Year, CAST(month(n) AS INTEGER) AS Month
FROM (SELECT date_trunc('month', max(FlightDate)) + INTERVAL 1 MONTH AS n FROM matched_flights) t
WHERE n IS NOT NULL
