-- uses: matched_flights
SELECT list, value, CAST(row_number() OVER (PARTITION BY list ORDER BY value COLLATE "binary") AS INTEGER) AS position
FROM (SELECT DISTINCT 'AirlineName' AS list, AirlineName AS value FROM matched_flights WHERE AirlineName IS NOT NULL
      UNION SELECT DISTINCT 'OriginAirport', OriginAirport FROM matched_flights WHERE OriginAirport IS NOT NULL
      UNION SELECT DISTINCT 'DestinationAirport', DestinationAirport FROM matched_flights WHERE DestinationAirport IS NOT NULL) v
