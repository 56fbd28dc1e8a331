-- uses: dashboard
SELECT 'OriginAirport' AS "column", OriginAirport AS value, count(*) AS "rows", avg(DepartureDelayed) AS mean FROM dashboard GROUP BY OriginAirport
UNION ALL SELECT 'DestinationAirport', DestinationAirport, count(*), avg(DepartureDelayed) FROM dashboard GROUP BY DestinationAirport
UNION ALL SELECT 'OriginAirport', NULL, count(*), avg(DepartureDelayed) FROM dashboard
UNION ALL SELECT 'DestinationAirport', NULL, count(*), avg(DepartureDelayed) FROM dashboard
