-- uses: matched_flights
SELECT DepartureDelayed, n AS "rows",
       CASE WHEN DepartureDelayed THEN (SELECT count(*) FROM matched_flights WHERE NOT DepartureDelayed)
                 / (SELECT count(*) FROM matched_flights WHERE DepartureDelayed) ELSE 1.0 END AS weight
FROM (SELECT DepartureDelayed, count(*) AS n FROM matched_flights GROUP BY DepartureDelayed) t
