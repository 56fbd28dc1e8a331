-- uses: clean_airports
SELECT IATA_code, CAST(rank AS INTEGER) AS rank, station_id, distance_km FROM (
  SELECT a.IATA_code, s.station_id, d AS distance_km,
         row_number() OVER (PARTITION BY a.IATA_code ORDER BY d, s.station_id) AS rank
  FROM clean_airports a, (SELECT * FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL) s,
       LATERAL (SELECT 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(s.latitude - a.Latitude) / 2), 2)
            + cos(radians(a.Latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - a.Longitude) / 2), 2)))) AS d) x
) t WHERE rank <= 5
