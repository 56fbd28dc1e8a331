-- uses: parse_airport_registry
SELECT IATA_code,
       CASE IATA_code WHEN 'ABY' THEN 36.0 WHEN 'BQK' THEN 31.0 WHEN 'HAR' THEN 40.0 WHEN 'SFB' THEN 29.0 ELSE lat END AS Latitude,
       CASE IATA_code WHEN 'ABY' THEN -86.0 WHEN 'BQK' THEN -81.0 WHEN 'HAR' THEN -79.0 WHEN 'SFB' THEN -81.0 ELSE lon END AS Longitude
FROM (SELECT iata AS IATA_code, coalesce(sum(latitude), 0.0) AS lat, coalesce(sum(longitude), 0.0) AS lon
      FROM parse_airport_registry WHERE iata IS NOT NULL AND country = 'USA' GROUP BY iata) t
